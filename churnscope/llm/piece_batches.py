"""The forward pass over the piece lattices of many words at once."""

from __future__ import annotations

import numpy as np

LONGEST_WORD = 24
"""Longer words would leave most of the arrays empty; they are segmented one by one."""


class PieceTrie:
    """All beginnings of pieces as numbered nodes, with steps from node to node by character."""

    def __init__(self, beginnings: dict[str, tuple[tuple[int, ...], float] | None]):
        number = {"": 0} | {text: i for i, text in enumerate(beginnings, 1)}
        steps = np.array([number[text[:-1]] << 21 | ord(text[-1]) for text in beginnings], dtype=np.int64)
        self.children = np.argsort(steps) + 1
        self.steps = steps[self.children - 1]
        pieces = [((-1,), 0.0), *(piece or ((-1,), 0.0) for piece in beginnings.values())]
        self.ids = np.array([ids[0] for ids, _ in pieces])
        self.scores = np.array([score for _, score in pieces])

    def next(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The node of each beginning with one more character, or 0."""
        if not len(self.steps):
            return np.zeros_like(nodes)
        wanted = nodes << 21 | characters
        at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
        return np.where(self.steps[at] == wanted, self.children[at], 0)

    def cut(self, words: list[str]) -> list[tuple[bytes, float, float] | None]:
        """``PieceModel.cut`` for each word, its ids packed in four bytes each; None where a word is too long or has a character that no piece has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] <= LONGEST_WORD]
        found: list[tuple[bytes, float, float] | None] = [None] * len(words)
        if not len(order):
            return found
        lengths = lengths[order]
        longest = int(lengths[0])
        text = "".join([words[i].ljust(longest, "\0") for i in order.tolist()])
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, longest).T.astype(np.int64)

        # By place and word: the best two scores of a beginning, and the last piece of the best with its start.
        best, second = (np.full((longest + 1, len(order)), -np.inf) for _ in range(2))
        piece, came_from = (np.zeros((longest + 1, len(order)), dtype=np.int64) for _ in range(2))
        best[0] = 0
        for start in range(longest):
            live = np.arange(np.searchsorted(-lengths, -start))
            nodes = np.zeros(len(live), dtype=np.int64)
            for end in range(start + 1, longest + 1):
                inside = np.searchsorted(live, np.searchsorted(-lengths, -end, side="right"))
                live, nodes = live[:inside], nodes[:inside]
                nodes = self.next(nodes, codes[end - 1, live])
                live, nodes = live[nodes > 0], nodes[nodes > 0]
                if not len(live):
                    break
                is_piece = self.ids[nodes] >= 0
                at, used = live[is_piece], nodes[is_piece]
                total, other = (scores[start, at] + self.scores[used] for scores in (best, second))
                before = best[end, at]
                second[end, at] = np.maximum(np.maximum(second[end, at], other), np.minimum(before, total))
                best[end, at] = np.maximum(before, total)
                better = total > before
                piece[end, at[better]], came_from[end, at[better]] = used[better], start

        everyone, place, pieces = np.arange(len(order)), lengths.copy(), []
        score, runner_up = best[lengths, everyone], second[lengths, everyone]
        cut = np.isfinite(score)
        place[~cut] = 0
        losses = np.subtract(score, runner_up, out=np.full(len(order), np.inf), where=cut)
        while place.any():
            pieces.append(np.where(place > 0, self.ids[piece[place, everyone]], -1))
            place = came_from[place, everyone]
        if pieces:
            ids = np.stack(pieces[::-1], axis=1)
            ends = (4 * np.cumsum((ids >= 0).sum(axis=1))).tolist()
            packed = ids[ids >= 0].astype(np.int32).tobytes()
            rows = zip(order.tolist(), [0, *ends], ends, score.tolist(), losses.tolist(), strict=False)
            for i, first, last, total, loss in rows:
                if last > first:
                    found[i] = (packed[first:last], total, loss)
        return found
