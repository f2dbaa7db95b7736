"""SentencePiece segmentation: the n best ways to cut a text into pieces, and back.

The pieces that match at each place of a word form a lattice.  A forward
Viterbi pass gives every place the score of its best beginning.  Taken as the
heuristic of an A* search from the end backwards, these scores are exact, so the
search meets complete segmentations in order of their score and expands
nothing else.

No piece reaches over the start of a word, so words are segmented on their own
and remembered, and the n best of a text are the best of each word with the
cheapest changes.  The forward pass also tells what a word's second choice
costs.  Only the ``n - 1`` words of a text with the cheapest one can change in
its n best, so only these are searched backwards.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, count
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnscope.llm.piece_batches import PieceTrie

SPACE = "▁"
REAL_MARK = "\udc00"
"""Stands for a ``SPACE`` sign that is in the text itself; no valid text has this code."""
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED_WORDS = 120_000
WORDS_AT_ONCE = 10_000
ROWS_AT_ONCE = 128
"""Batches are passed on in parts of so many rows, since one with all its texts and pieces takes much memory."""

Segmentation = tuple[float, tuple[int, ...]]
Cut = tuple[tuple[int, ...], float, float]
"""Ids, score, and how far the second best segmentation is behind."""


@dataclass
class PieceModel:
    """Pieces with their log-probabilities, and a piece for every byte."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    outputs: list[bytes]
    byte_score: float = field(init=False)
    trie: PieceTrie = field(init=False)
    beginnings: dict[str, tuple[tuple[int, ...], float] | None] = field(init=False)
    """Every beginning of a piece; None if it is no piece itself."""

    def __post_init__(self):
        self.beginnings = {p[:n]: None for p in self.pieces for n in range(1, len(p))}
        self.beginnings |= {p: ((i,), score) for p, (i, score) in self.pieces.items()}
        # Bytes are for characters that no piece has, so they rank below everything else.
        self.byte_score = 2 * min((s for _, s in self.pieces.values()), default=-1.0)
        # To the trie, a byte that is a character of its own, such as a line break, is one more piece.
        single = {chr(b): ((self.byte_ids[b],), self.byte_score) for b in range(128) if chr(b) not in self.pieces}
        self.trie = PieceTrie(self.beginnings | single)

    @classmethod
    def load(cls, model_file: str) -> PieceModel:
        """Read a SentencePiece model with byte fallback.

        Merge models number their pieces instead of weighing them.  Frequencies
        fall about as one over the rank, so the rank's negative logarithm
        stands in for the log-probability.
        """
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(source.get_piece_size())
        byte_ids = [0] * 256
        plain, outputs = [], [b""] * len(ids)
        for i in ids:
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                byte_ids[int(piece[3:5], 16)], outputs[i] = i, bytes([int(piece[3:5], 16)])
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {i} reaches over the start of a word")
                plain.append((piece, i, source.get_score(i)))
                outputs[i] = piece.replace(SPACE, " ").encode()
        ranked = all(float(s).is_integer() for _, _, s in plain)
        return cls({p: (i, -float(np.log(2 - s)) if ranked else s) for p, i, s in plain}, byte_ids, outputs)

    def _bytes(self, character: str) -> tuple[tuple[int, ...], float]:
        """The byte pieces of a character that no piece has."""
        raw = (SPACE if character == REAL_MARK else character).encode()
        return tuple(self.byte_ids[b] for b in raw), self.byte_score * len(raw)

    def _lattice(self, word: str) -> tuple[list[list[tuple[int, tuple[int, ...], float]]], list[float]]:
        """Per end of a piece its possible starts, ids and scores; and the best score up to each place."""
        n = len(word)
        edges: list[list[tuple[int, tuple[int, ...], float]]] = [[] for _ in range(n + 1)]
        ahead = [0.0] + [-float("inf")] * n
        known = self.beginnings
        for start in range(n):
            before = ahead[start]
            for end in range(start + 1, n + 1):
                piece = known.get(word[start:end], ())
                if piece:
                    edges[end].append((start, *piece))
                    if before + piece[1] > ahead[end]:
                        ahead[end] = before + piece[1]
                elif piece is not None:
                    break
            if word[start] not in self.pieces:
                ids, score = self._bytes(word[start])
                edges[start + 1].append((start, ids, score))
                ahead[start + 1] = max(ahead[start + 1], before + score)
        return edges, ahead

    def best(self, word: str, n: int) -> list[Segmentation]:
        """The ``n`` segmentations of highest score, best first."""
        edges, ahead = self._lattice(word)
        order, found = count(), []
        # Each place is left at most n times: its n best endings come first, and no other is in the n best.
        left = [0] * (len(word) + 1)
        queue = [(-ahead[-1], next(order), len(word), 0.0, None)]
        while queue and len(found) < n:
            _, _, end, behind, rest = heapq.heappop(queue)
            left[end] += 1
            if left[end] > n:
                continue
            if not end:
                ids: list[int] = []
                while rest:
                    ids.extend(rest[0])
                    rest = rest[1]
                found.append((behind, tuple(ids)))
                continue
            for start, piece, score in edges[end]:
                total = behind + score
                heapq.heappush(queue, (-(total + ahead[start]), next(order), start, total, (piece, rest)))
        return found

    def cut(self, word: str) -> Cut:
        """The best segmentation, from the forward pass alone, and how far the second best is behind it."""
        n, known, never = len(word), self.beginnings, -float("inf")
        best, second = [0.0] + [never] * n, [never] * (n + 1)
        back: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (n + 1)

        def step(start: int, end: int, ids: tuple[int, ...], score: float) -> None:
            total, other = best[start] + score, second[start] + score
            if total > best[end]:
                best[end], second[end], back[end] = total, max(best[end], other), (start, ids)
            elif total > second[end] or other > second[end]:
                second[end] = total

        for start in range(n):
            for end in range(start + 1, n + 1):
                piece = known.get(word[start:end], ())
                if piece:
                    step(start, end, *piece)
                elif piece is not None:
                    break
            if word[start] not in self.pieces:
                step(start, start + 1, *self._bytes(word[start]))
        ids, at = [], n
        while at:
            at, piece_ids = back[at]
            ids.append(piece_ids)
        return tuple(chain.from_iterable(reversed(ids))), best[n], best[n] - second[n]

    def cuts(self, words: list[str]) -> list[Cut]:
        """``cut`` for many words, most of them at once."""
        return [(tuple(memoryview(ids).cast("i")), *cost) for ids, *cost in self.packed_cuts(words)]

    def packed_cuts(self, words: list[str]) -> list[tuple[bytes, float, float]]:
        """``cuts`` with the ids packed, four bytes each."""
        return [found or self._packed_cut(word) for word, found in zip(words, self.trie.cut(words))]

    def _packed_cut(self, word: str) -> tuple[bytes, float, float]:
        ids, score, loss = self.cut(word)
        return pack(f"={len(ids)}i", *ids), score, loss

    def choices(self, word: str, n: int) -> list[Segmentation]:
        """The segmentation of ``cut``, then the best others: ``n`` in all, if there are as many."""
        ids, score, _ = self.cut(word)
        return [(score, ids), *[other for other in self.best(word, n) if other[1] != ids][: n - 1]]

    def words(self, text: str) -> list[str]:
        """The text with its dummy first space, cut before every word."""
        return WORDS.findall(SPACE + text.replace(SPACE, REAL_MARK).replace(" ", SPACE)) if text else []

    def decode(self, ids) -> str:
        return decode_pieces(ids, self.outputs)


def decode_pieces(ids, outputs: list[bytes]) -> str:
    """The text of a segmentation, without its dummy first space."""
    return b"".join(map(outputs.__getitem__, ids)).decode(errors="replace")[1:]


def cheapest_changes(losses: Sequence[float], choices: Callable[[int], list[Segmentation]], n: int) -> list[tuple[float, list[tuple[int, int]]]]:
    """The ``n`` best combinations of a text's words: (loss, words that don't take their best as (word, choice)).

    ``losses`` has the cost of each word's second choice, and ``choices`` gives a word's segmentations, best first.
    """
    found: list[tuple[float, list[tuple[int, int]]]] = [(0.0, [])]
    left = list(losses)
    for _ in range(n - 1):
        cheapest = min(left, default=float("inf"))
        if cheapest == float("inf"):
            break
        i = left.index(cheapest)
        left[i] = float("inf")
        (best, _), *others = choices(i)
        options = [(0.0, 0), *((max(0.0, best - score), choice) for choice, (score, _) in enumerate(others, 1))]
        changed = [(a + b, x + [(i, c)] if c else x) for a, x in found for b, c in options]
        found = heapq.nsmallest(n, changed, key=lambda x: x[0])
    return [(loss, sorted(changes)) for loss, changes in found]


_ALTERNATIVES = "array<struct<score:double,changes:array<struct<word:int,pieces:array<int>>>>>"
_CHANGES = pa.list_(pa.struct([("word", pa.int32()), ("pieces", pa.list_(pa.int32()))]))


def encode_texts(documents: DataFrame, model: PieceModel, n: int = 3, text_column: str = "text") -> DataFrame:
    """Add ``pieces`` (ids of the best segmentation), its ``piece_score`` and the next ``n - 1`` best.

    ``alternatives`` lists these by score, as the words (in order, from 0) that are
    cut otherwise than in ``pieces``.  NULL and empty texts have no pieces.
    Columns with these names are replaced.
    """
    kept = [f for f in documents.schema.fields if f.name not in ("pieces", "piece_score", "alternatives")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words since the last change of generations, and those of the one before: frequent words stay.
        # Their ids are packed, four bytes each.
        known: dict[str, tuple[bytes, float, float]] = {}
        older: dict[str, tuple[bytes, float, float]] = {}
        choices = lru_cache(REMEMBERED_WORDS // 12)(lambda word: model.choices(word, n))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids, bounds, scores, others = [], [0], [], []
                texts = [model.words(text or "") for text in part.column(text_column).to_pylist()]
                if len(known) >= REMEMBERED_WORDS:
                    known, older = {}, known
                new = set(chain.from_iterable(texts)).difference(known)
                again = {word: older[word] for word in new if word in older}
                known.update(again)
                unseen = list(new.difference(again))
                for some in range(0, len(unseen), WORDS_AT_ONCE):
                    words = unseen[some : some + WORDS_AT_ONCE]
                    known.update(zip(words, model.packed_cuts(words)))
                for words in texts:
                    packed, costs, losses = zip(*map(known.__getitem__, words)) if words else ((), (), ())
                    ids.append(b"".join(packed))
                    bounds.append(bounds[-1] + len(ids[-1]) // 4)
                    total = float(sum(costs))
                    _, *rest = cheapest_changes(losses, lambda i: choices(words[i]), n)
                    scores.append(total)
                    others.append(
                        [
                            {"score": total - loss, "changes": [{"word": w, "pieces": choices(words[w])[c][1]} for w, c in changes]}
                            for loss, changes in rest
                        ]
                    )
                pieces = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                alternatives = pa.array(others, pa.list_(pa.struct([("score", pa.float64()), ("changes", _CHANGES)])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in kept] + [pieces, pa.array(scores, pa.float64()), alternatives],
                    names=[f.name for f in kept] + ["pieces", "piece_score", "alternatives"],
                )

    added = StructType.fromDDL(f"pieces array<int>, piece_score double, alternatives {_ALTERNATIVES}")
    return documents.mapInArrow(scan, StructType([*kept, *added.fields]))


def decode_texts(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for."""
    columns = [f for f in encoded.schema.fields if f.name != "decoded"]
    outputs = model.outputs

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = (x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else [] for x in part.column("pieces"))
                texts = pa.array([decode_pieces(x, outputs) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in columns] + [texts], names=[f.name for f in columns] + ["decoded"]
                )

    return encoded.mapInArrow(scan, StructType([*columns, *StructType.fromDDL("decoded string").fields]))


def default_model() -> PieceModel:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_encoding_job(spark, data_dir: str) -> DataFrame:
    """Pieces of every document, their number, the next best segmentations, and whether decoding restores the text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = default_model()
    decoded = decode_texts(encode_texts(documents, model), model)
    return decoded.select(
        "doc_id",
        F.size("pieces").alias("n_pieces"),
        "piece_score",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
        "pieces",
        "alternatives",
    )
