"""A compressed radix trie of byte strings that remembers who holds each one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def common_length(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    start, step = 0, 64
    while a[start : start + step] == b[start : start + step]:
        start, step = start + step, step * 2
    n = min(n, start + step) - start
    differs = np.frombuffer(a, np.uint8, n, start) != np.frombuffer(b, np.uint8, n, start)
    return start + int(differs.argmax())


class _Node:
    """``label`` leads here from the parent; ``size`` is 0 unless a string ends here."""

    __slots__ = ("label", "children", "owner", "size")

    def __init__(self, label: bytes, owner: int = 0, size: int = 0):
        self.label, self.children, self.owner, self.size = label, {}, owner, size


class TextTrie:
    """Distinct byte strings with the smallest owner and the number of copies of each.

    ``held`` counts the bytes of all labels, that is, of the strings without
    the beginnings that they share.
    """

    def __init__(self):
        self.root, self.held = _Node(b""), 0

    def add(self, text: bytes, owner: int, size: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.held += len(text) - at
            elif not text.startswith(child.label, at):
                # The new string leaves the edge half-way: a node goes in between.
                shared = common_length(child.label, text[at : at + len(child.label)])
                middle = node.children[text[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                middle.children[child.label[0]] = child
                child = middle
            node, at = child, at + len(child.label)
        node.owner = min(node.owner, owner) if node.size else owner
        node.size += size

    def drain(self) -> Iterator[tuple[bytes, int, int]]:
        """(string, smallest owner, copies) for all strings; each subtree is freed as soon as it is read."""
        waiting = [(b"", self.root)]
        self.root, self.held = _Node(b""), 0
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.size:
                yield text, node.owner, node.size
            waiting.extend((text, child) for child in node.children.values())
            node.children = {}
