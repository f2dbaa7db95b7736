"""Word and n-gram fingerprints of whole Arrow text columns.

The words of a block of texts are found and hashed with array operations on
its UTF-8 bytes, so no Python object is made per word.  A word's or n-gram's
fingerprint depends on its bytes alone: equal sequences get equal values in
any task, and different ones collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are handled in blocks of about this size; a longer text is a block of its own."""

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True

NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
"""Every ASCII character but 0-9, A-Z and a-z; bytes of other characters belong to words."""
NOT_ALPHANUMERIC[np.r_[48:58, 65:91, 97:123, 128:256]] = False

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def lowered_byte_values() -> np.ndarray:
    """Byte values under which A-Z count as a-z; every other byte keeps its own."""
    table = _BYTE_VALUES.copy()
    table[65:91] = table[97:123]
    return table


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse_base = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            factors = np.empty((2, n), dtype=np.uint64)
            factors[0], factors[1], factors[:, 0] = self.base, self.inverse_base, 1
            self.up, self.down = np.multiply.accumulate(factors, axis=1)
        return self.up, self.down


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _range_sums(values: np.ndarray, powers: _Powers, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


@dataclass
class WordBlock:
    """The words of consecutive texts: text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts`` and ``stops`` are the words' places in the bytes of the texts.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def sequence_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the word runs ``[start, end)``, which may differ in length."""
        runs = _range_sums(self.hashes, _word_powers, starts, ends)
        return mix(runs + (ends - starts).astype(np.uint64) * np.uint64(_BYTE_BASE))

    def window_hashes(self, n: int) -> np.ndarray:
        """Fingerprints of ``n`` words from every position; runs past a text's end are not valid windows."""
        starts = np.arange(max(0, len(self.hashes) - n + 1))
        return self.sequence_hashes(starts, starts + n)


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's bounds in them; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(raw: np.ndarray, bounds: np.ndarray, separators: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> WordBlock:
    """Find the words between separator bytes and text ends, and hash each."""
    inside = ~separators[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = bounds[:-1][bounds[:-1] < len(raw)], bounds[1:][bounds[1:] > 0] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = mix(_range_sums(values[raw], _byte_powers, starts, stops))
    return WordBlock(hashes, np.searchsorted(starts, bounds), starts, stops)


def text_blocks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch where its texts reach the block size: (rows, their bytes, the texts' bounds)."""
    if not batch.num_rows:
        return
    raw, bounds = utf8_buffer(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + BLOCK_BYTES, side="right")) - 1)
        yield batch.slice(start, stop - start), raw[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]
        start = stop
