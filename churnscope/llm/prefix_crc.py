"""CRC-32 of any part of a text from running CRCs, by linear algebra over GF(2).

``crc(a + b)`` is the CRC of ``a`` moved over ``len(b)`` zero bytes, XORed with
the CRC of ``b``.  So with the running CRCs at two places of a text, the CRC of
what lies between is their XOR once the first has been moved to the second.
"""

from __future__ import annotations

from functools import cache
from zlib import crc32

import numpy as np

POLYNOMIAL = 0xEDB88320

_BYTES = np.arange(256, dtype=np.uint32)


def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map given by one table for each of the four bytes of a value."""
    moved = tables[0][values & 255]
    for i in (1, 2, 3):
        moved ^= tables[i][(values >> np.uint32(8 * i)) & 255]
    return moved


@cache
def _zero_bytes(power: int) -> np.ndarray:
    """The map that moves a CRC over ``2**power`` zero bytes."""
    if power:
        half = _zero_bytes(power - 1)
        return np.stack([_apply(half, table) for table in half])
    values = np.stack([_BYTES << np.uint32(8 * i) for i in range(4)])
    for _ in range(8):
        values = (values >> np.uint32(1)) ^ np.where(values & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    return values


def moved(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC moved over its own number of zero bytes."""
    crcs = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero((lengths >> power) & 1)
        crcs[chosen] = _apply(_zero_bytes(power), crcs[chosen])
    return crcs


def between(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs of the ``lengths`` bytes between two running CRCs."""
    return moved(first, lengths) ^ second


def with_byte(crcs: np.ndarray, byte: int) -> np.ndarray:
    """The running CRCs after one more byte."""
    return moved(crcs, np.ones(len(crcs), dtype=np.int64)) ^ np.uint32(crc32(bytes([byte])))
