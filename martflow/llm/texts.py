"""Whole Arrow columns of text as numpy arrays: words, their hashes and hashes of word windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Hashing takes some fifty bytes of memory for each byte of a block.
BLOCK_BYTES = 1 << 18
#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWERED = _BYTES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            grow = lambda base: np.cumprod(
                np.concatenate((np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)))
            )
            self.up, self.down = grow(_MULTIPLIER), grow(pow(_MULTIPLIER, -1, 1 << 64))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span, in any number and overlap."""
    up, down = _POWERS.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some consecutive texts of a batch."""

    rows: range
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Word ``bounds[i]`` is the first of text ``rows[i]``; one more entry ends the last text.
    bounds: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        return span_hashes((_LOWERED if lower else _BYTES)[self.data], self.starts, self.ends)


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Rows, bytes and byte offsets of consecutive texts, about ``block_bytes`` at a time.

    A NULL text has no bytes. A text is never split, so a block may be as
    large as the longest text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(column))
        yield range(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words_of(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of every text, in blocks; a word never runs across two texts."""
    for rows, data, offsets in blocks(column, block_bytes):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before = np.concatenate(([False], inside[:-1]))
        starts = np.flatnonzero(inside & (~before | cut))
        ends = np.flatnonzero(before & (~inside | cut))
        yield Words(rows, data, starts, ends, np.searchsorted(starts, offsets))
