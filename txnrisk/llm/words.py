"""Words of whole text batches as flat numpy arrays.

Texts arrive as Arrow string columns.  Their UTF-8 bytes lie end to end in
one buffer, so word borders, word hashes and shingle hashes of thousands of
texts come from a few numpy calls, without a Python loop over words.  Words
never cross the border between two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled whole, on its own.
CHUNK_BYTES = 1 << 20

# Odd multipliers of 64-bit polynomial hashes and of their final mixing.
_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_SHIFT = np.uint64(33)
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the byte values in the ranges (ends included)."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_table((0x20, 0x20), (0x09, 0x0D))
#: All ASCII characters except digits and letters.
NOT_ALPHANUMERIC = byte_table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@lru_cache(maxsize=2)
def _letters(lower: bool) -> np.ndarray:
    """A random 64-bit value per byte; A-Z share those of a-z when ``lower``."""
    values = np.random.Generator(np.random.PCG64(20240229)).integers(
        1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n (kept between calls)."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(have)
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    out = values ^ (values >> _SHIFT)
    out *= _MIX[0]
    out ^= out >> _SHIFT
    out *= _MIX[1]
    out ^= out >> _SHIFT
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes anywhere."""
    return _sequence_hashes(_letters(lower)[data], starts, ends)


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of 64-bit values, in order."""
    return _sequence_hashes(values.copy(), starts, ends)


def _sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    n = len(values)
    values *= _powers(_BASE, n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words (the caller cuts at text borders)."""
    n = max(len(words) - size + 1, 0)
    out = words[:n].copy()
    for k in range(1, size):
        out *= _PAIR
        out += words[k:k + n]
    return mix(out)


class Words(NamedTuple):
    """Words of the texts ``first`` to ``first + n - 1`` of a column."""

    first: int
    data: np.ndarray      # UTF-8 bytes of the texts, end to end
    texts: np.ndarray     # n + 1 byte offsets of the texts
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    bounds: np.ndarray    # n + 1 word offsets of the texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text each word belongs to, counted from 0."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, lower)


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES,
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][:len(column) + 1]
    data = (np.frombuffer(column.buffers()[2], dtype=np.uint8) if column.buffers()[2]
            else np.zeros(0, dtype=np.uint8))
    low = 0
    while low < len(column):
        high = max(int(np.searchsorted(offsets, offsets[low] + chunk_bytes, "right")) - 1, low + 1)
        high = min(high, len(column))
        yield low, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def words_of(column: pa.Array, separators: np.ndarray,
             chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """Split whole texts at the separator bytes, a bounded number of bytes at a time."""
    for first, data, texts in text_chunks(column, chunk_bytes):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~separators[data]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        borders = texts[1:-1][(texts[1:-1] > 0) & (texts[1:-1] < len(data))]
        opens[borders] = inside[1:-1][borders]
        closes[borders - 1] = inside[1:-1][borders - 1]
        starts = np.flatnonzero(opens)
        yield Words(first, data, texts, starts, np.flatnonzero(closes) + 1,
                    np.searchsorted(starts, texts))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + counts[i] - 1`` of all i, end to end."""
    total = int(counts.sum())
    steps = np.ones(total, dtype=np.int64)
    used = counts > 0
    first = np.cumsum(counts[used]) - counts[used]
    steps[first] = starts[used]
    steps[first[1:]] -= starts[used][:-1] + counts[used][:-1] - 1
    return np.cumsum(steps)
