"""Texts of an Arrow batch as numpy byte arrays, with hashes of any byte range.

Operators that look at every byte or word of a text work on slices of a few
megabytes, so the arrays they build stay small whatever a batch holds. A
single text longer than a slice forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Odd base of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

# White space that separates words: the space and the control characters 9 to 13.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, text bounds in them) of consecutive rows; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(bounds, bounds[first] + slice_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, flat[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for functions that hold Python objects of all rows of one."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that sums and products of them behave like random ones."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    key = f"{base}"
    if key not in _powers or len(_powers[key]) < size:
        table = np.full(max(size, SLICE_BYTES + 1), np.uint64(base))
        table[0] = 1
        _powers[key] = np.multiply.accumulate(table)
    return _powers[key][:size]


class RangeHash:
    """Hashes of byte ranges from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        self.prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(BASE, len(data)), out=self.prefix[1:])
        self.inverse = _power_table(INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a slice; no word spans two texts."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~IS_SPACE[data]
    begins = word[1:-1] & ~word[:-2]
    closes = word[1:-1] & ~word[2:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = word[1:-1][inner]
    closes[inner - 1] = word[1:-1][inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(closes) + 1


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` (one per byte or word) between consecutive ``bounds``."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
