"""Words, windows and their hashes for many texts at once, in numpy.

A batch of texts is one byte array plus the bounds of each text in it, taken
from Arrow without copying text by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Separators between words: space and the control characters 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Byte table that lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array, and the n + 1 bounds of the texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def release_memory() -> None:
    """Give freed memory back to the system, which allocators otherwise keep for a worker's next task."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with some MB of text each, or single rows where one has more."""
    _, bounds = text_bytes(batch.column(column))
    cut = np.flatnonzero(np.diff(bounds[:-1] // most_bytes, prepend=-1)).tolist()
    for a, b in zip(cut, [*cut[1:], len(batch)]):
        yield batch.slice(a, b - a)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the n + 1 word bounds of the texts."""
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` for i below 2**16, and for the multiples of 2**16 up to 2**31, both modulo 2**64."""
    low = np.full(1 << 16, base, np.uint64)
    high = np.full(1 << 15, pow(base, 1 << 16, 2**64), np.uint64)
    low[0] = high[0] = 1
    return np.cumprod(low, dtype=np.uint64), np.cumprod(high, dtype=np.uint64)


_LOW, _HIGH = _powers(_BASE)
_INVERSE_LOW, _INVERSE_HIGH = _powers(_INVERSE)


class SpanHashes:
    """64-bit hashes of any spans of ``values`` (fewer than 2**31), from one running sum.

    Equal sequences get equal hashes wherever they stand.
    """

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, np.uint64)
        terms = self.total[1:]
        for row, at in enumerate(range(0, len(values), len(_LOW))):
            part = values[at:at + len(_LOW)]
            np.multiply(part, _LOW[:len(part)] * _HIGH[row], out=terms[at:at + len(part)])
        np.cumsum(terms, out=terms)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _INVERSE_LOW[starts & 0xFFFF] * _INVERSE_HIGH[starts >> 16]
        return mix((self.total[ends] - self.total[starts]) * inverse)


def span_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; see :class:`SpanHashes`."""
    return SpanHashes(values)(starts, ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    """Random 64-bit values for bytes, as input of :func:`span_hash`."""
    return _BYTE[data]


def windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of all windows of ``length`` items that lie inside one text."""
    count = np.maximum(np.diff(bounds) - length + 1, 0)
    return runs(bounds[:-1], count)


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenation of ``start, start + 1, ...`` with ``count`` items each."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers; sorting is many times faster than the hashing of ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` items lie in at least one span."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest stretch of true items."""
    edge = np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
