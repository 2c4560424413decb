"""Whole texts as byte arrays: blocks of bounded size, words and string hashes.

The functions run inside Spark tasks on Arrow batches. Hashes of all words or
windows of a block come from one running sum, so no text is handled byte by
byte in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with at most ``limit`` text bytes; a longer text forms its own."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def lower(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, all other bytes unchanged."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 offsets of each row's words; no word crosses rows."""
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(n, base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


class Hashes:
    """64-bit hashes of any byte range of a block, equal for equal strings."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data) + 1
        self._inverse = _power(_INVERSE, n)
        self._sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power(_BASE, n)[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of ``width`` bytes, by its start."""
        return mix((self._sums[width:] - self._sums[:-width]) * self._inverse[: len(self._sums) - width])


class SequenceHashes(Hashes):
    """Hashes of any run of a sequence of 64-bit values, such as hashed words."""

    def __init__(self, values: np.ndarray) -> None:
        n = len(values) + 1
        self._inverse = _power(_INVERSE, n)
        self._sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(values * _power(_BASE, n)[:-1], out=self._sums[1:])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values
