"""Vectorised text handling for Arrow batches.

A batch's strings are one byte buffer plus row bounds.  Words, lines and windows are found
and fingerprinted on that buffer with NumPy, so no Python object is made per word.  Work
runs on slices of a few megabytes: memory follows the slice, not the batch, and a very
long text simply forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def byte_class(chars: bytes) -> np.ndarray:
    """A 256-entry table that is True for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


WHITE_SPACE = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")
IN_WORD = ~WHITE_SPACE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        out.append(powers)
    return out[0], out[1]


class Fingerprints:
    """64-bit fingerprints of any span of a byte buffer, from one running sum over it."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(12, int(len(data)).bit_length())
        self._powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Fingerprints of the ``width`` bytes from every position that has so many."""
        n = len(self._sums) - width
        if n <= 0:
            return np.empty(0, dtype=np.uint64)
        return (self._sums[width:] - self._sums[:n]) * self._inverse[:n]


@dataclass
class Texts:
    """The strings of some rows: one buffer, and where each row starts and ends in it."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many of the per-byte flags are set in each row."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def texts_of(column: pa.Array) -> Texts:
    """The UTF-8 bytes of a string column; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.empty(0, dtype=np.uint8)
    return Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(batches: Iterable[pa.RecordBatch], column: str,
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with about ``size`` bytes of ``column``; none is dropped."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = texts_of(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(texts.bounds, texts.bounds[start] + size, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            lo, hi = texts.bounds[start], texts.bounds[stop]
            yield batch.slice(start, stop - start), Texts(texts.data[lo:hi], texts.bounds[start : stop + 1] - lo)
            start = stop


def runs(flags: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of set flags; a run never crosses a row bound."""
    if not len(flags):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    begins, lasts = flags.copy(), flags.copy()
    begins[1:] &= ~flags[:-1]
    lasts[:-1] &= ~flags[1:]
    filled = bounds[:-1] < bounds[1:]
    first, final = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[first] = flags[first]
    lasts[final] = flags[final]
    return np.flatnonzero(begins), np.flatnonzero(lasts) + 1


@dataclass
class Words:
    """Words in buffer order; ``bounds`` says which of them belong to each row."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    prints: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def words_of(texts: Texts, prints: Fingerprints | None = None) -> Words:
    """Maximal runs of bytes other than ASCII white space, with their fingerprints."""
    starts, ends = runs(IN_WORD[texts.data], texts.bounds)
    prints = prints or Fingerprints(texts.data)
    return Words(starts, ends, np.searchsorted(starts, texts.bounds), prints.of(starts, ends))


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every run of ``size`` words that stays in its row."""
    n = len(words.prints) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    joined = words.prints[:n].copy()
    for k in range(1, size):
        joined *= np.uint64(_BASE)
        joined += words.prints[k : k + n]
    inside = np.ones(n, dtype=bool)
    for k in range(1, size):  # a window that starts this close to its row's end leaves the row
        ends = words.bounds[1:] - k
        ends = ends[(ends >= words.bounds[:-1]) & (ends < n)]
        inside[ends] = False
    first = np.flatnonzero(inside)
    return first, mix(joined[first])
