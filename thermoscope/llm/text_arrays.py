"""Vectorised words and hashes of whole text columns, for use inside Arrow tasks.

A slice of an Arrow text column is treated as one byte array, so that splitting, hashing
and n-grams cost a few numpy passes over the bytes instead of Python work per word.
Words are maximal runs of bytes other than the space and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased; every other byte, UTF-8 sequences included, unchanged."""
    return _LOWER[data]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of a slice hold about ``SLICE_BYTES`` at most.

    A single longer text keeps a slice of its own: texts are never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text starts (one more entry at the end).

    Nulls count as empty texts.
    """
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (invertible)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * SLICE_BYTES:  # the array of one very long text isn't kept
            _powers[base] = have
    return have[:n]


class RangeHash:
    """64-bit hashes of any byte ranges of one array, from one running sum."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.sums = np.zeros(n, np.uint64)
        if n > 1:
            np.cumsum(_BYTE_VALUES[data] * _power(_BASE, n)[:-1], out=self.sums[1:])
        self.back = _power(pow(_BASE, -1, 2**64), n)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.back[start]
        return mix(value + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every range of ``size`` bytes."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.back[:n] + np.uint64(size)) if n else self.sums[:0]


@dataclass
class Words:
    """Words of a slice of texts: byte ranges, the text each belongs to, and each text's word range."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return RangeHash(self.data).of(self.start, self.end)


def words(column: pa.Array, lower: bool = False, breaks: np.ndarray = _SPACE) -> Words:
    """``breaks``: for each byte value, whether it separates words."""
    data, offsets = text_bytes(column)
    if lower:
        data = lower_ascii(data)
    solid = ~breaks[data]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[edges] = solid[edges]
    ends[:-1] &= ~solid[1:]
    inner = edges[edges > 0] - 1
    ends[inner] = solid[inner]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(data, start, np.flatnonzero(ends) + 1, doc, first)


def ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive values, by doubling; runs may cross texts."""
    out, length, whole, done = None, 1, values, 0
    while n:
        if n & 1:
            if out is None:
                out, done = whole, length
            else:
                m = len(values) - done - length + 1
                if m <= 0:
                    return values[:0]
                out, done = mix(out[:m] * np.uint64(0xD6E8FEB86659FD93) + whole[done : done + m]), done + length
        n >>= 1
        if n:
            m = len(whole) - length
            if m <= 0:
                return values[:0]
            whole = mix(whole[:m] * np.uint64(0xA0761D6478BD642F) + whole[length:])
            length *= 2
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    """Over the last axis."""
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices start[0] .. start[0]+length[0]-1, start[1] .. and so on, end to end."""
    total = int(length.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = start - (np.cumsum(length) - length)
    return np.arange(total) + np.repeat(shift, length)
