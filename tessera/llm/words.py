"""Words of a column of texts as numpy arrays: positions, 64-bit hashes and hashes of word runs.

Texts are handled as UTF-8 bytes, many at once. Every separator is an ASCII byte, so no
character is ever cut. Callers pass slices of a bounded number of bytes (see ``slices``),
which bounds the memory of a task whatever the size of a batch; only a single text longer
than the limit is handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: True for bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: True for every ASCII byte that is neither a digit nor a lower-case letter.
NOT_ALNUM = (_BYTES < 0x80) & ~((_BYTES >= 0x30) & (_BYTES <= 0x39)) & ~((_BYTES >= 0x61) & (_BYTES <= 0x7A))

_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least n of them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size == SLICE_BYTES + 1:
            _powers[base] = known
    return known[:n]


def _range_hash(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of codes[start:end] for every pair; equal runs give equal hashes."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=total[1:])
    shift = _power(_INVERSE, len(codes) + 1)[starts]
    return mix((total[ends] - total[starts]) * shift + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes data[start:end] for every pair."""
    return _range_hash(_BYTE_CODE[data], starts, ends)


@dataclass
class Words:
    """The words of some texts, in order. row: which text; starts, ends: byte positions in data."""

    data: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: int

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def bounds(self) -> np.ndarray:
        """The first word of every row, and one past the last word of all."""
        return np.concatenate(([0], np.cumsum(self.per_row())))


def slices(texts: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 16) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string array into runs of at most ``rows`` rows and ``limit`` bytes, or of one longer row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + rows, int(np.searchsorted(ends, before + limit, side="right"))))
        yield start, texts.slice(start, stop - start)
        start = stop


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array without nulls, and the offsets of its rows in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, separators: np.ndarray = SPACE, lower: bool = False) -> Words:
    """Words are the longest runs of bytes that are no separators; null texts have none.

    lower: turn A-Z into a-z first.
    """
    data, offsets = raw(texts.fill_null(""))
    if lower:
        data = _TO_LOWER[data]
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    row = np.searchsorted(offsets, starts, side="right") - 1
    return Words(data, row, starts, np.flatnonzero(stops) + 1, len(texts))


def run_hashes(hashes: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words within one row, and the index of its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(row[:n] == row[length - 1 :])
    return _range_hash(hashes, at, at + length), at
