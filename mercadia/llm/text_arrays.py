"""Words and shingles of many texts at once, as numpy arrays.

A column of texts in an Arrow batch is one UTF-8 buffer plus offsets.  The
functions here find words and hash them with a handful of array operations
over that buffer, so the cost per character does not depend on how many or
how long the texts are.  A batch is worked through in slices of about
``SLICE_BYTES`` so memory stays level; a single longer text forms a slice of
its own.

Words are runs of bytes other than white space (0x20, 0x09-0x0D), A-Z
lower-cased.  Hashes are 64 bits wide.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijective finaliser of shifts and odd products)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


# One random value per byte; A-Z share the value of a-z.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. n-1`` modulo 2**64, kept between calls up to the usual slice size."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1024)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if size <= 8 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


class SpanHashes:
    """Hashes of any stretch of a sequence in constant time per stretch."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``[start, end)``; equal content gives equal hashes wherever it lies."""
        inverse = powers(_INVERSE, len(self.sums))
        spread = (self.sums[end] - self.sums[start]) * inverse[start]
        return mix(spread + (end - start).astype(np.uint64) * np.uint64(_BYTE_VALUES[7]))


def text_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its ``len + 1`` offsets; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes each."""
    n, i = len(offsets) - 1, 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and ``len(offsets)`` bounds of each row's words."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets - offsets[0]] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    hashed = SpanHashes(_BYTE_VALUES[data]).of(starts, ends)
    return hashed, np.searchsorted(starts, offsets - offsets[0])


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words, or null, has none.
    """
    data, offsets = text_column(column)
    factors = mix(np.arange(101, 101 + width, dtype=np.uint64)) | np.uint64(1)
    for i, j in slices(offsets):
        hashed, bounds = words(data[offsets[i] : offsets[j]], offsets[i : j + 1])
        n = max(0, len(hashed) - width + 1)
        joined = np.zeros(n, np.uint64)
        for k in range(width):
            joined += hashed[k : k + n] * factors[k]
        joined = mix(joined)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(joined[a : b - width + 1])
            elif b > a:
                yield mix(np.array([(hashed[a:b] * factors[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
