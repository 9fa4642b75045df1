"""Words of whole text columns as numpy arrays.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so words are found and
hashed on the column's bytes, for thousands of texts at once and without Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b"\t\n\v\f\r "
SLICE_BYTES = 2 << 20

_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
NOT_LETTER_OR_DIGIT = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = np.random.RandomState(20240229).randint(1, 2**63 - 1, 256).astype(np.uint64) | np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 3
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Texts(NamedTuple):
    """A run of rows: their UTF-8 bytes, and where each text starts in them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte range of each word, and for each text the index of its first word (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in runs of about ``limit`` bytes; a null text is empty, a longer text stays whole."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def find_words(texts: Texts, separators: np.ndarray = _IS_SEPARATOR) -> Words:
    """The runs of bytes that ``separators`` (one flag for each byte value, ASCII only) leaves between them."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    gap = separators[data]
    first, last = ~gap, ~gap
    first[1:] &= gap[:-1]
    last[:-1] &= gap[1:]
    filled = offsets[:-1] < offsets[1:]
    at, end = offsets[:-1][filled], offsets[1:][filled] - 1
    first[at] = ~gap[at]
    last[end] = ~gap[end]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]`` that does not depend on its place.

    Running sums of a polynomial make each span a subtraction, however long it is.
    """
    n = len(values)
    if n > len(_powers[0]):
        size = max(n, SLICE_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers[0][:n], out=sums[1:])
    at = np.minimum(starts, max(n - 1, 0))
    return mix((sums[ends] - sums[starts]) * _powers[1][at])


def word_hashes(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
    table = _LOWER_VALUES if lower else _BYTE_VALUES
    return span_hashes(table[texts.data], words.starts, words.ends)


def join_words(texts: Texts, words: Words, keep: np.ndarray) -> pa.Array:
    """For each text, its kept words joined by one space."""
    starts, ends = words.starts[keep], words.ends[keep]
    owners = words.owners()[keep]
    later = np.zeros(len(starts), np.int64)
    later[1:] = owners[1:] == owners[:-1]
    sizes = ends - starts + later
    stops = np.cumsum(sizes)
    total = int(stops[-1]) if len(stops) else 0
    source = np.repeat(starts - later - (stops - sizes), sizes) + np.arange(total)
    out = texts.data[source]
    out[(stops - sizes)[later == 1]] = 32
    lengths = np.bincount(owners, weights=sizes, minlength=len(texts)).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's ``bigint``."""
    return x.view(np.int64)
