"""Whole-batch text primitives: words, n-grams and sums over Arrow text columns.

The operators read text as the UTF-8 buffer of an Arrow column and work on all
of its bytes at once with numpy. A word is a maximal run of bytes other than
space and ``\\t\\n\\v\\f\\r``. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text is handled on its own.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: White space and every other ASCII byte that is neither a letter nor a digit.
NOT_WORDLIKE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5  # 5 mod 8, so its powers have the longest period
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows that hold at most ``most`` text bytes, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows, nulls as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case; other bytes stay."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, by repeated doubling."""
    both = []
    for base in (_MULTIPLIER, _INVERSE):
        out = np.ones(size, np.uint64)
        filled = 1
        while filled < size:
            step = np.uint64(pow(base, filled, 1 << 64))
            more = min(filled, size - filled)
            np.multiply(out[:more], step, out=out[filled : filled + more])
            filled += more
        both.append(out)
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers; sizes are rounded up so that few tables are kept."""
    return _powers(1 << max(12, (size - 1).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer: every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


class RangeHash:
    """Hashes of any byte ranges of one buffer, each in constant time, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        forward, self._back = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * forward[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def rolling(self, size: int) -> np.ndarray:
        """The hash of every stretch of ``size`` bytes, by its start."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size : size + n] - self._sums[:n]) * self._back[:n])


class Words:
    """The words of every row of a text column.

    ``starts`` and ``ends`` are byte positions in ``data``; ``first[i]`` to
    ``first[i + 1]`` are the words of row ``i``; ``row`` is each word's row.
    ``between`` marks the bytes that separate words; ``lower`` takes all
    letters in lower case, and positions then refer to that text.
    """

    def __init__(self, column: pa.Array, lower: bool = False, between: np.ndarray = SPACE):
        self.data, self.offsets = buffer_of(pc.utf8_lower(column) if lower else column)
        n = len(self.data)
        inside = np.zeros(n + 2, dtype=bool)
        np.logical_not(between[self.data], out=inside[1:-1])
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = self.offsets[1:-1]  # a word ends where its text ends
        joined = edges[inside[edges] & inside[edges + 1]]
        begins[joined] = stops[joined] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.row = np.repeat(np.arange(len(column)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return RangeHash(self.data)(self.starts, self.ends)

    def text(self, word: int) -> str:
        return self.data[self.starts[word] : self.ends[word]].tobytes().decode()


def ngrams(hashes: np.ndarray, row: np.ndarray, size: int, gap: int = 0, lead: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` successive words of one row, and the index of each one's first word.

    With ``gap``, that many words are left out after the first ``lead`` ones (a skip-gram).
    """
    last = size - 1 + gap
    if len(hashes) <= last:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(hashes) - last
    out = hashes[:n].copy()
    for k in range(1, size):
        shift = k + gap * (k >= lead)
        out = mix(out * np.uint64(3)) + hashes[shift : shift + n]
    at = np.flatnonzero(row[:n] == row[last:])
    return mix(out[at] + np.uint64(size * 31 + gap)), at


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each row's stretch ``first[i]`` to ``first[i + 1]``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
