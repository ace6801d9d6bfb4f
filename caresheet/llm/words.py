"""Whole texts of an Arrow batch as 64-bit word codes, computed without a Python loop per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. UTF-8 never uses these bytes inside a longer character,
so words found on bytes are the words of the text. Equal words have equal codes;
different words share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, so memory does not follow the batch size.
SLICE_BYTES = 1 << 19
#: The six white-space characters between words.
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
LINE_FEED = (0x0A,)

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91] = ord("A")
_SHAPE[97:123] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[48:58] = ord("0")

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.arange(256, dtype=np.uint8)
SAME_CASE = _BYTES
LOWER_CASE = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread codes evenly over 64 bits (a one-to-one finishing step)."""
    out = codes ^ (codes >> np.uint64(31))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(32)
    return out


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


class Slice(NamedTuple):
    """Some consecutive texts of a column: rows ``first`` to ``last`` (exclusive) and their bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Runs(NamedTuple):
    """Words (or lines) of a slice: codes, byte ranges, and where each text's words begin."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """Number of the text, within the slice, that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array) -> Iterator[Slice]:
    """Consecutive texts of about ``SLICE_BYTES`` together; a longer text stands alone. NULL reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    offsets = (np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
               if len(column) else np.zeros(1, np.int64))
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(first + 1, last), len(column))
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    both = []
    for base in (_MULTIPLIER, inverse):
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def runs(part: Slice, separators: tuple[int, ...] = WHITE_SPACE, case: np.ndarray = SAME_CASE) -> Runs:
    """Runs of bytes between separators: words by default, lines with ``LINE_FEED``."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    data, offsets = part.data, part.offsets
    within = inside[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = within
    before[offsets] = False
    starts = np.flatnonzero(within & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = within
    after[offsets] = False
    ends = np.flatnonzero(within & ~after[1:]) + 1
    byte_codes = np.where(inside, _BYTE_CODES[case], np.uint64(0))
    codes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        stop = max(word + 1, int(np.searchsorted(ends, starts[word] + SLICE_BYTES, "right")))
        low, high = starts[word], ends[stop - 1]
        length = max(SLICE_BYTES, 1 << int(high - low).bit_length())
        powers, inverses = _powers(length)
        values = byte_codes[data[low:high]]
        values *= powers[:high - low]
        relative = starts[word:stop] - low
        codes[word:stop] = np.add.reduceat(values, relative) * inverses[relative]
        word = stop
    return Runs(mixed(codes), starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Runs, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all ``size``-word windows that lie within one text, and the word each begins at."""
    count = max(0, len(words.codes) - size + 1)
    codes = words.codes[:count].copy()
    for step in range(1, size):
        codes *= np.uint64(_MULTIPLIER)
        codes ^= codes >> np.uint64(32)
        codes += words.codes[step:count + step]
    room = np.repeat(words.bounds[1:], np.diff(words.bounds))[:count]
    at = np.flatnonzero(np.arange(count) + size <= room)
    return mixed(codes[at]), at


def shapes(part: Slice) -> Slice:
    """The same texts with every letter, capital and digit replaced by one of its kind, and runs of equal bytes cut to one."""
    kinds = _SHAPE[part.data]
    kept = np.ones(len(kinds), bool)
    kept[1:] = kinds[1:] != kinds[:-1]
    kept[part.offsets[:-1][part.offsets[:-1] < len(kinds)]] = True
    offsets = np.zeros(len(kinds) + 1, np.int64)
    np.cumsum(kept, out=offsets[1:])
    return Slice(part.first, part.last, kinds[kept], offsets[part.offsets])


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values, where ``bounds`` are offsets into ``values``; 0 for texts without any."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])
