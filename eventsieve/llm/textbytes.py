"""Whole columns of texts as UTF-8 byte arrays, so that word work runs in numpy.

A :class:`TextBlock` holds some rows of an Arrow string column as one byte
array.  Words are runs of anything but space and the controls 9 to 13.  Every
span of bytes has a 64-bit hash read off one running sum, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 256 << 10

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


class Powers:
    """Powers of the hash base and of its inverse, grown to the longest use."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            factors = np.full(n, BASE)
            factors[0] = 1
            self.up = np.cumprod(factors)
            factors[1:] = BASE_INVERSE
            self.down = np.cumprod(factors)
        return self.up, self.down


POWERS = Powers()


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` reads any span's hash."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * POWERS.get(len(codes) + 1)[0][: len(codes)], out=total[1:])
    return total


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal content gives equal hashes anywhere."""
    down = POWERS.get(len(running))[1]
    return mix((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class TextBlock:
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` is text ``i``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~SPACE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, in order."""
        word, n = self.in_word, len(self.data)
        cut = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        after = np.zeros(n, dtype=bool)
        after[1:] = word[:-1]
        after[cut] = False
        before = np.zeros(n, dtype=bool)
        before[:-1] = word[1:]
        before[cut - 1] = False
        return np.flatnonzero(word & ~after), np.flatnonzero(word & ~before) + 1

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.words[0], self.offsets)

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        """A hash per word; ``fold_case`` reads A-Z as a-z."""
        data = LOWER[self.data] if fold_case else self.data
        return span_hash(running_hash(BYTE_CODES[data]), *self.words)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.zeros(len(marked) + 1, dtype=np.int64)
        np.cumsum(marked, out=total[1:])
        return np.diff(total[self.offsets])


def blocks(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextBlock]:
    """The column in blocks of about ``slice_bytes``; a longer text has its own.

    Nulls are read as empty texts.  Memory follows the block size and the
    longest text, not the number of rows.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield TextBlock(raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
