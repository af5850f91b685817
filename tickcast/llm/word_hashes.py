"""64-bit hashes of the words, lines and word windows of many texts at once.

A word is a run of bytes other than ASCII white space. Every byte's random value, times a
power of an odd base that grows with its position, is summed up once; a hash of any stretch
of text is then a difference of two sums, moved back to position 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A"): ord("Z") + 1] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    power = lambda base: np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base, dtype=np.uint64)))
    return power(BASE), power(BASE_INVERSE)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class HashedTexts:
    """Texts of one slice: bytes, row offsets, word bounds and hashes, and each row's first word."""

    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    first_word: np.ndarray

    def stretch(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start to each end."""
        back = _powers(1 << max(20, int(len(self.data)).bit_length()))[1]
        return scramble((self.sums[ends] - self.sums[starts]) * back[starts])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside a row."""
        last = np.repeat(self.first_word[1:], np.diff(self.first_word))
        first = np.flatnonzero(np.arange(len(self.words)) + size <= last)
        mixed = np.zeros(len(first), dtype=np.uint64)
        for place in range(size):
            mixed = (mixed + self.words[first + place]) * np.uint64(BASE)
        return first, scramble(mixed)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.first_word))


def hash_texts(data: np.ndarray, offsets: np.ndarray, lower_case: bool = False, gaps: np.ndarray = IS_SPACE) -> HashedTexts:
    """Hash the words of texts that lie one after another in ``data``, split at ``offsets``.

    ``gaps`` marks the byte values that separate words; ``lower_case`` makes A-Z equal to a-z.
    """
    powers = _powers(1 << max(20, int(len(data)).bit_length()))[0]
    values = (BYTE_VALUES[LOWER_CASE] if lower_case else BYTE_VALUES)[data]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(data)], out=sums[1:])
    visible = np.zeros(len(data) + 2, dtype=bool)
    visible[1:-1] = ~gaps[data]
    begins, stops = visible[1:] & ~visible[:-1], visible[:-1] & ~visible[1:]
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(data))]
    joints = joints[visible[joints] & visible[joints + 1]]  # a text that ends in a word before one that begins with one
    begins[joints] = stops[joints] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    texts = HashedTexts(data, offsets, sums, starts, ends, np.empty(0, np.uint64), np.searchsorted(starts, offsets))
    texts.words = texts.stretch(starts, ends)
    return texts


def per_row(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between consecutive ``bounds``."""
    return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[bounds])
