"""Words as runs of letters in any script, lower-cased, with hashes of their parts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from basketry.llm.tokens import SLICE_BYTES, _powers, mix, text_slices


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and a hash of its lower case."""
    letter, lower = np.zeros(0x110000, bool), np.arange(0x110000)
    for code in range(0x110000):
        character = chr(code)
        if character.isalpha():
            letter[code] = True
            small = character.lower()
            if len(small) == 1:
                lower[code] = ord(small)
    return letter, mix(lower.astype(np.uint64) + np.uint64(1))


@dataclass
class LetterWords:
    """Words in order, with the table row of each."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    _sums: np.ndarray
    _inverse: np.ndarray

    def part(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any ranges of characters; equal parts have equal hashes wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def whole(self) -> np.ndarray:
        return self.part(self.starts, self.ends)


def letter_words(column: pa.Array) -> Iterator[LetterWords]:
    """All words of a string column, some megabytes at a time; a very long text comes in pieces."""
    letter, value = _characters()
    for text in text_slices(column):
        for low, high in _pieces(text.data):
            codes = np.frombuffer(bytes(text.data[low:high]).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            begins_character = np.r_[0, np.cumsum((text.data[low:high] & 0xC0) != 0x80)]
            offsets = begins_character[np.clip(text.offsets - low, 0, high - low)]
            inside = letter[codes]
            first, last = inside.copy(), inside.copy()
            first[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            heads, tails = offsets[:-1][offsets[:-1] < len(codes)], offsets[1:][offsets[1:] > 0] - 1
            first[heads], last[tails] = inside[heads], inside[tails]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            power, inverse = _powers(max(2 * SLICE_BYTES, len(codes)) + 1)
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(value[codes] * power[: len(codes)], out=sums[1:])
            yield LetterWords(starts, ends, text.first + np.searchsorted(offsets, starts, "right") - 1, sums, inverse)


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about two megabytes that end at a space or line end, unless there is none."""
    low = 0
    while len(data) - low > 2 * SLICE_BYTES:
        breaks = np.flatnonzero(data[low + SLICE_BYTES : low + 2 * SLICE_BYTES] <= 32)
        if not len(breaks):
            break
        high = low + SLICE_BYTES + int(breaks[-1]) + 1
        yield low, high
        low = high
    yield low, len(data)


@dataclass
class HashTable:
    """Rows of numbers by 64-bit key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashTable:
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and where each of those stands in `values`."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return known, at[known]
