"""Words of whole Arrow string columns as numpy arrays, without a Python object per word.

A column's bytes are cut into slices of about a megabyte, so memory stays
bounded however many rows a batch has. A word is hashed as the difference of
two prefix sums, which costs a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Bytes hashed at once. Two tables take 8 bytes each for every one of them, in every worker.
HASHED_BYTES = 1 << 19
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close inputs give unrelated outputs."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to a word, and the value each one has in the word's hash."""

    in_word: np.ndarray
    value: np.ndarray


def alphabet(separators: bytes, fold_case: bool = True) -> Alphabet:
    """Words are runs of bytes outside `separators`; A-Z count as a-z if `fold_case`."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    code = np.arange(256)
    if fold_case:
        code = np.where((code >= 65) & (code <= 90), code + 32, code)
    return Alphabet(in_word, mix(code.astype(np.uint64) + np.uint64(1)))


SPACED = alphabet(WHITE_SPACE)
ALPHANUMERIC = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class TextSlice:
    """Rows `first` to `last` of a column: their bytes and where each row begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of whole rows of about `limit` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a slice in order: hash, byte range, and the range of words of each row."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words_of(text: TextSlice, letters: Alphabet = SPACED) -> Words:
    inside = letters.in_word[text.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = text.offsets[:-1]
    heads = heads[heads < len(inside)]
    begins[heads] = inside[heads]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    tails = text.offsets[1:] - 1
    tails = tails[tails >= 0]
    closes[tails] = inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(_hash(text.data, starts, ends, letters), starts, ends, np.searchsorted(starts, text.offsets))


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: Alphabet) -> np.ndarray:
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + HASHED_BYTES, "right")))
        size = int(ends[to - 1] - low)
        power, inverse = _powers(max(HASHED_BYTES, size) + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(letters.value[data[low : low + size]] * power[:size], out=sums[1:])
        out[at:to] = (sums[ends[at:to] - low] - sums[starts[at:to] - low]) * inverse[starts[at:to] - low]
        at = to
    return mix(out)


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each position on; shorter at the end of the array."""
    total = np.zeros(len(hashes), np.uint64)
    factor = np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(min(length, len(hashes))):
            total[: len(hashes) - k] += hashes[k:] * factor
            factor = factor * _BASE
    return mix(total)
