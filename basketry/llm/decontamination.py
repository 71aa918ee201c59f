"""Benchmark passages in training documents, found through suffix arrays.

The words of each slice of the corpus are a shard with its own suffix array: the
positions from which a test passage could start, sorted by the words that follow.
Every suffix of every test item is looked up in it by binary search, which gives
all places where its words occur verbatim, however common the passage is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tokens import ALPHANUMERIC, runs_of, text_slices, words_of

#: Test items are held by each task in blocks of at most about this many characters.
BLOCK_CHARS = 32_000_000
_FILTER_BITS = 20
_LEAD = 3


@dataclass
class TestSuffixes:
    """Windows of the test items: their words, length, item and place in the block."""

    words: np.ndarray
    length: np.ndarray
    item: np.ndarray
    place: np.ndarray
    names: list[str | None]
    #: For each lead length, which hash ends begin some window.
    leads: dict[int, np.ndarray]


def test_suffixes(items: list[tuple[str | None, str | None]], window: int) -> TestSuffixes:
    """Each run of `window` words of an item; a shorter item that has words is one run."""
    column = pa.array([text for _, text in items], pa.string())
    words, lengths, owners, places, at, row = [np.zeros((0, window), np.uint64)], [], [], [], 0, 0
    for text in text_slices(column):
        found = words_of(text, ALPHANUMERIC)
        sizes = np.diff(found.rows)
        length = np.minimum(window, sizes)
        count = np.where(sizes > 0, sizes - length + 1, 0)
        owner = np.repeat(np.arange(len(sizes)), count)
        start = found.rows[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        inside = np.arange(window) < length[owner, None]
        words.append(np.where(inside, found.hashes[np.where(inside, start[:, None] + np.arange(window), 0)] if len(start) else np.uint64(0), np.uint64(0)))
        lengths.append(length[owner])
        owners.append(owner + row)
        places.append(at + start)
        row += len(sizes)
        at += len(found.hashes) + window
    joined = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (lengths, owners, places)]
    table, leads = np.concatenate(words), {}
    for size in range(1, min(_LEAD, window) + 1):
        chosen = table[joined[0] == size] if size < min(_LEAD, window) else table[joined[0] >= size]
        if len(chosen):
            leads[size] = np.zeros(1 << _FILTER_BITS, bool)
            leads[size][_low_bits(runs_of(np.ascontiguousarray(chosen[:, :size]).ravel(), size)[::size])] = True
    return TestSuffixes(table, *joined, [name for name, _ in items], leads)


def _low_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)


def _sortable(words: np.ndarray) -> np.ndarray:
    """Rows of hashes as byte strings that compare like the rows, first word first."""
    return np.ascontiguousarray(words.astype(">u8")).view(f"V{8 * words.shape[1]}").ravel()


def occurrences(hashes: np.ndarray, rows: np.ndarray, test: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """All (position, window) pairs where a window's words stand in one row of the shard."""
    window = test.words.shape[1]
    possible = np.zeros(len(hashes), bool)
    for size, table in test.leads.items():
        possible |= table[_low_bits(runs_of(hashes, size))]
    starts = np.flatnonzero(possible)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    end = rows[np.searchsorted(rows, starts, "right")]
    suffixes = np.zeros((len(starts), window), np.uint64)
    for k in range(window):
        there = starts + k < end
        suffixes[there, k] = hashes[starts[there] + k]
    keys = _sortable(suffixes)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    # Windows whose first word begins no suffix here need no search.
    begins = np.zeros(1 << _FILTER_BITS, bool)
    begins[_low_bits(hashes[starts])] = True
    sought = np.flatnonzero(begins[_low_bits(test.words[:, 0])])
    lowest = test.words[sought]
    highest = np.where(np.arange(window) < test.length[sought, None], lowest, np.uint64(2**64 - 1))
    low = np.searchsorted(keys, _sortable(lowest), "left")
    count = np.searchsorted(keys, _sortable(highest), "right") - low
    which = np.repeat(np.arange(len(low)), count)
    inside = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    return starts[order[low[which] + inside]], sought[which]


def _longest(position: np.ndarray, which: np.ndarray, test: TestSuffixes) -> int:
    """Words of the longest verbatim match: windows that follow each other in both texts are one match."""
    shift = position - test.place[which]
    order = np.lexsort((position, shift))
    new = np.r_[True, (np.diff(shift[order]) != 0) | (np.diff(position[order]) > 1)]
    run = np.cumsum(new) - 1
    first = position[order][new]
    last = np.zeros(len(first), np.int64)
    np.maximum.at(last, run, position[order] + test.length[which[order]])
    return int((last - first).max())


def matches(column: pa.Array, test: TestSuffixes) -> Iterator[tuple[int, list[int], list[str], int]]:
    """For each text: its words, the places of hit words, the ids of the items found, and the longest match."""
    for text in text_slices(column):
        found = words_of(text, ALPHANUMERIC)
        position, which = occurrences(found.hashes, found.rows, test)
        owner = np.searchsorted(found.rows, position, "right") - 1
        order = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[order], np.arange(len(found.rows)))
        for row, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
            size = int(found.rows[row + 1] - found.rows[row])
            if low == high:
                yield size, [], [], 0
                continue
            part = order[low:high]
            length = test.length[which[part]]
            words = np.unique(np.repeat(position[part] - found.rows[row] - np.cumsum(length) + length, length) + np.arange(length.sum()))
            yield size, words.tolist(), [test.names[i] for i in np.unique(test.item[which[part]]) if test.names[i] is not None], _longest(position[part], which[part], test)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> list:
    """The test items as broadcast blocks of bounded size."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-chars // BLOCK_CHARS) or 1
    context = benchmark.sparkSession.sparkContext
    parts = (items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block) for block in range(count))
    return [context.broadcast(test_suffixes([tuple(row) for row in part.collect()], window)) for part in parts]


def _adding_matches(block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, text, _, words, items, longest = batch.columns
            found = list(matches(text, block.value))
            yield pa.RecordBatch.from_arrays(
                [
                    doc_id,
                    text,
                    pa.array([x[0] for x in found], pa.int64()),
                    pa.array([a.as_py() + x[1] if x[1] else a.as_py() for a, x in zip(words, found)], pa.list_(pa.int64())),
                    pa.array([a.as_py() + x[2] if x[2] else a.as_py() for a, x in zip(items, found)], pa.list_(pa.string())),
                    pa.array([max(a.as_py(), x[3]) for a, x in zip(longest, found)], pa.int64()),
                ],
                batch.schema.names,
            )

    return run


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
) -> DataFrame:
    """Which words of each document stand in a passage of a test item.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z
    lower-cased. A passage is `window` consecutive words of an item, or a whole item
    that has fewer words. A null or empty text has no words; an item without
    words can't be found, and one without an id counts in all but n_items and
    items_sha256. Repeated rows are judged one by one.

    Returns one row per input row: doc_id, n_words, n_hit (words inside a passage),
    n_items, items_sha256 (of the found ids, sorted as text and comma-joined),
    contaminated (n_hit > 0) and longest_match (words of the longest verbatim match).
    """
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("words"), F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("longest_match"),
    )
    for block in _blocks(benchmark, item_col, item_text_col, window):
        found = found.mapInArrow(_adding_matches(block), found.schema)
    items = F.array_sort(F.array_distinct("items"))
    n_hit = F.size(F.array_distinct("words")).cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "longest_match",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10
) -> DataFrame:
    """The documents in which no passage of a test item occurs, with all their columns as they were."""
    place = docs.columns.index(text_col)
    for block in _blocks(benchmark, item_col, item_text_col, window):

        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not words for _, words, _, _ in matches(batch.column(place), block.value)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
