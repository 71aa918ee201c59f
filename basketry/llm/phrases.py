"""Phrases whose words stand together more often than their parts do, counted in burst tries.

Each task counts phrases in hash containers that hang under a shallow trie over the ids of
their leading words. A container that grows too large bursts into children on the next bits,
and when the trie is full its largest subtree leaves as a sorted run. Spark brings the runs
of a prefix together and adds them up.

Phrases are counted length by length. One can't be frequent unless its parts are, so each
count leaves out what the one before ruled out; a bitmap of fixed size tells which.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.joins import join_counted
from basketry.llm.tokens import TextSlice, alphabet, mix, runs_of, text_slices, words_of

BREAKS = b".,;:!?\n\x0b\x0c\r"
PHRASE_WORDS = alphabet(b" \t" + BREAKS)
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(BREAKS)] = True

#: Distinct phrases in one container, and in all of a task's containers.
BURST, HELD = 50_000, 800_000
#: Rows and bytes of text that a task counts at once.
SLICE_ROWS, SLICE_BYTES = 1_000, 1 << 18
BRANCH_BITS = 4
#: Cells of the bitmap of frequent phrases: 8 MB, however many there are. Phrases that share a cell are counted in vain, never lost.
CELL_BITS = 26
COUNTED = "lang string, head binary, branch byte, rest binary, text string, f long"


@dataclass
class Counts:
    """Phrases by hash: the ids of their words, how often they occur, and for single words their text."""

    codes: np.ndarray
    words: np.ndarray
    f: np.ndarray
    texts: np.ndarray | None = None

    def take(self, rows) -> Counts:
        return Counts(self.codes[rows], self.words[rows], self.f[rows], None if self.texts is None else self.texts[rows])

    @staticmethod
    def merged(parts: list[Counts]) -> Counts:
        """All parts as one, sorted by hash, with equal phrases added up."""
        names = ("codes", "words", "f") if parts[0].texts is None else ("codes", "words", "f", "texts")
        every = Counts(*(np.concatenate([getattr(p, name) for p in parts]) for name in names))
        every = every.take(np.argsort(every.codes, kind="stable"))
        heads = np.flatnonzero(np.r_[True, every.codes[1:] != every.codes[:-1]])
        total = np.add.reduceat(every.f, heads)
        merged = every.take(heads)
        merged.f = total
        return merged


@dataclass
class Node:
    """A container of counts, or once it burst, its children by the next bits of the words' ids."""

    depth: int = 0
    parts: list[Counts] = field(default_factory=list)
    children: dict[int, Node] | None = None
    size: int = 0

    def add(self, counts: Counts) -> None:
        self.size += len(counts.codes)
        if self.children is None:
            self.parts.append(counts)
            if self.size > BURST:
                self.parts = [Counts.merged(self.parts)]
                self.size = len(self.parts[0].codes)
                if self.size > BURST // 2 and self.depth < 64 * counts.words.shape[1] // BRANCH_BITS - 1:
                    held, self.parts, self.children = self.parts[0], [], {}
                    self._deal(held)
        else:
            before = sum(c.size for c in self.children.values())
            self._deal(counts)
            self.size += sum(c.size for c in self.children.values()) - before - len(counts.codes)

    def _deal(self, counts: Counts) -> None:
        word, level = divmod(self.depth, 64 // BRANCH_BITS)
        branch = (counts.words[:, word] >> np.uint64(64 - BRANCH_BITS * (level + 1))).astype(np.int64) % (1 << BRANCH_BITS)
        for value in np.unique(branch):
            self.children.setdefault(int(value), Node(self.depth + 1)).add(counts.take(branch == value))

    def run(self) -> Iterator[Counts]:
        """The containers of this subtree in the order of their prefixes; each leaves the subtree when it is given out."""
        if self.children is None:
            if self.parts:
                parts, self.parts = self.parts, []
                yield Counts.merged(parts)
        else:
            for value in sorted(self.children):
                yield from self.children.pop(value).run()


def _binary(words: np.ndarray) -> pa.Array:
    """The word ids of each row as one binary value."""
    n, width = words.shape
    ends = np.arange(n + 1, dtype=np.int32) * (8 * width)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(words).tobytes())])


def _rows(lang: str, counts: Counts) -> pa.RecordBatch:
    """A sorted run. Its prefix is the first word and three bits of the whole, which split what follows a very frequent word."""
    branch = (counts.codes >> np.uint64(61)).astype(np.int8)
    counts, branch = counts.take(order := np.lexsort((branch, counts.words[:, :1].sum(1)))), branch[order]
    return pa.RecordBatch.from_arrays(
        [
            pa.repeat(pa.scalar(lang, pa.string()), len(branch)), _binary(counts.words[:, :1]), pa.array(branch), _binary(counts.words[:, 1:]),
            pa.nulls(len(branch), pa.string()) if counts.texts is None else pa.array(counts.texts, pa.string()), pa.array(counts.f, pa.int64()),
        ],
        ["lang", "head", "branch", "rest", "text", "f"],
    )


def _seed(lang: str) -> np.uint64:
    return np.frombuffer(hashlib.sha256(lang.encode()).digest()[:8], np.uint64)[0]


def _cells(hashes: np.ndarray, lang: str) -> np.ndarray:
    """The cell of each phrase in the bitmap of frequent ones."""
    return (mix(hashes ^ _seed(lang)) & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


def _marked(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Which cells are set in a bitmap of eight cells a byte; unpacked it would take eight times the memory in every task."""
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


def slice_counts(text: TextSlice, lang: str, length: int, frequent: np.ndarray | None) -> Counts:
    """Count the phrases of a slice of texts, leaving out those with a part of `length` - 1 words that isn't frequent."""
    found = words_of(text, PHRASE_WORDS)
    n = max(len(found.hashes) - length + 1, 0)
    breaks = np.r_[0, np.cumsum(_IS_BREAK[text.data])]
    # Grows at each break and each new text, so a phrase lies within one piece if both its ends agree.
    piece = breaks[found.starts] + np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))
    fits = piece[:n] == piece[length - 1 :][:n]
    if frequent is not None:
        known = _marked(frequent, _cells(runs_of(found.hashes, length - 1), lang))
        fits &= known[:n] & known[1 : n + 1]
    at = np.flatnonzero(fits)
    codes, first, f = np.unique(runs_of(found.hashes, length)[at], return_index=True, return_counts=True)
    at = at[first]
    texts = None
    if length == 1:
        data, texts = text.data.tobytes(), np.full(len(at), None, object)
        texts[:] = [data[a:b].lower().decode() for a, b in zip(found.starts[at], found.ends[at])]
    return Counts(codes, found.hashes[at[:, None] + np.arange(length)], f, texts)


def _texts_of(batch: pa.RecordBatch, lang: str) -> Iterator[TextSlice]:
    """The texts of one language, of which only a few rows are copied at a time."""
    for start in range(0, batch.num_rows, SLICE_ROWS):
        rows = batch.slice(start, SLICE_ROWS)
        yield from text_slices(rows.column(1).filter(pc.equal(rows.column(0), lang)), SLICE_BYTES)


def _counting(length: int, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, Node] = {}
        words: dict[str, int] = {}
        bits = None if frequent is None else frequent.value
        for batch in batches:
            # Language by language, so that phrases of one meet in memory more often.
            for lang in batch.column(0).unique().to_pylist():
                for text in _texts_of(batch, lang):
                    counts = slice_counts(text, lang, length, bits)
                    if not len(counts.codes):
                        continue
                    words[lang] = words.get(lang, 0) + int(counts.f.sum())
                    tries.setdefault(lang, Node()).add(counts)
                    while sum(t.size for t in tries.values()) > HELD:
                        full = max(tries, key=lambda k: tries[k].size)
                        trie = tries[full]
                        if trie.children:
                            largest = max(trie.children, key=lambda k: trie.children[k].size)
                            spilled = trie.children.pop(largest)
                            trie.size -= spilled.size
                        else:
                            spilled = tries.pop(full)
                        yield from (_rows(full, part) for part in spilled.run())
        for lang, trie in tries.items():
            yield from (_rows(lang, part) for part in trie.run())
        if length == 1:
            # The root of a language's trie, a phrase without words, counts all its words.
            for lang, count in words.items():
                yield _rows(lang, Counts(np.zeros(1, np.uint64), np.zeros((1, 0), np.uint64), np.array([count])))

    return run


def _frequent_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [
            int(_cells(runs_of(np.frombuffer(words, np.uint64), len(words) // 8)[:1], lang)[0])
            for lang, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if words
        ]
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64())], ["cell"])


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Which cells hold a frequent phrase, as bytes of eight cells each."""
    cells = phrases.select("lang", "words").mapInArrow(_frequent_cells, "cell long").select((F.col("cell") + 1).alias("cell"))
    # 2 ** 15 cells a row, so at most 2 ** (CELL_BITS - 15) rows reach the driver.
    rows = cells.groupBy(F.bitmap_bucket_number("cell").alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    held = np.zeros((1 << (CELL_BITS - 15), 4096), np.uint8)
    for row in rows.collect():
        held[row.n - 1] = np.frombuffer(row.bits, np.uint8)
    return held.ravel()


def count_phrases(docs: DataFrame, most_words: int, least: int) -> DataFrame:
    """All phrases of (lang, text) that occur `least` times or more: (lang, words, text, f).

    `words` are the ids of the words, 8 bytes each. Single words come with their text, and
    a phrase without words has the number of all words of the language.
    """
    phrases = frequent = None
    prefix = ["lang", "head", "branch"]
    for length in range(1, most_words + 1):
        runs = docs.mapInArrow(_counting(length, frequent), COUNTED).repartition(*prefix).groupBy(*prefix, "rest")
        # Only single words have a text, and without texts Spark can add up in a hash table.
        summed = runs.agg(F.sum("f").alias("f"), F.min("text").alias("text")) if length == 1 else runs.agg(F.sum("f").alias("f")).withColumn("text", F.lit(None).cast("string"))
        words = F.concat("head", "rest").alias("words")
        found = summed.where((F.col("f") >= least) | (F.length("head") == 0)).select("lang", words, "text", "f").checkpoint()
        phrases = found if phrases is None else phrases.union(found)
        if length < most_words:
            frequent = docs.sparkSession.sparkContext.broadcast(_bitmap(found))
    return phrases


def _inner(words, size):
    """All shorter phrases of two or more words within a phrase."""
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(0), size - k), lambda start: F.substring(words, start * 8 + 1, k * 8)
    )))


def mine_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 4, least: int = 30, covered: int = 80, top: int = 2000
) -> DataFrame:
    """The phrases of each language that hold together best.

    Texts, with A-Z lower-cased, are cut into pieces at `.,;:!?` and line breaks, and those into
    words at blanks and tabs. A phrase has 2 to `most_words` words of one piece and occurs at
    least `least` times. It scores 2,000,000 a / (l + r), rounded down: a is its own count, l
    and r are those of its two parts, cut where that is lowest. A phrase is left out if
    `covered` percent of its occurrences or more lie in one longer phrase. A missing language
    counts as `und`, a null text as empty; repeated rows count each time, and an empty table
    gives no rows.

    Returns the first `top` phrases of each language by score, count and text: lang, rank,
    phrase, a, l, r, n (all words of the language) and score.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counted = count_phrases(texts, most_words, least)
    known = counted.select("lang", F.col("words").alias("part"), F.col("f").alias("part_f"))
    size = (F.length("words") / 8).cast("int")
    phrases = counted.where(size >= 2).select("lang", "words", F.col("f").alias("a"), size.alias("size"))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    for side, part in (("l", F.substring("words", F.lit(1), F.col("cut") * 8)), ("r", F.substring("words", F.col("cut") * 8 + 1, F.col("size") * 8))):
        cuts = join_counted(cuts.withColumn("part", part), known, ["lang", "part"]).withColumnRenamed("part_f", side).drop("part")
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (l + r)")
    scored = cuts.groupBy("lang", "words", "a", "size").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    longer = (
        phrases.where("size > 2").select("lang", "a", F.explode(_inner(F.col("words"), F.col("size"))).alias("words"))
        .groupBy("lang", "words").agg(F.max("a").alias("within"))
    )
    kept = join_counted(scored, longer, ["lang", "words"], "left").where(F.coalesce(100 * F.col("within") < covered * F.col("a"), F.lit(True)))
    spelled = counted.where(F.length("words") == 8).select("lang", F.col("words").alias("word"), "text")
    each = kept.select("*", F.posexplode(F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.substring("words", i * 8 + 1, F.lit(8)))).alias("i", "word"))
    named = join_counted(each, spelled, ["lang", "word"]).groupBy("lang", "words", "a", "best").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "text"))), lambda w: w["text"]), " ").alias("phrase")
    )
    totals = counted.where(F.length("words") == 0).select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return join_counted(ranked, totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )
