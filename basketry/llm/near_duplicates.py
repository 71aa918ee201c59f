"""Near-duplicate documents by one-permutation MinHash.

Each document becomes a set of word shingles, and one hash function sketches the
set: the hash range is cut into bins and each bin keeps its smallest hash. An empty
bin borrows from another bin by a rule that all documents share, which keeps the
chance that two sketches agree in a bin equal to the similarity of the sets.
Runs of bins are the keys of buckets; in a bucket, documents with similar sketches
are joined by star-shaped edges, and the sets of each joined group are then
compared exactly. Small sets are compared exactly in the bucket already, as many short
texts can share a bucket, such as comments that begin alike, without being similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.groups import link_within, stars, whole_groups
from basketry.llm.joins import document_key, join_counted
from basketry.llm.tokens import SPACED, mix, runs_of, text_slices, words_of
from basketry.operators.connected import components, join_spread

BINS = 256
BAND_BINS = 5
BANDS = BINS // BAND_BINS
#: Sketches differ from the true similarity by 0.027 (one standard deviation) at 256 bins.
SKETCH_SLACK = 0.13
#: Two shingles in one bin shift the sketch of a smaller set too far to judge it by.
SKETCHED_SHINGLES = 64
BUCKET_CELL_ROWS = 2000
CLUSTER_CELL_ROWS = 1000
_BORROW = (mix(np.arange(BINS * 2048, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(BINS, 2048)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, sorted; a shorter text is one shingle."""
    for text in text_slices(column):
        found = words_of(text, SPACED)
        runs = runs_of(found.hashes, words)
        for low, high in zip(found.rows[:-1], found.rows[1:]):
            if high - low >= words:
                yield np.unique(runs[low : high - words + 1])
            elif high > low:
                yield runs_of(found.hashes[low:high], words)[:1]
            else:
                yield np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """16 bits for each bin of a sorted, non-empty set of hashes."""
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    heads = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    full = np.zeros(BINS, bool)
    full[bins[heads]] = True
    lowest = np.zeros(BINS, np.uint16)
    lowest[bins[heads]] = mix(shingles[heads]).astype(np.uint16)
    source = np.arange(BINS)
    empty, at = np.flatnonzero(~full), 0
    while len(empty) and at < _BORROW.shape[1]:
        tried = _BORROW[empty, at : at + 16]
        hit = full[tried]
        found = hit.any(1)
        source[empty[found]] = tried[found, hit[found].argmax(1)]
        empty, at = empty[~found], at + 16
    source[empty] = bins[0]
    return lowest[source]


def _node(shingles: np.ndarray) -> int | None:
    """A number that stands for a whole set; an empty set has none."""
    if not len(shingles):
        return None
    with np.errstate(over="ignore"):
        both = shingles.sum(dtype=np.uint64) ^ mix(np.bitwise_xor.reduce(shingles, keepdims=True) + np.uint64(len(shingles)))[0]
    return int(both.astype(np.int64))


def _sketched(words: int, limit: int):
    """Sketch all texts; sets of fewer than `limit` shingles are kept as they are too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, sketches, small = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                nodes.append(_node(shingles))
                sketches.append(sketch(shingles).tobytes() if len(shingles) else None)
                small.append(shingles.tobytes() if 0 < len(shingles) < limit else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()), pa.array(small, pa.binary())],
                ["doc_id", "node", "n_shingles", "sketch", "small"],
            )

    return run


def _in_common(sets: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many shingles each row of `sets` shares with the same row of `others`; rows are filled up with zeros."""
    both = np.sort(np.concatenate([sets, others], axis=1), axis=1)
    return ((both[:, 1:] == both[:, :-1]) & (both[:, 1:] != 0)).sum(1)


def _bucket_stars(least: float, ratio: float, limit: int):
    """Edges between the rows of each bucket cell whose sketches agree in `least` of the bins, or whose small sets have that ratio in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket", "cell"]):
            node, size = table["node"].to_numpy(), table["n_shingles"].to_numpy()
            bins = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, BINS)
            known = np.flatnonzero(size < limit)
            sets, place = np.zeros((len(known), limit), np.uint64), np.zeros(len(node), np.int64)
            place[known] = np.arange(len(known))
            shingles = np.frombuffer(b"".join(s for s in table["small"].to_pylist() if s is not None), np.uint64)
            sets[np.arange(limit) < size[known, None]] = shingles

            def alike(rows: np.ndarray, others: np.ndarray, bins=bins, size=size, sets=sets, place=place) -> np.ndarray:
                """Which of the paired rows may be linked."""
                low, high = np.minimum(size[rows], size[others]), np.maximum(size[rows], size[others])
                close = low >= ratio * high
                small, large = np.flatnonzero(close & (low < SKETCHED_SHINGLES)), np.flatnonzero(close & (low >= SKETCHED_SHINGLES))
                common = _in_common(sets[place[rows[small]]], sets[place[others[small]]])
                close[small] = common >= ratio * (low[small] + high[small] - common)
                close[large] = (bins[rows[large]] == bins[others[large]]).mean(1) >= least
                return close

            def near(row: int, others: np.ndarray, alike=alike) -> np.ndarray:
                return alike(np.full(len(others), row), others)

            counts = np.diff(np.r_[starts, len(node)])
            hub = np.repeat(starts, counts)
            close = np.zeros(len(node), bool)
            for low in range(0, len(node), 4096):
                rows = np.arange(low, min(low + 4096, len(node)))
                close[rows] = alike(rows, hub[rows])
            hubs, reached = [], []
            for start, count, linked in zip(starts, counts, np.add.reduceat(close, starts)):
                if linked == count:
                    continue
                close[start : start + count] = False
                if count > 2:
                    a, b = stars(count, lambda row, others, start=start: near(start + row, start + others))
                    hubs.append(node[start + a])
                    reached.append(node[start + b])
            hubs.append(node[hub[close]])
            reached.append(node[close])
            yield _edges(np.concatenate(hubs), np.concatenate(reached))

    return run


def _edges(hubs: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    kept = hubs != nodes
    return pa.RecordBatch.from_arrays([pa.array(hubs[kept], pa.int64()), pa.array(nodes[kept], pa.int64())], ["hub", "node"])


def _hashed_sets(words: int):
    """The set of each (node, text), without texts that only share their id with the node's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(node, s.tobytes()) for node, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words)) if _node(s) == node]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())], ["node", "shingles"])

    return run


def _exact_stars(percent: int):
    """Edges between the rows of each cluster cell whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["cluster", "cell"]):
            node, sets = table["node"].to_numpy(), table["shingles"].to_pylist()
            hubs, reached = [], []
            for start, end in zip(starts, np.r_[starts[1:], len(node)]):
                size = np.array([len(s) // 8 for s in sets[start:end]])
                first = np.r_[0, np.cumsum(size)[:-1]]
                vocabulary, place = np.unique(np.frombuffer(b"".join(sets[start:end]), np.uint64), return_inverse=True)
                mark = np.zeros(len(vocabulary), np.int64)

                def near(row: int, others: np.ndarray, size=size, first=first, place=place, mark=mark) -> np.ndarray:
                    own = place[first[row] : first[row] + size[row]]
                    mark[own] = 1
                    if len(others) * 4 < len(size):
                        common = np.array([mark[place[first[o] : first[o] + size[o]]].sum() for o in others])
                    else:
                        common = np.add.reduceat(mark[place], first)[others]
                    mark[own] = 0
                    return 100 * common >= percent * (size[others] + size[row] - common)

                a, b = stars(end - start, near)
                hubs.append(node[start + a])
                reached.append(node[start + b])
            yield _edges(np.concatenate(hubs), np.concatenate(reached))

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard similarity of `percent` or more.

    Words are runs of characters other than white space, with A-Z lower-cased. A text
    with fewer words is one shingle; a null text or one without words has none and is
    linked with nothing. Copies that repeat an id are one document. Rows without an id
    are grouped only with documents of exactly the same set.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id
    that links lead to, its own included) and kept (doc_id = component_id).
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # The larger of two sets that may be linked, if the smaller one is small.
    limit = SKETCHED_SHINGLES * 100 // percent + 1
    sketched = docs.mapInArrow(_sketched(words, limit), f"doc_id {id_type}, node long, n_shingles long, sketch binary, small binary").checkpoint()

    # Documents with the same set are one node, so exact copies never meet in a bucket.
    nodes = sketched.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("small").alias("small"), F.count("*").alias("copies")
    ).checkpoint()
    band = lambda b: F.xxhash64(b, F.substring("sketch", b * (2 * BAND_BINS) + 1, F.lit(2 * BAND_BINS)))
    keys = nodes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    shared = (
        keys.groupBy("bucket").agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")
        )
        .where("n > 1")
        # Bands often gather the same documents; such a group is looked at once.
        .groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    )

    def compare_sketches(cells: DataFrame) -> DataFrame:
        return (
            cells.join(nodes.select("node", "n_shingles", "sketch", "small"), "node")
            .select("bucket", "cell", "node", "n_shingles", "sketch", "small")
            .repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
            .mapInArrow(_bucket_stars(percent / 100 - SKETCH_SLACK, percent / 100, limit), "hub long, node long")
        )

    members = keys.join(shared, "bucket").distinct().checkpoint()
    clusters = components(link_within(members, "bucket", BUCKET_CELL_ROWS, compare_sketches)).withColumnRenamed("root", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    wanted = clusters.join(nodes.select("node", "first_id"), "node").select("node", F.col("first_id").alias("doc_id"))
    sets = join_counted(docs, wanted, "doc_id").select("node", "text").mapInArrow(_hashed_sets(words), "node long, shingles binary")

    def compare_sets(cells: DataFrame) -> DataFrame:
        return (
            cells.join(sets, "node").select("cluster", "cell", "node", "shingles")
            .repartition("cluster", "cell").sortWithinPartitions("cluster", "cell", "node")
            .mapInArrow(_exact_stars(percent), "hub long, node long")
        )

    roots = components(link_within(clusters.join(sizes, "cluster"), "cluster", CLUSTER_CELL_ROWS, compare_sets))
    rooted = nodes.select("node", "first_id", "copies").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = rooted.join(smallest, "root").select("node", "component_id", "copies").checkpoint()
    rows = sketched.select("doc_id", "node", "n_shingles")
    linked = join_spread(rows.where("node is not null"), grouped, "node", "copies", rows.count()).select("doc_id", "n_shingles", "component_id")
    alone = rows.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (
        linked.union(alone).withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, with all its columns.

    Here rows that share an id, or have none, are compared like any others, and a row that
    repeats both id and text stays once. Texts without words are all kept.
    """
    keyed = docs.withColumn("__key", document_key(id_col, text_col))
    found = near_duplicates(keyed, "__key", text_col, words, percent)
    decided = (
        found.where("n_shingles > 0").groupBy("doc_id").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
        .where("not kept or n > 1").select(F.col("doc_id").alias("__decided"), "kept").checkpoint()
    )
    same = F.col("__key") == F.col("__decided")
    left = join_counted(keyed, decided.where("not kept").select("__decided"), same, "left_anti")
    repeated = decided.where("kept").select("__decided")
    if not repeated.isEmpty():
        once = join_counted(left, repeated, same, "left_semi").dropDuplicates(["__key"])
        left = join_counted(left, repeated, same, "left_anti").union(once)
    return left.drop("__key")
