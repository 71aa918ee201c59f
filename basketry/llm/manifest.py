"""A Merkle manifest of a corpus: one digest that fixes every row, and a proof for each.

Each group of rows (a language) is a binary hash tree over its rows in the order of
their ids, and the groups' top digests are the leaves of one more tree. Only every
`SPAN`-th level of a tree is stored. A proof needs the nodes between: they are computed
again from the stored nodes of one aligned subtree, give their siblings, and are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.joins import join_counted

#: Levels from one stored level to the next; a subtree between them has at most 2 ** SPAN stored nodes.
SPAN = 4
#: What stands left and right of a node when it is hashed into the next one; both are empty if it is alone.
STEPS = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's `place` in its group, from 0, and the group's number of `nodes`.

    Rows are sorted in ranges over all tasks, so a group may hold any share of the rows.
    """
    sorted_rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    held = sorted_rows.withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}).checkpoint()
    parts = held.groupBy(group, "__part").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        group, "__part", (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__n").over(Window.partitionBy(group)).alias("nodes"),
    )
    return join_counted(held, starts, [group, "__part"]).withColumn("place", F.col("__row") + F.col("__shift")).drop("__part", "__row", "__shift")


def _up(nodes: Column) -> Column:
    """The next level: each two nodes become their hash, and so does a last one left alone."""
    pairs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / 2).cast("int") - 1)
    return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))


def _times(n: Column) -> Column:
    """The numbers from 0 to n - 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


@dataclass
class Levels:
    """The stored levels of some trees, lowest first, each as subtrees (tree, block, up, nodes, kept), and the trees' top digests.

    `nodes` are a subtree's stored digests, `up` is the number of levels to its top, and
    `kept` is what the leaves carry.
    """

    stored: list[DataFrame]
    tops: DataFrame


def build_levels(leaves: DataFrame) -> Levels:
    """Hash trees over the leaves (tree, place, nodes, digest, kept), where `nodes` is the number of leaves of the tree."""
    stored, level = [], leaves
    while True:
        height = F.when(F.col("nodes") > 1, F.length(F.bin(F.col("nodes") - 1))).otherwise(0)
        blocks = (
            level.groupBy("tree", "nodes", F.shiftright("place", SPAN).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "kept"))).alias("rows"))
            .select("tree", "block", "nodes", F.least(F.lit(SPAN), height).alias("up"), "rows").checkpoint()
        )
        stored.append(blocks.select("tree", "block", "up", F.col("rows.digest").alias("nodes"), F.col("rows.kept").alias("kept")))
        top = F.get(F.reduce(_times(F.col("up")), F.col("rows.digest"), lambda nodes, _: _up(nodes)), F.lit(0))
        left = F.ceil(F.col("nodes") / 2**SPAN).cast("long")
        # A tree that has reached its top goes on as a single node, which stays as it is.
        level = blocks.select("tree", F.col("block").alias("place"), left.alias("nodes"), top.alias("digest"), F.lit(None).cast("string").alias("kept"))
        if blocks.where(F.col("nodes") > 2**SPAN).isEmpty():
            return Levels(stored, level.select("tree", "digest"))


def proofs(levels: Levels, beyond: DataFrame) -> DataFrame:
    """The steps from each leaf to the root, as (tree, digest, kept, steps, top).

    `beyond` has each tree's `top` digest and the `steps` from there. The work goes down from
    the tops: a subtree's nodes continue with the steps of its own top.
    """
    above = beyond.select("tree", F.lit(0).cast("long").alias("block"), F.col("steps").alias("above"), "top")
    for blocks in reversed(levels.stored):
        again = F.reduce(_times(F.col("up")), F.array("nodes"), lambda found, _: F.concat(found, F.array(_up(F.element_at(found, -1)))))

        def step(level: Column, place: Column) -> Column:
            row, at = F.get(F.col("levels"), level), F.call_function("shiftright", place, level)
            odd = at % 2 == 1
            before, after = F.when(odd, F.get(row, at - 1)).otherwise(""), F.when(odd, "").otherwise(F.coalesce(F.get(row, at + 1), F.lit("")))
            return F.struct(before.alias("before"), after.alias("after"))

        each = F.transform("nodes", lambda node, i: F.struct(
            node.alias("digest"), F.get("kept", i).alias("kept"), (F.shiftleft("block", SPAN) + i).alias("place"),
            F.concat(F.transform(_times(F.col("up")), lambda level: step(level, i)), F.col("above")).alias("steps"),
        ))
        rows = blocks.join(above, ["tree", "block"]).withColumn("levels", again).select("tree", "top", F.explode(each).alias("n")).select("tree", "top", "n.*")
        above = rows.select("tree", F.col("place").alias("block"), F.col("steps").alias("above"), "top")
    return rows.select("tree", "digest", "kept", "steps", "top")


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf and its steps lead to."""
    return F.reduce(steps, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings on the way to the root, from left to right in each level."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def prove_rows(docs: DataFrame, hashed: list[Column], id_col: str = "doc_id", group_col: str = "lang", kept: Column | None = None) -> DataFrame:
    """The manifest of `docs`, with a proof for each row that it belongs to it.

    `hashed` are the values that a row's leaf fixes. Groups are ordered by name, null first,
    and rows within a group by id, null first. Rows that share an id are ordered by their
    leaves, and equal rows are leaves of their own. An empty table gives no rows.

    Returns one row per input row: doc_id, leaf, subroot (the top of its group's tree), root,
    steps (what to hash the leaf with on its way to the root, see `fold`) and kept, which may
    hold any value computed from the row.
    """
    # Only digests and ids are moved; the texts are read once.
    group = F.col(group_col).cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(id_col).alias("id"), row_digest(*hashed).alias("digest"),
        (F.lit(None).cast("string") if kept is None else kept).alias("extra"),
    ).checkpoint()
    placed = numbered(leaves, "tree", ["id", "digest"])
    levels = build_levels(placed.select("tree", "place", "nodes", "digest", F.struct("id", "extra").alias("kept")))
    tops = numbered(levels.tops.withColumn("all", F.lit("")), "all", ["tree"])
    crown = build_levels(tops.select(F.col("all").alias("tree"), "place", "nodes", "digest", F.col("tree").alias("kept")))
    root = crown.tops.select("tree", F.col("digest").alias("top"), F.array().cast(STEPS).alias("steps"))
    ends = proofs(crown, root).select(F.col("kept").alias("tree"), "steps", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return proofs(levels, ends).select(
        F.col("kept.id").alias("doc_id"), F.col("digest").alias("leaf"), "top.subroot", "top.root", "steps", F.col("kept.extra").alias("kept")
    )
