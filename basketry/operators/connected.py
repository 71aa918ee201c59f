"""Groups of rows that links connect, directly or through others, where some rows may have very many links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that more than this share of all rows have are very frequent; there are fewer than 1 / HOT_SHARE of them.
HOT_SHARE = 0.001
#: Up to this many rows of a few numbers each fit into every task's memory.
BROADCAST_ROWS = 1_000_000
#: Edges that one task takes; fewer tasks leave fewer small files behind.
TASK_EDGES = 50_000


def join_spread(rows: DataFrame, values: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Join `rows` with `values`, which has one row for each key and says in `count` how many rows have it.

    Rows of very frequent keys stay where they are and get their values by broadcast, so
    that no task receives all rows of one key. `total` is at least the number of rows.
    Few rows have few keys, and then all values are broadcast and no row moves.
    """
    if total <= BROADCAST_ROWS:
        return rows.join(F.broadcast(values.drop(count)), key)
    often = F.col(count) > HOT_SHARE * total
    hot, others = F.broadcast(values.where(often).drop(count)), values.where(~often).drop(count)
    return rows.join(hot, key).union(rows.join(hot.select(key), key, "left_anti").join(others, key))


def _lowest(pairs: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours, and how many neighbours it has."""
    return pairs.groupBy("node").agg(F.min("root").alias("low"), F.count("*").alias("n")).withColumn("low", F.least("low", "node"))


def components(edges: DataFrame, first: str = "hub", second: str = "node") -> DataFrame:
    """Label every node that has an edge with the smallest node it is connected with.

    Alternates two steps until the edges no longer change: each node hangs its larger
    neighbours, then its smaller ones and itself, on the smallest neighbour. Every step
    is a grouped minimum and a join in which the edges of a node with very many of them
    stay spread over the tasks. Each step is checkpointed. Returns (node, root), roots included.
    """
    pairs = edges.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("root")
    ).distinct().checkpoint()
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        tasks = 1 + state[0] // TASK_EDGES
        pairs = pairs.coalesce(tasks)
        both = pairs.union(pairs.select("root", "node"))
        hung = (
            join_spread(both, _lowest(both), "node", "n", 2 * state[0]).where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct().coalesce(tasks).checkpoint()
        )
        moved = join_spread(hung, _lowest(hung), "node", "n", 2 * state[0])
        ends = F.explode(F.array("node", "root")).alias("node")
        pairs = moved.select(ends, F.col("low").alias("root")).where("node != root").distinct().coalesce(tasks).checkpoint()
    return pairs.union(pairs.select("root", "root").distinct())
