"""Comparing rows within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.connected import components, join_spread


def link_within(members: DataFrame, group: str, cell_rows: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Edges that connect the rows of each group as comparing all pairs in it would.

    `members` says in `n` how many rows a group has. `compare` takes (group, cell, node) and returns
    edges (hub, node) between the linked rows of each cell. A group of up to `cell_rows` rows
    is one cell. A larger one is cut into chunks, and one of its rows is put into each of them.
    Rows that this connects are done, which for copies of one text are nearly all. Only the
    others still have to meet every row of the group.
    """
    few = members.where(F.col("n") <= cell_rows).select(group, F.lit(0).cast("long").alias("cell"), "node")
    large = members.where(F.col("n") > cell_rows)
    if large.isEmpty():
        return compare(few)
    large = large.select(group, "node", "n").checkpoint()
    rows, chunks = large.count(), F.ceil(F.col("n") / cell_rows)
    dealt = lambda count: F.pmod(F.xxhash64("node", group), count).cast("long")
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), (count - 1).cast("long")))
    centres = large.groupBy(group).agg(F.min("node").alias("centre"), F.first("n").alias("n"))
    everywhere = centres.select(group, numbers(chunks).alias("cell"), F.col("centre").alias("node"))
    # The centre's own chunk holds it twice, which adds no edge.
    first = compare(few.union(large.select(group, dealt(chunks).alias("cell"), "node")).union(everywhere)).checkpoint()

    roots = components(first).checkpoint()
    reached = centres.join(roots, F.col("centre") == F.col("node"), "left").select(group, F.col("root").alias("reached"), F.col("n").alias("size"))
    left = join_spread(large, reached, group, "size", rows).join(roots, "node", "left")
    left = left.where("root is null or reached is null or root != reached").select(group, "node", "n").checkpoint()
    if left.isEmpty():
        return first
    sizes = left.groupBy(group).agg(F.count("*").alias("left")).withColumn("parts", F.ceil(F.col("left") / cell_rows))
    own = join_spread(left, sizes, group, "left", rows).select(group, "node", (dealt(F.col("parts")) * chunks).alias("part"), numbers(chunks).alias("chunk"))
    # The groups' own sizes say how many of their rows this join spreads.
    counted = sizes.join(centres.select(group, F.col("n").alias("size")), group).select(group, "parts", "size")
    others = join_spread(large, counted, group, "size", rows).select(group, "node", dealt(chunks).alias("chunk"), chunks.alias("chunks"), numbers(F.col("parts")).alias("part"))
    cells = own.select(group, (F.col("part") + F.col("chunk")).alias("cell"), "node").union(
        others.select(group, (F.col("part") * F.col("chunks") + F.col("chunk")).alias("cell"), "node")
    )
    return first.union(compare(cells))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only complete groups of rows with equal `keys`, and where each group starts.

    The rows must arrive sorted by the keys.
    """
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = _starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]).combine_chunks(), starts[:-1]
        rest = table.slice(starts[-1]) if len(starts) else None
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), np.zeros(1, np.int64)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, np.int64)
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def stars(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join each connected part of `count` rows to its first row.

    `near(row, others)` says which of the others are linked with the row. A row that
    has been reached is never compared as an other again, so a tight group costs
    one pass and returns one edge a row, not one a pair.
    """
    left, hubs, reached = np.arange(count), [], []
    while len(left) > 1:
        hub, left = left[0], left[1:]
        queue = [hub]
        while queue and len(left):
            hit = near(queue.pop(), left)
            found, left = left[hit], left[~hit]
            queue.extend(found)
            hubs.append(np.full(len(found), hub))
            reached.append(found)
    if not hubs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hubs), np.concatenate(reached)
