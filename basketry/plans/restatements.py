"""How the figures of a week changed while late and corrected orders came in."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.keys import week_start
from basketry.functions.parsing import parse_items, parse_order_date, trim_spaces
from basketry.operators.latest import latest_per_key
from basketry.operators.nested import flatten_items, typed_lines
from basketry.plans.history import HISTORY_COLUMNS
from basketry.plans.models import line_total


def versions_known(history: DataFrame, instants: Sequence[dt.datetime]) -> DataFrame:
    """The versions of orders that were current at any of the instants, with the instants in `known_at`.

    Of the versions that arrived between two instants only the newest was ever current at
    one, and it stayed so until the next instant that brought a newer one.
    """
    times = F.array(*[F.lit(t).cast("timestamp") for t in sorted(instants)])
    since = F.size(F.filter(times, lambda t: t < F.col("_loaded_at")))
    placed = history.select(*HISTORY_COLUMNS, since.alias("_since")).where(F.col("_since") < len(instants))
    newest = latest_per_key(placed, ["order_id", "_since"], ["_loaded_at", "_source_row_hash"], [c for c in HISTORY_COLUMNS if c != "order_id"])
    until = F.lead("_since", 1, len(instants)).over(Window.partitionBy("order_id").orderBy("_since"))
    return newest.withColumn("known_at", F.slice(times, F.col("_since") + 1, until - F.col("_since"))).drop("_since")


def weekly_restatements(versions: DataFrame) -> DataFrame:
    """Revenue and orders of each week as known at each instant, from stored `versions_known`.

    Items are read once for each version, however many instants it was current at. As in the
    line fact, an order is all rows with the same trimmed id, and each of them carries the lines of all.
    """
    rows = versions.withColumn("order_id", trim_spaces("order_id"))
    keys = ["known_at", "order_id"]
    lines = typed_lines(flatten_items(rows.withColumn("order_items", parse_items("order_items")), keep=keys), keep=keys)
    sales = lines.select(F.explode("known_at").alias("known_at"), "order_id", line_total().alias("line_total")).groupBy(*keys).agg(
        F.sum("line_total").cast("decimal(38,2)").alias("revenue")
    )
    headers = rows.select(F.explode("known_at").alias("known_at"), "order_id", week_start(parse_order_date("order_date")).alias("week_start"))
    counted = headers.groupBy(*keys, "week_start").agg(F.count("*").alias("copies"))
    return counted.join(sales, keys).groupBy("known_at", "week_start").agg(
        F.sum(F.col("revenue") * F.col("copies")).cast("decimal(38,2)").alias("total_revenue"), F.count("*").alias("order_count")
    )
