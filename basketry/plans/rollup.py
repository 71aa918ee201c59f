"""The weekly product report, kept up to date from what each order contributes.

A merge writes the delta's orders, their new contributions and the rows of the weeks
they touch; everything else stays as stored. Its cost follows the delta and the touched
weeks, not the number of orders. The newest load that holds an order or a week counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.parsing import trim_spaces
from basketry.operators.ranking import rank_desc
from basketry.plans import models as m
from basketry.plans.history import HISTORY_COLUMNS, latest_delta, with_parsed_items
from basketry.sources.load_store import Load, LoadStore

ORDERS = "merged_orders"
CONTRIBUTIONS = "order_contributions"
CONTRIBUTION_SCHEMA = (
    "order_id string, week_start date, product_id string, product_name string, revenue decimal(38,2), quantity long, lines long"
)
REPLACED = "replaced_orders"
REPORT = "weekly_report"
WEEKS = "reported_weeks"
REPORT_COLUMNS = (
    "week_start", "product_id", "product_name", "total_revenue", "total_quantity", "line_item_count", "order_count",
    "revenue_rank", "is_top_seller",
)


def order_contributions(orders: DataFrame) -> DataFrame:
    """What each order adds to a week and product: one row per (order_id, week_start, product_id)."""
    staged = m.stg_orders(with_parsed_items(orders))
    lines = m.fct_order_item(m.stg_order_items(staged), staged)
    return lines.groupBy("order_id", "week_start", "product_id").agg(
        F.max("product_name").alias("product_name"),
        F.sum("line_total").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def report_from(contributions: DataFrame) -> DataFrame:
    totals = contributions.groupBy("week_start", "product_id").agg(
        F.max("product_name").alias("product_name"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("lines").alias("line_item_count"),
        F.count(F.lit(1)).alias("order_count"),
    )
    ranked = rank_desc(totals, ["week_start"], "total_revenue", "revenue_rank")
    return ranked.withColumn("revenue_rank", F.col("revenue_rank").cast("int")).withColumn(
        "is_top_seller", F.col("revenue_rank") == 1
    ).select(*REPORT_COLUMNS)


def in_weeks(rows: DataFrame, weeks: DataFrame) -> DataFrame:
    """Rows whose week is among `weeks`, where orders without a date form a week too.

    The weeks become a plain filter, so that of a table partitioned by week only their files
    are read. There can't be more of them than the calendar has.
    """
    listed = [row.week_start for row in weeks.select("week_start").distinct().collect()]
    undated = F.col("week_start").isNull() & F.lit(None in listed)
    return rows.where(F.col("week_start").isin([week for week in listed if week is not None]) | undated)


def start_rollup(load: Load, orders: DataFrame) -> None:
    """Store a snapshot's orders, contributions and report as the state to merge into."""
    stored = load.write(ORDERS, orders.select(*HISTORY_COLUMNS))
    report = load.write(REPORT, report_from(load.write(CONTRIBUTIONS, order_contributions(stored), partition_by="week_start")))
    load.write(WEEKS, report.select("week_start").distinct())


def _rows_after(held: DataFrame, delta: DataFrame, touched: DataFrame) -> DataFrame:
    """All rows of the touched orders after the merge.

    The delta replaces rows by the id as received, but an order is all rows whose trimmed
    id is the same, so rows under another spelling of a touched id still count.
    """
    held = held.withColumn("_order", trim_spaces("order_id")).join(touched.withColumnRenamed("order_id", "_order"), "_order", "left_semi")
    held = held.join(delta.select("order_id"), "order_id", "left_anti")
    newest = held.groupBy("order_id").agg(F.max("load_number").alias("load_number"))
    return held.join(newest, ["order_id", "load_number"], "left_semi").select(*HISTORY_COLUMNS).unionByName(delta)


def _current_contributions(store: LoadStore, weeks: DataFrame | None = None, orders: DataFrame | None = None) -> DataFrame:
    """Stored contributions that no later load replaced, of some weeks or some orders."""
    rows = store.table(CONTRIBUTIONS)
    if rows is None:
        return store.spark.createDataFrame([], CONTRIBUTION_SCHEMA)
    # Weeks are folder names, which read as text where no row has a date.
    rows = rows.withColumn("week_start", F.col("week_start").cast("date"))
    if weeks is not None:
        rows = in_weeks(rows, weeks)
    if orders is not None:
        rows = rows.join(orders, "order_id", "left_semi")
    replaced = store.table(REPLACED)
    if replaced is None:
        return rows.drop("load_number")
    newest = replaced.groupBy("order_id").agg(F.max("load_number").alias("_newest"))
    kept = rows.join(newest, "order_id", "left").where(F.col("_newest").isNull() | (F.col("load_number") == F.col("_newest")))
    return kept.drop("load_number", "_newest")


def merge_into_rollup(store: LoadStore, load: Load, records: DataFrame) -> None:
    """Merge loaded feed records into the stored orders and recompute the weeks they touch.

    A week is touched if it holds a line of a delta order before or after the merge.
    Merging the same records again leaves the report as it is.
    """
    delta = load.write(ORDERS, latest_delta(records))
    touched = load.write(REPLACED, delta.select(trim_spaces("order_id").alias("order_id")).distinct())
    fresh = load.write(CONTRIBUTIONS, order_contributions(_rows_after(store.table(ORDERS), delta, touched)), partition_by="week_start")
    before = _current_contributions(store, orders=touched)
    weeks = load.write(WEEKS, before.select("week_start").unionByName(fresh.select("week_start")).distinct())
    others = _current_contributions(store, weeks=weeks).join(touched, "order_id", "left_anti")
    load.write(REPORT, report_from(others.unionByName(fresh)))


def weekly_report(store: LoadStore) -> DataFrame:
    """The report as of the last committed load; `load_number` tells which load computed a week."""
    newest = store.table(WEEKS).groupBy("week_start").agg(F.max("load_number").alias("_newest")).withColumnRenamed("week_start", "_week")
    same = F.col("week_start").eqNullSafe(F.col("_week")) & (F.col("load_number") == F.col("_newest"))
    return store.table(REPORT).join(newest, same, "left_semi").select(*REPORT_COLUMNS, "load_number")
