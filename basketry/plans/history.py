"""Incremental loading: raw history, current versions, upserts, drift and freshness.

The raw history is append-only: it starts with a full snapshot, and each
taken delta delivery (a batch, in arrival order) appends the records whose
(order_id, row hash) pair is not yet in the history. Order ids are compared
exactly as received, untrimmed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.keys import EXTRACT_COLUMNS
from basketry.functions.parsing import parse_items
from basketry.operators.latest import latest_per_key
from basketry.sources.feed import is_order_file

HISTORY_COLUMNS = (*EXTRACT_COLUMNS, "_source_row_hash", "_loaded_at")


def unseen_versions(records: DataFrame, held: DataFrame, batch: str | None = None) -> DataFrame:
    """The loaded feed records that a history holding `held` still lacks.

    Each delivery is a batch, in arrival order. A record counts as seen if an earlier
    batch or `held` has its order id and row hash; repeats within one batch all stay.
    Only ids and hashes of the history are read, and only the feed's rows move whole.
    A column named `batch`, if wanted, tells the deliveries apart and sorts in their order.
    """
    pair = ["order_id", "_source_row_hash"]
    rows = records.select(*HISTORY_COLUMNS, F.struct("received_at", "file_name", "content_sha256").alias("_batch"))
    first = rows.groupBy(*pair).agg(F.min("_batch").alias("_batch")).join(held.select(*pair), pair, "left_anti")
    return rows.join(first, [*pair, "_batch"], "left_semi").select(*HISTORY_COLUMNS, *([F.col("_batch").alias(batch)] if batch else []))


def unseen_rows(rows: DataFrame, held: DataFrame) -> DataFrame:
    """The rows of one full load whose order id and row hash are not in `held`."""
    pair = ["order_id", "_source_row_hash"]
    return rows.select(*HISTORY_COLUMNS).join(held.select(*pair), pair, "left_anti").select(*HISTORY_COLUMNS)


def append_changed_rows(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """The history: all snapshot rows, then each delivery's records not yet present."""
    return snapshot.select(*HISTORY_COLUMNS).unionByName(unseen_versions(records, snapshot))


def with_parsed_items(orders: DataFrame) -> DataFrame:
    """Raw rows with items parsed, keeping each row's own hash and load stamp."""
    return orders.select(*HISTORY_COLUMNS).withColumn("order_items", parse_items("order_items"))


def current_orders(history: DataFrame) -> DataFrame:
    """Per order id, the history row with the latest load stamp, then the greatest row hash."""
    latest = latest_per_key(
        history,
        keys=["order_id"],
        order_by=["_loaded_at", "_source_row_hash"],
        payload=[c for c in HISTORY_COLUMNS if c != "order_id"],
    )
    return latest.select(*HISTORY_COLUMNS)


def latest_delta(records: DataFrame) -> DataFrame:
    """One loaded record per order id: the latest delivery, then the last record in it.

    Between files that arrived at the same instant, the greater name wins.
    """
    latest = latest_per_key(
        records, keys=["order_id"], order_by=["received_at", "record_number", "file_name", "_source_row_hash"],
        payload=[c for c in HISTORY_COLUMNS if c != "order_id"],
    )
    return latest.select(*HISTORY_COLUMNS)


def upsert_orders(target: DataFrame, records: DataFrame) -> DataFrame:
    """Replace every target row of an order id present in the delta, insert new ids.

    Idempotent: applying the same delta again yields the same rows.
    """
    delta = latest_delta(records)
    kept = target.select(*HISTORY_COLUMNS).join(delta.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(delta).select(*HISTORY_COLUMNS)


def order_version_counts(history: DataFrame) -> DataFrame:
    """Orders that arrived in two or more versions, with first and last arrival."""
    per_order = history.groupBy("order_id").agg(
        F.countDistinct("_source_row_hash").alias("versions"),
        F.count(F.lit(1)).alias("history_rows"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
    return per_order.where(F.col("versions") >= 2)


def load_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Row counts of two snapshots and order ids added, removed, changed or unchanged by hash.

    An id is unchanged when its set of row hashes is the same in both. Two
    aggregations: per (id, hash) which side has it, then per id.
    """
    both = previous.select("order_id", "_source_row_hash", F.lit(1).alias("_prev"), F.lit(0).alias("_cur")).unionByName(
        current.select("order_id", "_source_row_hash", F.lit(0).alias("_prev"), F.lit(1).alias("_cur"))
    )
    pairs = both.groupBy("order_id", "_source_row_hash").agg(
        F.sum("_prev").alias("_prev_rows"), F.sum("_cur").alias("_cur_rows")
    )
    ids = pairs.groupBy("order_id").agg(
        F.sum("_prev_rows").alias("_prev_rows"),
        F.sum("_cur_rows").alias("_cur_rows"),
        F.bool_and((F.col("_prev_rows") > 0) == (F.col("_cur_rows") > 0)).alias("_same"),
    )
    in_prev = F.col("_prev_rows") > 0
    in_cur = F.col("_cur_rows") > 0
    return ids.agg(
        F.sum("_prev_rows").cast("long").alias("rows_previous"),
        F.sum("_cur_rows").cast("long").alias("rows_current"),
        F.count_if(in_cur & ~in_prev).alias("ids_added"),
        F.count_if(in_prev & ~in_cur).alias("ids_removed"),
        F.count_if(in_prev & in_cur & ~F.col("_same")).alias("ids_changed"),
        F.count_if(in_prev & in_cur & F.col("_same")).alias("ids_unchanged"),
    ).select(
        F.coalesce("rows_previous", F.lit(0)).alias("rows_previous"),
        F.coalesce("rows_current", F.lit(0)).alias("rows_current"),
        "ids_added", "ids_removed", "ids_changed", "ids_unchanged",
    )


def source_freshness(
    deliveries: DataFrame,
    as_of: dt.datetime,
    warn_after: dt.timedelta = dt.timedelta(hours=12),
    error_after: dt.timedelta = dt.timedelta(hours=24),
) -> DataFrame:
    """Age of the newest order-file delivery against warn and error limits."""
    newest = deliveries.where(is_order_file("file_name")).agg(F.max("received_at").alias("newest_received_at"))
    as_of_ts = F.lit(as_of).cast("timestamp")
    age_micros = F.unix_micros(as_of_ts) - F.unix_micros(F.col("newest_received_at"))
    age = F.floor(age_micros / F.lit(1_000_000)).cast("long")
    status = (
        F.when(F.col("newest_received_at").isNull(), F.lit("error"))
        .when(age_micros > F.lit(int(error_after / dt.timedelta(microseconds=1))), F.lit("error"))
        .when(age_micros > F.lit(int(warn_after / dt.timedelta(microseconds=1))), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return newest.select("newest_received_at", age.alias("age_seconds"), status.alias("status"))


def change_log(history: DataFrame) -> DataFrame:
    """One row per field that differs between an order's version and the version before.

    An order's version at an instant is its row with that load stamp, the one with the
    greatest hash if there are several. Orders that never changed are left out before
    their texts are sorted.
    """
    stamps = history.groupBy("order_id").agg(F.min("_loaded_at").alias("_first"), F.max("_loaded_at").alias("_last"))
    changed = history.join(stamps.where(F.col("_first") < F.col("_last")), "order_id", "left_semi")
    fields = [c for c in EXTRACT_COLUMNS if c != "order_id"]
    versions = latest_per_key(changed, ["order_id", "_loaded_at"], ["_source_row_hash"], fields)
    by_time = Window.partitionBy("order_id").orderBy("_loaded_at")
    pairs = versions.select(
        "order_id", F.col("_loaded_at").alias("changed_at"), F.row_number().over(by_time).alias("_version"),
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lag(c).over(by_time).alias("old_value"), F.col(c).alias("new_value"))
            for c in fields
        ]).alias("_fields"),
    )
    each = pairs.where(F.col("_version") > 1).select("order_id", "changed_at", F.inline("_fields"))
    return each.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
