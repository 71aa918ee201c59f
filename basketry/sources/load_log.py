"""An append-only log of snapshot loads, for auditing loads over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.keys import EXTRACT_COLUMNS
from basketry.sources.extract import ExtractError
from basketry.sources.snapshot import invalid_items, load_snapshot, with_audit_columns
from basketry.sources.warehouse import Warehouse

LOG_TABLE = "load_history"
LOG_SCHEMA = (
    "run int, source string, loaded_at timestamp, status string, rows_extracted long, distinct_rows long, "
    "rows_rejected long, rows_published long, published_version int"
)


def logged_load(warehouse: Warehouse, source: str, extract: DataFrame, loaded_at: dt.datetime) -> bool:
    """Load an extract as `load_snapshot` does and append one row on how it went; True if it was published.

    Runs and published versions are numbered from 1. A failed run leaves the raw table and
    its version as they were, and no run changes the row of another.
    """
    spark = warehouse.spark
    before = None
    if warehouse.exists(LOG_TABLE):
        before = warehouse.table(LOG_TABLE).agg(F.max("run").alias("run"), F.max("published_version").alias("version")).first()
    # What can't be counted because a column is missing stays NULL.
    n, n_distinct, rejected = extract.count(), None, None
    if set(EXTRACT_COLUMNS) <= set(extract.columns):
        n_distinct = with_audit_columns(extract, loaded_at).agg(F.count_distinct("_source_row_hash")).first()[0]
        rejected = invalid_items(extract).count()
    version = before.version if before else None
    try:
        load_snapshot(warehouse, extract, loaded_at)
        published, version = True, (version or 0) + 1
    except ExtractError:
        published = False
    entry = (
        (before.run if before else 0) + 1, source, loaded_at, "published" if published else "failed", n, n_distinct,
        rejected, n if published else 0, version,
    )
    warehouse.append_table(spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1), LOG_TABLE)
    return published
