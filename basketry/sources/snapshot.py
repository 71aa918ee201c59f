"""Guarded full-snapshot load of an order extract into the raw table.

The load is all or nothing: the extract is checked, copied as text to a
staging table, counted, validated as JSON and only then published by
repointing the raw table's view at a new version. Any failure leaves the
previously published raw table as it was; a JSON failure also keeps the
staging table so the bad rows can be listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.keys import EXTRACT_COLUMNS, extract_row_hash
from basketry.functions.parsing import is_blank, is_json_document, parse_items
from basketry.sources.extract import ExtractError, reject_empty, require_columns
from basketry.sources.warehouse import Warehouse

RAW_TABLE = "orders_raw"
STAGING_TABLE = "orders_raw_staging"
AUDIT_COLUMNS = ("_source_row_hash", "_loaded_at")


class SnapshotRejected(ExtractError):
    """The staged extract failed validation; the staging table was kept."""


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def with_audit_columns(extract: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The eight extract columns as received, a row hash and one load stamp per run."""
    return extract.select(
        *EXTRACT_COLUMNS,
        extract_row_hash().alias("_source_row_hash"),
        F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
    )


def raw_rows(extract: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The rows a load publishes: audit columns added and items parsed to VARIANT.

    Pure transformation with no checks; `load_snapshot` adds the guards.
    """
    audited = with_audit_columns(require_columns(extract), loaded_at)
    return audited.withColumn("order_items", parse_items("order_items"))


def invalid_items(rows: DataFrame, items_col: str = "order_items") -> DataFrame:
    """Rows whose items text is not blank and not one valid JSON document."""
    return rows.where(~is_blank(items_col) & ~is_json_document(items_col))


def rejected_rows(staged: DataFrame) -> DataFrame:
    """The staged rows that make a load fail, for an operator to fix the export."""
    return invalid_items(staged, "order_items_raw").select(
        "order_id", F.col("order_items_raw").alias("order_items"), "_source_row_hash"
    )


def stage_extract(warehouse: Warehouse, extract: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Write the text-only staging table, items renamed `order_items_raw`."""
    staged = with_audit_columns(extract, loaded_at).withColumnRenamed("order_items", "order_items_raw")
    return warehouse.write_table(staged, STAGING_TABLE)


def published_columns(staged: DataFrame) -> DataFrame:
    return staged.select(
        *[c for c in EXTRACT_COLUMNS if c != "order_items"],
        parse_items("order_items_raw").alias("order_items"),
        *AUDIT_COLUMNS,
    )


def load_snapshot(
    warehouse: Warehouse,
    extract: DataFrame,
    loaded_at: dt.datetime | None = None,
    table: str = RAW_TABLE,
) -> DataFrame:
    """Replace the raw table with `extract`, all or nothing; returns the published rows.

    Steps: check the eight columns by name, refuse an empty extract, stage
    the text, compare staged and source row counts, reject invalid items JSON
    (keeping the staging table), publish a new version and repoint the raw
    table, and drop the staging table only after success.
    """
    loaded_at = loaded_at or utc_now()
    source = reject_empty(require_columns(extract))
    expected = source.count()
    staged = stage_extract(warehouse, source, loaded_at)
    staged_count = staged.count()
    if staged_count != expected:
        raise ExtractError(f"staged {staged_count} rows but the extract has {expected}; not publishing")
    if not invalid_items(staged, "order_items_raw").isEmpty():
        raise SnapshotRejected(
            f"order_items is not valid JSON on some rows; staging table {warehouse.qualified(STAGING_TABLE)} kept"
        )

    def same_count(version: DataFrame) -> None:
        written = version.count()
        if written != expected:
            raise ExtractError(f"wrote {written} rows but the extract has {expected}; not publishing")

    published = warehouse.publish(published_columns(staged), table, verify=same_count)
    warehouse.drop_table(STAGING_TABLE)
    return published
