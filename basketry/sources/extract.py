"""Reading order extracts: CSV files as delivered, or tables already decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.keys import EXTRACT_COLUMNS


class ExtractError(ValueError):
    """The extract cannot be loaded as it stands."""


def require_columns(df: DataFrame, columns=EXTRACT_COLUMNS) -> DataFrame:
    """Keep exactly `columns`, in order, matched by name; extra columns are dropped.

    Fails naming the missing columns in sorted order.
    """
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ExtractError(f"extract is missing columns: {', '.join(missing)}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def reject_empty(df: DataFrame) -> DataFrame:
    """Refuse to replace a snapshot with an extract of zero rows."""
    if df.isEmpty():
        raise ExtractError("extract has no rows; refusing to replace the snapshot")
    return df


def read_extract_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read headed UTF-8 CSV extract files as text, columns bound by header name.

    Nothing is inferred: leading zeros, `N/A` and literal quotes (written as
    doubled quotes) survive, and an empty field reads as `''`, never NULL.
    `multi_line` allows quoted line breaks, at the cost of not splitting a file.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("enforceSchema", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return require_columns(raw).fillna("", subset=list(EXTRACT_COLUMNS))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A parquet table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
