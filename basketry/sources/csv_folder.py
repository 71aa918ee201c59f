"""Loading orders from a folder of CSV files, each with its own column order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.keys import EXTRACT_COLUMNS
from basketry.functions.parsing import is_blank, is_json_document
from basketry.sources import feed
from basketry.sources.load_store import LoadStore
from basketry.sources.snapshot import with_audit_columns

FILES = "loaded_files"
ROWS = "folder_orders"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each order file of the folder as a delivery: file_name, received_at, content.

    A file is read as one value, so it must fit in an executor's memory. One that isn't
    UTF-8 text is passed over.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    return files.select(*feed.file_columns()).where(feed.is_order_file("file_name") & F.col("content").isNotNull())


def headed_records(files: DataFrame) -> DataFrame:
    """The valid records of the files, fields bound to the extract's columns by header name.

    Left out are records with another number of fields than their header or with items
    text that isn't JSON, and files that lack a column.
    """
    records = feed.csv_records(files.select(F.ltrim("content", F.lit("\ufeff")).alias("content"))).where("record_number > 0")
    whole = records.where(F.size("fields") == F.size("header")).where(
        F.size(F.array_except(F.array(*map(F.lit, EXTRACT_COLUMNS)), "header")) == 0
    )
    named = whole.select(*[
        F.get("fields", (F.array_position("header", F.lit(c)) - 1).cast("int")).alias(c) for c in EXTRACT_COLUMNS
    ])
    return named.where(is_blank("order_items") | is_json_document("order_items"))


def load_csv_folder(store: LoadStore, folder: str, loaded_at: dt.datetime) -> DataFrame:
    """Append the records of files not loaded before; returns all rows loaded so far.

    A file is known by its name and content, so a corrected file loads again.
    """
    new = feed.taken_deliveries(feed.with_content_key(read_files(store.spark, folder)), store.table(FILES))
    load = store.begin()
    load.write(ROWS, with_audit_columns(headed_records(new), loaded_at))
    load.write(FILES, new.select("file_name", "content_sha256", "received_at"))
    load.commit()
    return store.table(ROWS).drop("load_number")
