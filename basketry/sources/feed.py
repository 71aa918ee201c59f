"""Delta feed deliveries: which files to take, their CSV records, and their verdicts.

A delivery is one arrival of a file in the landing folder: `file_name`,
`received_at` and the whole `content` as text. Only files whose name fully
matches `FEED_FILE_PATTERN` are order files. A delivery is taken unless an
earlier delivery with the same name and content was taken already, so resent
files are skipped while a corrected file under an old name is loaded again.

Records are RFC 4180 CSV: the first line is the header and is skipped;
fields map by position to the eight extract columns. A record with other
than eight fields, or whose non-blank items text is not one valid JSON
document, is rejected and quarantined; the rest load.

Splitting a file's text into records is the one step Spark's built-ins cannot
express (quoted line breaks). It runs around Python's C `csv` reader, one file
at a time, and hands on its records in chunks; everything after it is Spark.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.keys import EXTRACT_COLUMNS, extract_row_hash
from basketry.functions.parsing import is_blank, is_json_document

# Order files in the landing folder, matched against the whole name, case-sensitive.
FEED_FILE_PATTERN = r".*orders_.*[.]csv"

LONE_CR = re.compile(r"\r(?!\n)")

#: Characters of a file's fields that are handed on at a time.
CHUNK = 1 << 20
TEXTS = T.ArrayType(T.StringType())
RECORDS = T.ArrayType(T.StructType([T.StructField("record_number", T.IntegerType()), T.StructField("fields", TEXTS)]))


def is_order_file(name: Column | str) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return c.rlike(r"\A(?:" + FEED_FILE_PATTERN + r")\z")


def csv_rows(text: str | None) -> Iterator[list[str]]:
    """The fields of each record, the header line included.

    LF or CR LF ends a record; a line break inside quotes belongs to the value,
    and so does a CR that no LF follows. A field may be of any length: one
    unclosed quote must cost its own file's records, not the whole load.
    """
    if text is None:
        return
    csv.field_size_limit(sys.maxsize)
    lone = LONE_CR.search(text)
    # The reader ends a record at any CR, so a lone one is stood in for by a character that the text lacks.
    stand_in = next(chr(c) for c in range(0xE000, 0xF900) if chr(c) not in text) if lone else ""
    text = LONE_CR.sub(stand_in, text) if lone else text
    for fields in csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True, strict=False):
        yield [f.replace(stand_in, "\r") for f in fields] if lone else fields


def split_csv_records(text: str | None, first: int = 1) -> list[dict]:
    """The records from number `first` on; the header line is number 0."""
    return [{"record_number": number, "fields": fields} for number, fields in enumerate(csv_rows(text)) if number >= first]


def _chunks(rows: Iterator[list[str]]) -> Iterator[list[list[str]]]:
    held, size = [], 0
    for fields in rows:
        held.append(fields)
        size += sum(map(len, fields))
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of a file's records: the other columns, the header's fields and the records."""
    for batch in batches:
        *names, content = batch.schema.names
        for row in range(batch.num_rows):
            header, number = None, 0
            for held in _chunks(csv_rows(batch.column(content)[row].as_py())):
                header = header or pa.array([held[0]], pa.list_(pa.string()))
                ends = np.cumsum([0, *map(len, held)], dtype=np.int32)
                fields = pa.ListArray.from_arrays(pa.array(ends), pa.array([f for record in held for f in record], pa.string()))
                numbers = pa.array(np.arange(number, number + len(held), dtype=np.int32))
                records = pa.StructArray.from_arrays([numbers, fields], ["record_number", "fields"])
                number += len(held)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(row, 1) for name in names), header, pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), records)],
                    [*names, "header", "records"],
                )


def csv_records(files: DataFrame, content: str = "content") -> DataFrame:
    """The records of CSV texts: the other columns, then header (its fields), record_number and fields.

    The header line is record 0. A task holds one file and a chunk of its records at a time.
    """
    others = [c for c in files.columns if c != content]
    schema = T.StructType([*files.select(*others).schema.fields, T.StructField("header", TEXTS), T.StructField("records", RECORDS)])
    return files.select(*others, content).mapInArrow(_split_files, schema).select(*others, "header", F.inline("records"))


# Ship this module's functions to Python workers by value, so the UDF runs
# even where the package is importable only on the driver (for example when
# it was added to sys.path at run time rather than installed or --py-files'd).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def file_columns() -> list[Column]:
    """Rows of Spark's binary file source as deliveries; content that isn't UTF-8 text is NULL."""
    return [
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    ]


def with_content_key(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("content_sha256", F.sha2(F.col("content"), 256))


def first_arrivals(deliveries: DataFrame) -> DataFrame:
    """Per order file name and content, the earliest arrival (tiny; no content carried).

    A hash aggregate, so a file resent many times is combined map-side.
    """
    keyed = deliveries.where(is_order_file("file_name")).select("file_name", "content_sha256", "received_at")
    return keyed.groupBy("file_name", "content_sha256").agg(F.min("received_at").alias("first_received_at"))


def taken_deliveries(deliveries: DataFrame, already_taken: DataFrame | None = None) -> DataFrame:
    """The deliveries to load: order files whose name and content were not taken before.

    `deliveries` carries `content_sha256` (see `with_content_key`).
    `already_taken` holds (file_name, content_sha256) of earlier loads, if any.
    Identical copies arriving at the same instant are taken once.
    """
    first = first_arrivals(deliveries)
    if already_taken is not None:
        first = first.join(already_taken.select("file_name", "content_sha256"), ["file_name", "content_sha256"], "left_anti")
    chosen = deliveries.join(
        first.withColumnRenamed("first_received_at", "received_at"),
        ["file_name", "content_sha256", "received_at"],
        "left_semi",
    )
    return chosen.dropDuplicates(["file_name", "content_sha256", "received_at"])


def delivery_records(taken: DataFrame) -> DataFrame:
    """Every record of the taken deliveries with its field count and verdict.

    `reason` is NULL for a loadable record, else 'field_count' or 'invalid_json'.
    """
    split = csv_records(taken.select("file_name", "received_at", "content_sha256", "content")).where("record_number > 0")
    records = split.drop("header").withColumn("n_fields", F.size("fields"))
    items = F.col("fields")[7]
    reason = (
        F.when(F.col("n_fields") != 8, F.lit("field_count"))
        .when(~is_blank(items) & ~is_json_document(items), F.lit("invalid_json"))
    )
    return records.withColumn("reason", reason)


def loaded_records(records: DataFrame) -> DataFrame:
    """Loadable records as extract rows with hash and load stamp (the delivery time).

    `content_sha256` is kept last: with the file name and time it identifies the
    delivery, which orders batches in the raw history.
    """
    ok = records.where(F.col("reason").isNull())
    named = ok.select(
        "file_name",
        "received_at",
        "content_sha256",
        F.col("record_number").cast("int").alias("record_number"),
        *[F.col("fields")[i].alias(c) for i, c in enumerate(EXTRACT_COLUMNS)],
    )
    return named.select(
        "file_name",
        "received_at",
        "record_number",
        *EXTRACT_COLUMNS,
        extract_row_hash().alias("_source_row_hash"),
        F.col("received_at").alias("_loaded_at"),
        "content_sha256",
    )


def rejected_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("reason").isNotNull()).select(
        "file_name",
        "received_at",
        F.col("record_number").cast("int").alias("record_number"),
        "reason",
        F.col("n_fields").cast("int").alias("fields"),
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    """Rejected records with the values found, so that they can be mended and delivered again."""
    return records.where(F.col("reason").isNotNull()).select(
        "file_name", "received_at", "content_sha256", F.col("record_number").cast("int").alias("record_number"), "reason", "fields"
    )


def load_results(deliveries: DataFrame, records: DataFrame, already_taken: DataFrame | None = None) -> DataFrame:
    """One verdict row per delivery row, with record counts for the taken ones.

    Built from counts, not windows: identical copies of a delivery are
    counted and expanded back into rows, so a file resent many times never
    lands in one sorted partition.
    """
    first = first_arrivals(deliveries)
    if already_taken is not None:
        first = first.join(already_taken.select("file_name", "content_sha256"), ["file_name", "content_sha256"], "left_anti")
    copies = deliveries.groupBy("file_name", "received_at", "content_sha256").agg(F.count(F.lit(1)).alias("_copies"))
    counts = records.groupBy("file_name", "received_at", "content_sha256").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )
    marked = (
        copies.join(
            first.withColumnRenamed("first_received_at", "received_at").withColumn("_taken", F.lit(True)),
            ["file_name", "content_sha256", "received_at"],
            "left",
        )
        .join(counts, ["file_name", "received_at", "content_sha256"], "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    )
    taken_row = F.col("_taken").isNotNull() & (F.col("_copy") == 1)
    n_records = F.coalesce(F.col("records"), F.lit(0))
    n_rejected = F.coalesce(F.col("rows_rejected"), F.lit(0))
    status = (
        F.when(~is_order_file("file_name"), F.lit("not_matched"))
        .when(~taken_row, F.lit("already_loaded"))
        .when(n_rejected == 0, F.lit("loaded"))
        .when(n_rejected < n_records, F.lit("partially_loaded"))
        .otherwise(F.lit("load_failed"))
    )
    counted = F.when(taken_row, F.lit(True)).otherwise(F.lit(False))
    return marked.select(
        "file_name",
        "received_at",
        status.alias("status"),
        F.when(counted, n_records).otherwise(0).cast("long").alias("records"),
        F.when(counted, F.coalesce(F.col("rows_loaded"), F.lit(0))).otherwise(0).cast("long").alias("rows_loaded"),
        F.when(counted, n_rejected).otherwise(0).cast("long").alias("rows_rejected"),
    )
