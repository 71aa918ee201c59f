"""Reading one large CSV file with many tasks, although its values may hold line breaks.

Spark cuts the file into blocks at line ends, but a line may end inside a quoted value. The
number of quotes before a block tells whether it begins inside one, so the quotes of all
blocks are counted first. Each task then splits its blocks into records, and only records that
cross from one block to the next are put together afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.sources.extract import ExtractError
from basketry.sources.feed import csv_records, split_csv_records
from basketry.sources.snapshot import load_snapshot, require_columns, with_audit_columns
from basketry.sources.warehouse import Warehouse

#: Characters of whole records that are split at a time.
CHUNK = 1 << 20
PIECES = "block long, number long, piece string, text string, fields array<string>"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the file, each with the place in the file where its block begins."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_block_start").alias("block"), "value")


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each block, and what it has of records that cross its ends as `start` and `rest`."""

    def rows(block: int, number: int, text: str) -> list[tuple]:
        return [(block, number + i, None, None, r["fields"]) for i, r in enumerate(split_csv_records(text, first=0))]

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.string())]
        columns = list(zip(*found)) or [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "number", "piece", "text", "fields"])

    block, number, whole, size, record, inside, crossing = None, 0, [], 0, [], False, False
    for batch in batches:
        found = []
        for place, value, starts_inside in zip(*(column.to_pylist() for column in batch.columns)):
            if place != block:
                if block is not None:
                    found += rows(block, number, "".join(whole)) + ([(block, -1, "rest" if crossing else "start", "".join(record), None)] if record else [])
                block, number, whole, size, record, inside, crossing = place, 0, [], 0, [], starts_inside, starts_inside
            record.append(value + "\n")
            inside ^= value.count('"') % 2 == 1
            if inside:
                continue
            if crossing:
                found.append((block, -1, "rest", "".join(record), None))
            else:
                whole += record
                size += sum(map(len, record))
            record, crossing = [], False
            if size > CHUNK:
                done = rows(block, number, "".join(whole))
                found += done
                number, whole, size = number + len(done), [], 0
        yield batch_of(found)
    if block is not None:
        yield batch_of(rows(block, number, "".join(whole)) + ([(block, -1, "rest" if crossing else "start", "".join(record), None)] if record else []))


def read_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """The records of one headed UTF-8 CSV file as text columns named by its header.

    Values come exactly as written, white space and line breaks included, and an empty field is
    ''. A record with fewer fields than the header ends in empty ones; one with more makes the
    job fail. Empty lines are no records. Quotes stand only around values, doubled within them.
    """
    lines = _lines(spark, path)
    first = lines.where("block = 0").select("value").first()
    if first is None:
        raise ExtractError(f"{path} is empty")
    header = split_csv_records(first.value.removeprefix("\ufeff") + "\n", first=0)[0]["fields"]
    quotes = lines.groupBy("block").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("n"))
    # One row of two numbers for each block of the file.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    states = quotes.select("block", (F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    pieces = lines.join(F.broadcast(states), "block").select("block", "value", "inside").mapInArrow(_split_blocks, PIECES)
    crossing = pieces.where(F.col("piece").isNotNull())
    owner = F.max(F.when(F.col("piece") == "start", F.col("block"))).over(Window.orderBy("block", F.col("piece") == "start"))
    texts = (
        crossing.select("block", "text", owner.alias("record")).groupBy("record")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "text"))), lambda p: p["text"]), "").alias("text"))
    )
    joined = csv_records(texts.select("text"), "text").select("fields")
    whole = pieces.where(F.col("piece").isNull() & ~((F.col("block") == 0) & (F.col("number") == 0))).select("fields")
    records = whole.union(joined).where(F.size("fields") > 0)
    too_long = F.raise_error(F.concat(F.lit("a record has more fields than the header: "), F.to_json("fields")))
    fields = F.when(F.size("fields") > len(header), too_long.cast("array<string>")).otherwise(F.col("fields"))
    return records.select(fields.alias("fields")).select(*[F.coalesce(F.get("fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(header)])


def load_extract_file(warehouse: Warehouse, path: str, loaded_at: dt.datetime) -> DataFrame:
    """Replace the raw table with the orders of one CSV file, entirely or not at all.

    Returns the rows with their items as received, a row hash and the load stamp.
    """
    rows = warehouse.keep(with_audit_columns(require_columns(read_csv_file(warehouse.spark, path)), loaded_at), "extract_file")
    load_snapshot(warehouse, rows, loaded_at)
    return rows
