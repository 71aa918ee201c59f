"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of a text with more characters, this many are learned from, in passages spread evenly over it.
TRAINING_CHARS, PASSAGES = 50_000, 20


def spread_passages(text: Column) -> Column:
    """The text itself, or passages from its whole length, each on lines of its own, if it is long."""
    size = TRAINING_CHARS // PASSAGES
    step = (F.length(text) - size) / (PASSAGES - 1)
    parts = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.substring(text, (i * step).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= TRAINING_CHARS, text).otherwise(F.array_join(parts, "\n"))


def outside_fold(id_col: str, folds: int, held_out: int) -> Column:
    """True for rows that may be learned from: the checksum of their id does not fall in the held-out fold."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds != held_out


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int) -> pa.Table:
    """About `rows` texts of each label, or all if there are fewer, as an Arrow table of (label, text).

    An id that repeats gives one text, the least of its rows. Which rows are taken depends on a hash of their ids alone, so reruns agree.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("__id"), F.col(label_col).alias("label"))
    counts = known.groupBy("label").agg(F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.join(F.broadcast(counts), "label").where(part < rows / F.col("n")).select("__id", "label").distinct()
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("__doc"), spread_passages(F.col(text_col)).alias("text"))
    one_each = texts.join(F.broadcast(chosen), F.col("__doc") == F.col("__id")).groupBy("label", "__id").agg(F.min("text").alias("text"))
    return one_each.select("label", "text", "__id").toArrow().sort_by([("__id", "ascending")]).select(["label", "text"])
