"""Joins of a corpus with tables that are usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to this many rows of a few numbers each fit into every task's memory.
BROADCAST_ROWS = 1_000_000


def join_counted(large: DataFrame, other: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join whole documents with `other`, a table of a few numbers a row that is cheap to count.

    The documents stay where they are if `other` has at most BROADCAST_ROWS rows;
    beyond that both sides are shuffled, and skewed keys are split.
    """
    few = other.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return large.join(F.broadcast(other) if few else other, on, how)


def document_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart where ids are missing or repeat: the id, missing ones last, and a hash of the text."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
