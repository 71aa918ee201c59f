"""Ranking within groups and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(
    df: DataFrame, partition_by: Sequence[str], measure: str, name: str, nulls_first: bool = True
) -> DataFrame:
    """Add a gapped rank (1 + number of strictly higher values) within each partition.

    With `nulls_first`, a NULL measure counts as higher than any number.
    Run it on aggregated data: each partition is one group of an aggregate.
    """
    order = F.col(measure).desc_nulls_first() if nulls_first else F.col(measure).desc_nulls_last()
    return df.withColumn(name, F.rank().over(Window.partitionBy(*partition_by).orderBy(order)))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, position: str = "rank_position") -> DataFrame:
    """The first `k` rows by `order_by`, numbered 1..k in that order.

    Spark plans `orderBy().limit()` as a per-partition top-k followed by a
    merge of k rows per partition, so nothing is fully sorted or collected.
    """
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
