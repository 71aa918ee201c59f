"""Keeping one row per key: the greatest by an ordered list of columns.

Written as a `max` over a struct instead of a `row_number` window: the hash
aggregate combines rows on the map side before the shuffle, so a key that
holds a third of all rows still moves only one partial row per task, where a
window would sort the whole key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per `keys`: the row with the greatest `order_by` values.

    `order_by` expressions compare left to right, each descending with NULLs
    losing to any value (struct ordering puts NULL lowest). Rows equal on all
    of `order_by` and `payload` are interchangeable. Output columns are
    `keys` then `payload` (default: every other column).
    """
    payload = list(payload) if payload is not None else [c for c in df.columns if c not in keys]
    sort_fields = [
        (F.col(c) if isinstance(c, str) else c).alias(f"_sort{i}") for i, c in enumerate(order_by)
    ]
    best = F.max(F.struct(*sort_fields, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
