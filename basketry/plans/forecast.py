"""How many units of each product the coming weeks will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Past sales are summed up in blocks of so many weeks.
BLOCK_WEEKS = 4
#: How many blocks a mean of recent sales may look back on, and how many a straight line through them.
MEANS = (2, 4, 8)
LINES = (13, 26)
#: Each way to forecast is tried on the two blocks that followed so many blocks before the first week to forecast.
TRIALS = (2, 4, 6, 8)


def _weighted(blocks: Column, start: int, weights: list[float]) -> Column:
    """The weighted sum of the blocks from `start` on; block 0 is the latest."""
    parts = F.zip_with(F.slice(blocks, start + 1, len(weights)), F.array(*map(F.lit, weights)), lambda block, weight: block * weight)
    return F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)


def _weekly(blocks: Column, start: int, count: int, ahead: Column | float, line: bool) -> Column:
    """Units a week, `ahead` weeks after the latest of `count` blocks, by their mean or their least-squares line."""
    level = _weighted(blocks, start, [1 / (count * BLOCK_WEEKS)] * count)
    if not line:
        return level
    middle = -count * BLOCK_WEEKS / 2
    away = [-(n + 0.5) * BLOCK_WEEKS - middle for n in range(count)]
    slope = _weighted(blocks, start, [x / sum(x * x for x in away) / BLOCK_WEEKS for x in away])
    return F.greatest(level + slope * (ahead - middle), F.lit(0.0))


def forecast_weekly_units(lines: DataFrame, first_week: dt.date, weeks: int = 8) -> DataFrame:
    """Forecast and actual units of every product sold before `first_week`, for each of `weeks` weeks from then on.

    The forecast is the mean of recent weeks or continues their trend; weeks without sales
    count as 0. Which of the two, and over how many weeks, is chosen for each product: what would
    have done best in earlier months. One aggregation by product sums up past blocks and coming weeks alike.
    """
    first = F.lit(first_week)
    ahead = F.floor(F.datediff("week_start", first) / 7)
    block = F.floor((-ahead - 1) / BLOCK_WEEKS)
    sold = lambda when: F.coalesce(F.sum(F.when(when, F.col("quantity"))), F.lit(0))
    per_product = lines.where("week_start is not null and product_id is not null").groupBy("product_id").agg(
        F.min("week_start").alias("_first_sold"),
        F.array(*[sold((ahead < 0) & (block == n)).cast("double") for n in range(max(LINES) + max(TRIALS))]).alias("_blocks"),
        F.array(*[sold(ahead == n) for n in range(weeks)]).alias("_actual"),
    )
    blocks = F.col("_blocks")
    ways = [(count, False) for count in MEANS] + [(count, True) for count in LINES]

    def error(count: int, line: bool) -> Column:
        missed = [_weekly(blocks, n, count, float(BLOCK_WEEKS), line) - _weighted(blocks, n - 2, [0.5 / BLOCK_WEEKS] * 2) for n in TRIALS]
        return sum((miss * miss for miss in missed), F.lit(0.0))

    errors = F.array(*[F.struct(error(*way).alias("error"), F.lit(n).alias("way")) for n, way in enumerate(ways)])
    each = per_product.where(F.col("_first_sold") < first).withColumn("_way", F.array_min(errors)["way"]).select(
        "product_id", "_blocks", "_way", F.posexplode("_actual").alias("_week", "actual_quantity")
    )
    by_way = F.array(*[_weekly(blocks, 0, count, F.col("_week") + 0.5, line) for count, line in ways])
    return each.select(
        "product_id", F.date_add(first, F.col("_week") * 7).alias("week_start"), "actual_quantity",
        F.greatest(by_way[F.col("_way")], F.lit(0.0)).alias("forecast_quantity"),
    )
