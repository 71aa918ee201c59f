"""What customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def baskets(lines: DataFrame) -> DataFrame:
    """Each set of products that was ordered together, sorted, with its number of orders."""
    known = lines.where(F.col("product_id").isNotNull())
    per_order = known.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    return per_order.groupBy("products").agg(F.count(F.lit(1)).alias("orders"))


def products_bought_together(sets: DataFrame) -> DataFrame:
    """Every pair of products that shares an order, with its lift over chance.

    Equal baskets are counted once with their number of orders, and only pairs within one
    basket are formed. `sets` comes from `baskets`; store it, since it is read three times.
    """
    first = sets.select("orders", "products", F.posexplode("products").alias("_at", "product_a"))
    later = F.slice("products", F.col("_at") + 2, F.size("products"))
    pairs = first.select("orders", "product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.sum("orders").alias("orders_together")
    )
    single = sets.select("orders", F.explode("products").alias("product")).groupBy("product").agg(F.sum("orders").alias("n"))
    n_orders = sets.agg(F.sum("orders").cast("double")).scalar()
    counted = pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a").join(
        single.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b"
    )
    lift = F.col("orders_together") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def customer_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered again, and their revenue.

    Orders and lines meet in one aggregation by customer and month, without a join; the
    windows after it see a row per customer and month, and a row per cohort and month.
    """
    def monthly(rows: DataFrame, revenue) -> DataFrame:
        dated = rows.where(F.col("order_date").isNotNull())
        return dated.select("customer_id", F.trunc("order_date", "month").alias("month"), revenue.cast("decimal(38,2)").alias("revenue"))

    months = monthly(orders, F.lit(None)).unionByName(monthly(lines, F.col("line_total"))).groupBy("customer_id", "month").agg(
        F.sum("revenue").alias("revenue")
    )
    placed = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = placed.groupBy("cohort_month", after.cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )
    first_month = F.max(F.when(F.col("months_after") == 0, F.col("active_customers")))
    return active.select(
        "cohort_month", "months_after", "active_customers",
        first_month.over(Window.partitionBy("cohort_month")).alias("cohort_customers"), "revenue",
    )
