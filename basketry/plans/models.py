"""The seven order models, from raw rows to the weekly product report.

raw -> stg_orders -> stg_order_items
raw -> stg_customers -> dim_customer
stg_order_items + stg_orders -> fct_order_item -> agg_weekly_product_sales
fct_order_item + stg_orders -> fct_order

Each model is a function of DataFrames; nothing runs until an action. The
shuffles fall on `customer_id` (stg_customers, partially aggregated),
`order_id` (line fact join, order rollup) and `(week_start, product_id)`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.contacts import clean_email, clean_phone, is_valid_email, is_valid_phone
from basketry.functions.keys import line_key, week_start
from basketry.functions.parsing import parse_amount, parse_order_date, trim_spaces
from basketry.operators.latest import latest_per_key
from basketry.operators.nested import flatten_items, typed_lines
from basketry.operators.ranking import rank_desc


def stg_orders(raw: DataFrame) -> DataFrame:
    """Typed order header per raw row (repeats kept): trimmed ids, parsed date and total."""
    return raw.select(
        trim_spaces("order_id").alias("order_id"),
        trim_spaces("customer_id").alias("customer_id"),
        parse_order_date("order_date").alias("order_date"),
        parse_amount("order_total").alias("order_total"),
        "order_items",
        "_source_row_hash",
        "_loaded_at",
    )


def stg_order_items(orders: DataFrame) -> DataFrame:
    """One typed row per element of each order's item array, numbered from zero."""
    return typed_lines(flatten_items(orders, "order_items", keep=("order_id",)))


def contact_rows(raw: DataFrame) -> DataFrame:
    """The cleaned contact details that each order row came with."""
    return raw.select(
        trim_spaces("customer_id").alias("customer_id"),
        parse_order_date("order_date").alias("order_date"),
        trim_spaces("order_id").alias("order_id"),
        trim_spaces("customer_name").alias("customer_name"),
        clean_phone("customer_phone").alias("customer_phone"),
        clean_email("customer_email").alias("customer_email"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """One cleaned, flagged row per customer from its most recent order row.

    Most recent: latest parsed order date (NULL dates lose), then greatest
    trimmed order id, then greatest cleaned name, phone and email.
    """
    latest = latest_per_key(
        contact_rows(raw),
        keys=["customer_id"],
        order_by=["order_date", "order_id", "customer_name", "customer_phone", "customer_email"],
        payload=["customer_name", "customer_phone", "customer_email"],
    )
    return latest.select(
        "customer_id",
        "customer_name",
        "customer_phone",
        "customer_email",
        is_valid_phone("customer_phone").alias("is_valid_phone"),
        is_valid_email("customer_email").alias("is_valid_email"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """The customer dimension: adds whether phone or email can reach the customer."""
    return customers.withColumn("has_valid_contact", F.col("is_valid_phone") | F.col("is_valid_email"))


def line_total() -> Column:
    """The exact total of a typed line."""
    return (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(33,2)")


def fct_order_item(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line with its order header, surrogate key, week and exact line total.

    Inner join on order_id: lines without a header drop and a repeated
    order_id multiplies lines. Both sides grow with the data, so the join is
    left to Catalyst and AQE (sort-merge, skew splitting) rather than forced.
    """
    headers = orders.select("order_id", "customer_id", "order_date")
    joined = items.join(headers, "order_id", "inner")
    return joined.select(
        line_key("order_id", "line_number").alias("order_item_id"),
        "order_id",
        "customer_id",
        "order_date",
        week_start("order_date").alias("week_start"),
        "line_number",
        "product_id",
        "product_name",
        "quantity",
        "unit_price",
        line_total().alias("line_total"),
    )


def order_rollup(item_facts: DataFrame) -> DataFrame:
    """Per order: number of lines, units and computed total (aggregated before any join)."""
    return item_facts.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_item_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").cast("decimal(38,2)").alias("computed_total"),
    )


def fct_order(orders: DataFrame, item_facts: DataFrame) -> DataFrame:
    """Stated against computed total per order row; no lines gives NULL measures."""
    joined = orders.join(order_rollup(item_facts), "order_id", "left")
    mismatch = F.when(F.col("order_total").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("computed_total"), F.lit(0).cast("decimal(38,2)")) != F.col("order_total")
    )
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_total",
        "computed_total",
        "line_item_count",
        "total_quantity",
        mismatch.alias("has_total_mismatch"),
        "_source_row_hash",
        "_loaded_at",
    )


def weekly_product_rollup(item_facts: DataFrame) -> DataFrame:
    """Per week and product: the greatest name, revenue, units, lines, exact distinct orders."""
    return item_facts.groupBy("week_start", "product_id").agg(
        F.max("product_name").alias("product_name"),
        F.sum("line_total").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_item_count"),
        F.countDistinct("order_id").alias("order_count"),
    )


def agg_weekly_product_sales(item_facts: DataFrame) -> DataFrame:
    """Weekly product sales with a gapped revenue rank and a tie-aware top-seller flag."""
    ranked = rank_desc(weekly_product_rollup(item_facts), ["week_start"], "total_revenue", "revenue_rank")
    return ranked.select(
        "week_start",
        "product_id",
        "product_name",
        "total_revenue",
        "total_quantity",
        "line_item_count",
        "order_count",
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        (F.col("revenue_rank") == 1).alias("is_top_seller"),
    )


def weekly_top_sellers(weekly: DataFrame) -> DataFrame:
    """Every product ranked first in its week; ties give several rows."""
    return weekly.where(F.col("is_top_seller")).select(
        "week_start", "product_id", "product_name", "total_revenue", "total_quantity", "order_count"
    )


def top_n_per_week(weekly: DataFrame, n: int = 3) -> DataFrame:
    """Report rows ranked n or better, ties kept."""
    return weekly.where(F.col("revenue_rank") <= n).select(
        "week_start", "product_id", "product_name", "total_revenue", "revenue_rank"
    )
