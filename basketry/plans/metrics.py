"""The named-metric layer over the star schema.

Three tables at three grains: order lines (`fct_order_item`), orders
(`fct_order`) and customers (`dim_customer`). Lines reference orders by
`order_id` and orders reference customers by `customer_id`. Each metric is
computed from the table at its own grain, so joining lines to orders or
customers never inflates order or customer counts. When a question groups or
filters by a line-level dimension, order and customer counts become exact
distinct counts over the selected lines.

Questions name metrics and dimensions by their names or synonyms, which
resolve case-insensitively before anything runs; unknown names are errors. A name can
be qualified by its table (`purchases.number of orders`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import top_k

# Metric names and their synonyms, as declared for the question front end.
METRIC_SYNONYMS = {
    "total_revenue": ("revenue", "sales", "turnover", "money"),
    "total_quantity": ("units", "volume", "quantity sold"),
    "line_count": ("lines", "order lines"),
    "order_count": ("orders", "number of orders"),
    "customer_count": ("customers", "number of customers"),
}
# Dimension names and their synonyms.
DIMENSION_SYNONYMS = {
    "product_id": ("product", "sku"),
    "product_name": ("product name",),
    "week_start": ("week", "week beginning", "week commencing"),
    "order_date": ("date", "order day"),
    "customer_name": ("client name",),
    "has_valid_contact": ("reachable", "contactable"),
}
# Tables that a name can be qualified with, and their synonyms.
TABLE_SYNONYMS = {
    "customers": ("clients", "buyers"),
    "orders": ("purchases",),
    "items": ("order lines", "line items"),
}
LINE_DIMENSIONS = ("product_id", "product_name", "week_start", "order_date")
CUSTOMER_DIMENSIONS = ("customer_name", "has_valid_contact")
LINE_METRICS = ("total_revenue", "total_quantity", "line_count")


class UnknownName(KeyError):
    """A metric or dimension name that is neither declared nor a synonym."""


def _lookup(table: Mapping[str, Sequence[str]]) -> dict[str, str]:
    out = {}
    for name, synonyms in table.items():
        for word in (name, *synonyms):
            out[word.strip().lower()] = name
    return out


_METRICS = _lookup(METRIC_SYNONYMS)
_DIMENSIONS = _lookup(DIMENSION_SYNONYMS)
_TABLES = _lookup(TABLE_SYNONYMS)


def _table_of(name: str) -> str:
    """The table that declares a metric or dimension."""
    if name in LINE_METRICS or name in LINE_DIMENSIONS:
        return "items"
    return "orders" if name == "order_count" else "customers"


def _resolve(asked: str, declared: Mapping[str, str], kind: str) -> str:
    """The declared name for `name` or `table.name`; a table must itself declare the name."""
    table, point, name = asked.rpartition(".")
    found = declared.get(name.strip().lower())
    if found is None or (point and _TABLES.get(table.strip().lower()) != _table_of(found)):
        raise UnknownName(f"unknown {kind} {asked!r}")
    return found


def resolve_metric(name: str) -> str:
    return _resolve(name, _METRICS, "metric")


def resolve_dimension(name: str) -> str:
    return _resolve(name, _DIMENSIONS, "dimension")


@dataclass(frozen=True)
class Star:
    """The star schema: line fact, order fact and customer dimension."""

    items: DataFrame
    orders: DataFrame
    customers: DataFrame

    def customer_attributes(self) -> DataFrame:
        return self.customers.select("customer_id", *CUSTOMER_DIMENSIONS)


def line_metric(name: str) -> Column:
    if name == "total_revenue":
        return F.sum("line_total").cast("decimal(38,2)").alias(name)
    if name == "total_quantity":
        return F.sum("quantity").cast("long").alias(name)
    if name == "line_count":
        return F.count("order_item_id").alias(name)
    raise UnknownName(name)


def line_metrics_with_counts(lines: DataFrame, dims: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Line metrics and exact counts of the orders and customers behind the lines, by `dims`.

    Lines are first summed per order, since exact counts of two columns copy every row.
    """
    sums = [m for m in metrics if m in LINE_METRICS]
    per_order = lines.groupBy(*dims, "order_id", "customer_id").agg(F.count(F.lit(1)).alias("_lines"), *map(line_metric, sums))
    totals = {
        "total_revenue": F.sum("total_revenue").cast("decimal(38,2)"),
        "total_quantity": F.sum("total_quantity"),
        "line_count": F.coalesce(F.sum("line_count"), F.lit(0)),
        "order_count": F.count_distinct("order_id"),
        "customer_count": F.count_distinct("customer_id"),
    }
    return per_order.groupBy(*dims).agg(*[totals[m].alias(m) for m in metrics])


def _apply_filters(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    for dim, value in filters.items():
        df = df.where(F.col(dim).isNull() if value is None else F.col(dim) == F.lit(value))
    return df


def metric_query(
    star: Star,
    metrics: Sequence[str],
    dimensions: Sequence[str] = (),
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Aggregate named metrics by named dimensions, each metric at its own grain.

    Returns the dimensions (NULL forms its own group) then the metrics, in
    the order asked, under their declared names.
    """
    mets = [resolve_metric(m) for m in metrics]
    dims = [resolve_dimension(d) for d in dimensions]
    flt = {resolve_dimension(k): v for k, v in (filters or {}).items()}
    used = set(dims) | set(flt)
    line_level = bool(used & set(LINE_DIMENSIONS))
    customer_level = bool(used & set(CUSTOMER_DIMENSIONS))

    lines = star.items
    if customer_level:
        lines = lines.join(star.customer_attributes(), "customer_id", "left")
    lines = _apply_filters(lines, flt)

    parts: list[DataFrame] = []
    if line_level and {"order_count", "customer_count"} & set(mets):
        return line_metrics_with_counts(lines, dims, mets)
    line_aggs = [line_metric(m) for m in mets if m in LINE_METRICS]
    if line_aggs:
        parts.append(lines.groupBy(*dims).agg(*line_aggs))
    if not line_level and "order_count" in mets:
        orders = star.orders
        if customer_level:
            orders = orders.join(star.customer_attributes(), "customer_id", "left")
        orders = _apply_filters(orders, flt)
        parts.append(orders.groupBy(*dims).agg(F.count("order_id").alias("order_count")))
    if not line_level and "customer_count" in mets:
        customers = _apply_filters(star.customers, flt)
        parts.append(customers.groupBy(*dims).agg(F.count("customer_id").alias("customer_count")))

    if len(parts) == 1:
        return parts[0].select(*dims, *mets)
    # Combine per-grain results without a join: union them, then one small group-by.
    typed = {}
    for p in parts:
        for f in p.schema.fields:
            typed.setdefault(f.name, f.dataType)
    aligned = [
        p.select(*dims, *[(F.col(m) if m in p.columns else F.lit(None).cast(typed[m])).alias(m) for m in mets])
        for p in parts
    ]
    union = aligned[0]
    for p in aligned[1:]:
        union = union.unionByName(p)
    return union.groupBy(*dims).agg(*[F.max(m).alias(m) for m in mets])


# --- the named metric reports ---------------------------------------------------


def revenue_by_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(
        line_metric("total_revenue"), line_metric("total_quantity"), line_metric("line_count")
    )


def revenue_by_product_name(items: DataFrame) -> DataFrame:
    return items.groupBy("product_name").agg(
        line_metric("total_revenue"),
        line_metric("total_quantity"),
        F.countDistinct("product_id").alias("product_ids"),
    )


def metrics_by_week(items: DataFrame) -> DataFrame:
    return line_metrics_with_counts(items, ["week_start"], list(METRIC_SYNONYMS))


def orders_by_date(items: DataFrame) -> DataFrame:
    return items.groupBy("order_date").agg(
        F.countDistinct("order_id").alias("order_count"), line_metric("total_revenue")
    )


def revenue_by_customer_name(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per customer name.

    Lines are first reduced to one row per (customer, order) so the join to
    the dimension carries orders, not lines. Lines of unknown customers form
    the NULL name row.
    """
    per_order = items.groupBy("customer_id", "order_id").agg(F.sum("line_total").alias("_revenue"))
    named = per_order.join(customers.select("customer_id", "customer_name"), "customer_id", "left")
    return named.groupBy("customer_name").agg(
        F.sum("_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.countDistinct("order_id").alias("order_count"),
        F.countDistinct("customer_id").alias("customer_count"),
    )


def metrics_by_contact_status(star: Star) -> DataFrame:
    """Customers, orders and revenue by reachability, each from its own table.

    Orders and lines are pre-aggregated per customer before meeting the
    dimension, then the three results are combined by a union and a tiny
    group-by instead of joins.
    """
    flags = star.customers.select("customer_id", "has_valid_contact")
    orders = star.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    revenue = star.items.groupBy("customer_id").agg(F.sum("line_total").alias("_revenue"))
    per_customer = flags.join(orders, "customer_id", "left").join(revenue, "customer_id", "left")
    return per_customer.groupBy("has_valid_contact").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("order_count"),
        F.sum("_revenue").cast("decimal(38,2)").alias("total_revenue"),
    )


def metric_totals(star: Star) -> DataFrame:
    """Grand totals of the five metrics, each from its own table, in one pass over a union."""
    items = star.items.select(
        F.lit(0).alias("_t"), "line_total", "quantity", F.col("order_item_id").alias("_id")
    )
    orders = star.orders.select(
        F.lit(1).alias("_t"),
        F.lit(None).cast("decimal(33,2)").alias("line_total"),
        F.lit(None).cast("long").alias("quantity"),
        F.col("order_id").alias("_id"),
    )
    customers = star.customers.select(
        F.lit(2).alias("_t"),
        F.lit(None).cast("decimal(33,2)").alias("line_total"),
        F.lit(None).cast("long").alias("quantity"),
        F.lit("").alias("_id"),
    )
    both = items.unionByName(orders).unionByName(customers)
    return both.agg(
        F.sum(F.when(F.col("_t") == 0, F.col("line_total"))).cast("decimal(38,2)").alias("total_revenue"),
        F.sum(F.when(F.col("_t") == 0, F.col("quantity"))).cast("long").alias("total_quantity"),
        F.count(F.when(F.col("_t") == 0, F.col("_id"))).alias("line_count"),
        F.count(F.when(F.col("_t") == 1, F.col("_id"))).alias("order_count"),
        F.count_if(F.col("_t") == 2).alias("customer_count"),
    )


def sales_star(star: Star) -> DataFrame:
    """Lines joined to their order (left) and the order's customer (left), declared keys only."""
    orders = star.orders.select("order_id", "customer_id", "order_total").withColumnRenamed(
        "customer_id", "_order_customer_id"
    )
    customers = star.customers.select(
        F.col("customer_id").alias("_order_customer_id"), "customer_name", "has_valid_contact"
    )
    lines = star.items.select(
        "order_item_id", "order_id", "week_start", "order_date", "product_id", "product_name",
        "quantity", "unit_price", "line_total",
    )
    joined = lines.join(orders, "order_id", "left").join(customers, "_order_customer_id", "left")
    return joined.select(
        "order_item_id", "order_id", "week_start", "order_date", "product_id", "product_name",
        "quantity", "unit_price", "line_total", "order_total", "customer_name", "has_valid_contact",
    )


def top_products(by_product: DataFrame, measure: str, k: int = 5) -> DataFrame:
    """The k products with the highest `measure`, ties broken by product id ascending."""
    known = by_product.where(F.col("product_id").isNotNull() & F.col(measure).isNotNull())
    ranked = top_k(known, [F.col(measure).desc(), F.col("product_id").asc()], k)
    return ranked.select("rank_position", "product_id", measure)
