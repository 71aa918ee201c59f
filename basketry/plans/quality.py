"""The declared data-quality suite over the raw table and the seven models.

`declared_checks` lists every check (102 with the default product list).
`quality_report` evaluates them all, even after failures, with one verdict
per check. Row-level checks of a relation (not-null, range, accepted values)
are fused into a single aggregation per relation; uniqueness and
relationship checks aggregate or anti-join once each. Failed `error` checks
stop publication through `raise_on_failures`; `warn` checks never do.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import checks as c

# Product ids the business accepts on order lines; others only warn.
DEFAULT_ACCEPTED_PRODUCTS = tuple(f"PR{i:04d}" for i in range(1, 41))

RAW_COLUMNS_NOT_NULL = (
    "order_id", "customer_id", "customer_name", "customer_phone", "customer_email",
    "order_date", "order_items", "_source_row_hash", "_loaded_at",
)
STG_ORDERS_COLUMNS = (
    "order_id", "customer_id", "order_date", "order_total", "order_items", "_source_row_hash", "_loaded_at",
)
ITEM_FACT_COLUMNS = (
    "order_item_id", "order_id", "customer_id", "order_date", "week_start", "line_number",
    "product_id", "product_name", "quantity", "unit_price", "line_total",
)


@dataclass(frozen=True)
class Check:
    relation: str
    check: str
    columns: tuple[str, ...]
    severity: str = "error"
    values: tuple = ()
    min_value: object = None
    inclusive: bool = True
    parent: str | None = None
    parent_field: str | None = None


# --- singular checks ----------------------------------------------------------


def check_week_has_top_seller(weekly: DataFrame) -> DataFrame:
    """Weeks of the weekly report (NULL week included) with no product flagged top seller."""
    per_week = weekly.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.count_if(F.col("is_top_seller")).alias("top_seller_count"),
    )
    return per_week.where(F.col("top_seller_count") == 0)


def check_order_has_lines(order_facts: DataFrame) -> DataFrame:
    """Order rows without any line (items empty, blank, null, not an array, or all lines lost)."""
    return order_facts.where(F.col("line_item_count").isNull()).select(
        "order_id", "customer_id", "order_date", "order_total", "line_item_count"
    )


def check_facts_reconcile(order_facts: DataFrame, item_facts: DataFrame) -> DataFrame:
    """One row of claimed against actual lines, units and revenue if any pair differs.

    Both tables are projected to one shape and aggregated together in a
    single pass, with no join. Claimed sums count NULL as 0; actual sums stay
    NULL when all values are NULL; a comparison with NULL is no difference.
    """
    claimed = order_facts.select(
        F.lit(True).alias("_claimed"),
        F.col("line_item_count").alias("_lines"),
        F.col("total_quantity").alias("_qty"),
        F.col("computed_total").cast("decimal(38,2)").alias("_rev"),
    )
    actual = item_facts.select(
        F.lit(False).alias("_claimed"),
        F.lit(1).cast("long").alias("_lines"),
        F.col("quantity").alias("_qty"),
        F.col("line_total").cast("decimal(38,2)").alias("_rev"),
    )
    both = claimed.unionByName(actual)

    def side(col: str, is_claimed: bool):
        return F.sum(F.when(F.col("_claimed") == F.lit(is_claimed), F.col(col)))

    totals = both.agg(
        F.coalesce(side("_lines", True), F.lit(0)).cast("long").alias("lines_claimed"),
        F.coalesce(side("_lines", False), F.lit(0)).cast("long").alias("lines_actual"),
        F.coalesce(side("_qty", True), F.lit(0)).cast("long").alias("quantity_claimed"),
        side("_qty", False).cast("long").alias("quantity_actual"),
        F.coalesce(side("_rev", True), F.lit(0)).cast("decimal(38,2)").alias("revenue_claimed"),
        side("_rev", False).cast("decimal(38,2)").alias("revenue_actual"),
    )
    differs = [
        F.coalesce(F.col(f"{m}_claimed") != F.col(f"{m}_actual"), F.lit(False)) for m in ("lines", "quantity", "revenue")
    ]
    return totals.where(differs[0] | differs[1] | differs[2])


# --- named column checks --------------------------------------------------------


def check_not_null_stg_orders(orders: DataFrame) -> DataFrame:
    return c.null_counts(orders, STG_ORDERS_COLUMNS)


def check_not_null_item_facts(item_facts: DataFrame) -> DataFrame:
    return c.null_counts(item_facts, ITEM_FACT_COLUMNS)


def check_unique_raw_order_id(raw: DataFrame) -> DataFrame:
    """Raw order ids, exactly as received, on two or more rows."""
    return c.duplicate_keys(raw, ["order_id"], drop_nulls=True)


def check_unique_item_key(item_facts: DataFrame) -> DataFrame:
    dupes = c.duplicate_keys(item_facts, ["order_id", "line_number"], drop_nulls=False)
    return dupes.select("order_id", F.col("line_number").cast("int"), "n_records")


def check_order_customer_exists(order_facts: DataFrame, customers: DataFrame) -> DataFrame:
    return c.orphans(order_facts, "customer_id", customers, "customer_id").select("order_id", "customer_id")


def check_accepted_products(item_facts: DataFrame, accepted: Sequence[str] = DEFAULT_ACCEPTED_PRODUCTS) -> DataFrame:
    """Product ids outside the accepted list, with their number of lines (warn level)."""
    outside = c.outside_values(item_facts, "product_id", accepted)
    return outside.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_records"))


def check_total_mismatch(order_facts: DataFrame) -> DataFrame:
    """Order rows whose stated total differs from their lines (warn level)."""
    computed = F.coalesce(F.col("computed_total"), F.lit(0).cast("decimal(38,2)"))
    return order_facts.where(F.col("has_total_mismatch")).select(
        "order_id",
        "order_total",
        "computed_total",
        (F.col("order_total") - computed).cast("decimal(38,2)").alias("difference"),
    )


def check_nonnegative_measures(item_facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with quantity <= 0 or a negative price or line total, and negative order totals."""

    def violations(df: DataFrame, relation: str, rules: list[tuple[str, bool]]) -> DataFrame:
        """One row per broken rule (column, zero allowed), all found in one pass."""
        broken = F.array(*[
            F.when(c.below_condition(col, 0, inclusive), F.struct(F.lit(col).alias("column_name"), F.col(col).cast("decimal(38,2)").alias("value")))
            for col, inclusive in rules
        ])
        found = df.select("order_id", F.explode(F.array_compact(broken)).alias("v"))
        return found.select(F.lit(relation).alias("relation"), "v.column_name", "order_id", "v.value")

    lines = violations(item_facts, "fct_order_item", [("quantity", False), ("unit_price", True), ("line_total", True)])
    return lines.unionByName(violations(orders, "stg_orders", [("order_total", True)]))


def check_weekly_measures(weekly: DataFrame) -> DataFrame:
    broken = (
        c.below_condition("total_revenue", 0, True)
        | c.below_condition("total_quantity", 0, False)
        | c.below_condition("revenue_rank", 1, True)
    )
    return weekly.where(broken).select("week_start", "product_id", "total_revenue", "total_quantity", "revenue_rank")


# --- the declared suite -----------------------------------------------------------


def declared_checks(accepted_products: Sequence[str] = DEFAULT_ACCEPTED_PRODUCTS) -> list[Check]:
    """Every declared check, per relation, in declaration order."""
    products = tuple(accepted_products)
    flags = (True, False)
    out: list[Check] = []

    def not_null(rel, *cols):
        out.extend(Check(rel, "not_null", (col,)) for col in cols)

    not_null("orders_raw", *RAW_COLUMNS_NOT_NULL)
    out.append(Check("orders_raw", "unique", ("order_id",)))

    not_null("stg_orders", *STG_ORDERS_COLUMNS)
    out += [
        Check("stg_orders", "unique", ("order_id",)),
        Check("stg_orders", "relationships", ("customer_id",), parent="stg_customers", parent_field="customer_id"),
        Check("stg_orders", "range", ("order_total",), min_value=0, inclusive=True),
    ]

    out.append(Check("stg_order_items", "unique_combination", ("order_id", "line_number")))
    not_null("stg_order_items", "order_id", "line_number", "product_id", "product_name", "quantity", "unit_price")
    out += [
        Check("stg_order_items", "relationships", ("order_id",), parent="stg_orders", parent_field="order_id"),
        Check("stg_order_items", "accepted_values", ("product_id",), severity="warn", values=products),
        Check("stg_order_items", "range", ("quantity",), min_value=0, inclusive=False),
        Check("stg_order_items", "range", ("unit_price",), min_value=0, inclusive=True),
    ]

    not_null("stg_customers", "customer_id", "customer_name", "customer_phone", "customer_email",
             "is_valid_phone", "is_valid_email")
    out += [
        Check("stg_customers", "unique", ("customer_id",)),
        Check("stg_customers", "accepted_values", ("is_valid_phone",), values=flags),
        Check("stg_customers", "accepted_values", ("is_valid_email",), values=flags),
    ]

    not_null("dim_customer", "customer_id", "customer_name", "customer_phone", "customer_email",
             "is_valid_phone", "is_valid_email", "has_valid_contact")
    out += [
        Check("dim_customer", "unique", ("customer_id",)),
        Check("dim_customer", "accepted_values", ("is_valid_phone",), values=flags),
        Check("dim_customer", "accepted_values", ("is_valid_email",), values=flags),
        Check("dim_customer", "accepted_values", ("has_valid_contact",), values=flags),
    ]

    not_null("fct_order", "order_id", "customer_id", "order_date", "order_total", "has_total_mismatch",
             "_source_row_hash", "_loaded_at")
    out += [
        Check("fct_order", "unique", ("order_id",)),
        Check("fct_order", "relationships", ("customer_id",), parent="dim_customer", parent_field="customer_id"),
        Check("fct_order", "range", ("order_total",), min_value=0, inclusive=True),
        Check("fct_order", "range", ("computed_total",), min_value=0, inclusive=True),
        Check("fct_order", "range", ("line_item_count",), min_value=0, inclusive=True),
        Check("fct_order", "range", ("total_quantity",), min_value=0, inclusive=True),
        Check("fct_order", "accepted_values", ("has_total_mismatch",), severity="warn", values=(False,)),
    ]

    out.append(Check("fct_order_item", "unique_combination", ("order_id", "line_number")))
    not_null("fct_order_item", *ITEM_FACT_COLUMNS)
    out += [
        Check("fct_order_item", "unique", ("order_item_id",)),
        Check("fct_order_item", "relationships", ("order_id",), parent="fct_order", parent_field="order_id"),
        Check("fct_order_item", "relationships", ("customer_id",), parent="dim_customer", parent_field="customer_id"),
        Check("fct_order_item", "accepted_values", ("product_id",), severity="warn", values=products),
        Check("fct_order_item", "range", ("quantity",), min_value=0, inclusive=False),
        Check("fct_order_item", "range", ("unit_price",), min_value=0, inclusive=True),
        Check("fct_order_item", "range", ("line_total",), min_value=0, inclusive=True),
    ]

    out.append(Check("agg_weekly_product_sales", "unique_combination", ("week_start", "product_id")))
    not_null("agg_weekly_product_sales", "week_start", "product_id", "product_name", "total_revenue",
             "total_quantity", "line_item_count", "order_count", "revenue_rank", "is_top_seller")
    out += [
        Check("agg_weekly_product_sales", "relationships", ("product_id",),
              parent="fct_order_item", parent_field="product_id"),
        Check("agg_weekly_product_sales", "accepted_values", ("is_top_seller",), values=flags),
        Check("agg_weekly_product_sales", "range", ("total_revenue",), min_value=0, inclusive=True),
        Check("agg_weekly_product_sales", "range", ("total_quantity",), min_value=0, inclusive=False),
        Check("agg_weekly_product_sales", "range", ("revenue_rank",), min_value=1, inclusive=True),
    ]

    out += [
        Check("singular", "check_week_has_top_seller", ()),
        Check("singular", "check_order_has_lines", ()),
        Check("singular", "check_facts_reconcile", ()),
    ]
    return out


def singular_checks(relations: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    return {
        "check_week_has_top_seller": lambda: check_week_has_top_seller(relations["agg_weekly_product_sales"]),
        "check_order_has_lines": lambda: check_order_has_lines(relations["fct_order"]),
        "check_facts_reconcile": lambda: check_facts_reconcile(relations["fct_order"], relations["fct_order_item"]),
    }


def _row_level_failures(df: DataFrame, indexed: list[tuple[int, Check]]) -> DataFrame:
    """(check_id, failures) for the row-level checks of one relation, in one aggregation."""
    aggs = []
    for i, chk in indexed:
        col = chk.columns[0]
        if chk.check == "not_null":
            aggs.append(c.null_count(col).alias(f"_f{i}"))
        elif chk.check == "range":
            aggs.append(F.count_if(c.below_condition(col, chk.min_value, chk.inclusive)).alias(f"_f{i}"))
        elif chk.check == "accepted_values":
            outside = F.col(col).isNotNull() & ~F.col(col).isin(*chk.values)
            aggs.append(F.count_distinct(F.when(outside, F.col(col))).alias(f"_f{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(i).alias("check_id"), F.col(f"_f{i}").cast("long").alias("failures")) for i, _ in indexed]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def _count_as(df: DataFrame, check_id: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(check_id).alias("check_id"), "failures"
    )


def check_failures(relations: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """(check_id, failures) for every check, as one lazy union of small aggregates."""
    parts: list[DataFrame] = []
    by_relation: dict[str, list[tuple[int, Check]]] = {}
    singular = singular_checks(relations)
    for i, chk in enumerate(checks):
        if chk.check in ("not_null", "range", "accepted_values"):
            by_relation.setdefault(chk.relation, []).append((i, chk))
        elif chk.check == "unique":
            parts.append(_count_as(c.duplicate_keys(relations[chk.relation], list(chk.columns), True), i))
        elif chk.check == "unique_combination":
            parts.append(_count_as(c.duplicate_keys(relations[chk.relation], list(chk.columns), False), i))
        elif chk.check == "relationships":
            kids = c.orphans(relations[chk.relation], chk.columns[0], relations[chk.parent], chk.parent_field)
            parts.append(_count_as(kids, i))
        elif chk.relation == "singular":
            parts.append(_count_as(singular[chk.check](), i))
        else:
            raise ValueError(f"unknown check {chk}")
    for rel, indexed in by_relation.items():
        parts.insert(0, _row_level_failures(relations[rel], indexed))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(
    spark: SparkSession, relations: Mapping[str, DataFrame], checks: Sequence[Check] | None = None
) -> DataFrame:
    """One verdict per check: relation, check, columns, severity, failures, status."""
    checks = list(checks) if checks is not None else declared_checks()
    catalog = spark.createDataFrame(
        [(i, k.relation, k.check, ",".join(k.columns), k.severity) for i, k in enumerate(checks)],
        "check_id int, relation string, check string, columns string, severity string",
    )
    failures = check_failures(relations, checks)
    joined = catalog.join(failures, "check_id", "left")
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return joined.select(
        "relation", "check", "columns", "severity", F.col("failures").cast("long"), status.alias("status")
    )


class QualityGateFailed(RuntimeError):
    """An error-severity check failed; publication must stop."""


def raise_on_failures(report: DataFrame) -> DataFrame:
    """Raise when any error check failed; the report has one row per check, so this is small."""
    failed = report.where(F.col("status") == "fail").select("relation", "check", "columns", "failures").collect()
    if failed:
        names = ", ".join(f"{r.relation}.{r.check}({r.columns})={r.failures}" for r in failed)
        raise QualityGateFailed(f"error checks failed: {names}")
    return report


@dataclass
class RelationSet:
    """The raw table and the seven models, by name, for the suite."""

    relations: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_models(cls, raw: DataFrame, models) -> "RelationSet":
        names = ("stg_orders", "stg_order_items", "stg_customers", "dim_customer",
                 "fct_order_item", "fct_order", "agg_weekly_product_sales")
        rels = {"orders_raw": raw}
        rels.update({n: models.model(n) for n in names})
        return cls(rels)
