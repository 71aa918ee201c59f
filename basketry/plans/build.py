"""Building the models in dependency order behind the quality gate.

Each model is built only when every error-severity check on the raw table and
on every model upstream of it passed; otherwise it is skipped and nothing is
published for it. Dimension and fact tables are stored, staging models and
the weekly report are views. A model's checks run after it is built.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans import models as m
from basketry.plans.pipeline import STORED_MODELS, OrderModels
from basketry.plans.quality import DEFAULT_ACCEPTED_PRODUCTS, check_failures, declared_checks
from basketry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each model and the relations it reads directly.
MODEL_INPUTS = {
    "stg_orders": ("orders_raw",),
    "stg_order_items": ("stg_orders",),
    "stg_customers": ("orders_raw",),
    "dim_customer": ("stg_customers",),
    "fct_order_item": ("stg_order_items", "stg_orders"),
    "fct_order": ("fct_order_item", "stg_orders"),
    "agg_weekly_product_sales": ("fct_order_item",),
}
BUILD_ORDER = tuple(MODEL_INPUTS)
# The models that each singular check reads.
SINGULAR_INPUTS = {
    "check_week_has_top_seller": ("agg_weekly_product_sales",),
    "check_order_has_lines": ("fct_order",),
    "check_facts_reconcile": ("fct_order", "fct_order_item"),
}


def upstream(model: str) -> set[str]:
    """Every relation a model depends on, directly or indirectly."""
    seen: set[str] = set()
    stack = list(MODEL_INPUTS.get(model, ()))
    while stack:
        rel = stack.pop()
        if rel not in seen:
            seen.add(rel)
            stack.extend(MODEL_INPUTS.get(rel, ()))
    return seen


def failed_error_relations(relations: dict[str, DataFrame], names: Sequence[str], accepted) -> set[str]:
    """Run every check of `names`; which have a failing error-severity one (small result, collected).

    Failed checks are logged, warnings included, but warnings stop nothing.
    """
    checks = [k for k in declared_checks(accepted) if k.relation in names and set(SINGULAR_INPUTS.get(k.check, ())) <= set(relations)]
    if not checks:
        return set()
    failures = check_failures(relations, checks).where(F.col("failures") > 0).collect()
    for r in failures:
        chk = checks[r.check_id]
        log.warning("%s: %s.%s(%s) has %d failures", chk.severity, chk.relation, chk.check, ",".join(chk.columns), r.failures)
    return {checks[r.check_id].relation for r in failures if checks[r.check_id].severity == "error"}


def build_marts(
    spark: SparkSession,
    warehouse: Warehouse,
    raw: DataFrame,
    accepted_products: Sequence[str] = DEFAULT_ACCEPTED_PRODUCTS,
) -> DataFrame:
    """Build the seven models from the published raw table; one status row per model."""
    lazy = OrderModels(raw)
    relations: dict[str, DataFrame] = {"orders_raw": raw}
    failed = failed_error_relations({"orders_raw": raw}, ["orders_raw"], accepted_products)
    results = []
    for name in BUILD_ORDER:
        if upstream(name) & failed or any(r not in relations for r in MODEL_INPUTS[name]):
            results.append((name, "skipped", None))
            continue
        df = _model_from(relations, name)
        if name in STORED_MODELS:
            df = warehouse.publish(df, name)
        else:
            df = warehouse.view(df, name)
        relations[name] = df
        results.append((name, "built", df.count()))
        check_scope = dict(relations)
        for rel_name in ("stg_customers", "dim_customer", "fct_order", "fct_order_item"):
            check_scope.setdefault(rel_name, lazy.model(rel_name))
        failed |= failed_error_relations(check_scope, [name], accepted_products)
    # Checks of their own, on the models that were built; nothing is built after them.
    failed_error_relations(relations, ["singular"], accepted_products)
    return spark.createDataFrame(results, "model string, status string, rows long")


def _model_from(built: dict[str, DataFrame], name: str) -> DataFrame:
    """The model computed from the built versions of its inputs."""
    if name == "stg_orders":
        return m.stg_orders(built["orders_raw"])
    if name == "stg_order_items":
        return m.stg_order_items(built["stg_orders"])
    if name == "stg_customers":
        return m.stg_customers(built["orders_raw"])
    if name == "dim_customer":
        return m.dim_customer(built["stg_customers"])
    if name == "fct_order_item":
        return m.fct_order_item(built["stg_order_items"], built["stg_orders"])
    if name == "fct_order":
        return m.fct_order(built["stg_orders"], built["fct_order_item"])
    if name == "agg_weekly_product_sales":
        return m.agg_weekly_product_sales(built["fct_order_item"])
    raise KeyError(name)
