"""Wiring the models together, storing the ones that are tables.

`OrderModels` builds each model once, on first use. Models named in `store`
are written and read back, which cuts the lineage: later models and checks scan
the stored files instead of re-parsing the items JSON. The rest stay lazy. Storing
a model publishes nothing; see `plans/releases.py` for that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from basketry.plans import models as m

# Models the build stores as tables; the staging models and the weekly report are views.
STORED_MODELS = ("dim_customer", "fct_order_item", "fct_order")
MODEL_NAMES = (
    "stg_orders",
    "stg_order_items",
    "stg_customers",
    "dim_customer",
    "fct_order_item",
    "fct_order",
    "agg_weekly_product_sales",
)

# The load stamp used for a snapshot when the caller gives none: midnight UTC
# after the nightly extract of 2024-11-30 was taken.
DEFAULT_LOAD_INSTANT = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


class OrderModels:
    """The seven models over one raw table."""

    def __init__(self, raw: DataFrame, keep: Callable[[DataFrame, str], DataFrame] | None = None, store=STORED_MODELS):
        """`keep` writes a model and returns it read back; `store` names the models that it is used for."""
        self.raw = raw
        self.keep = keep
        self.store = set(store) if keep is not None else set()

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.keep(df, name) if name in self.store else df

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._keep(m.stg_orders(self.raw), "stg_orders")

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._keep(m.stg_order_items(self.stg_orders), "stg_order_items")

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._keep(m.stg_customers(self.raw), "stg_customers")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._keep(m.dim_customer(self.stg_customers), "dim_customer")

    @cached_property
    def fct_order_item(self) -> DataFrame:
        return self._keep(m.fct_order_item(self.stg_order_items, self.stg_orders), "fct_order_item")

    @cached_property
    def fct_order(self) -> DataFrame:
        return self._keep(m.fct_order(self.stg_orders, self.fct_order_item), "fct_order")

    @cached_property
    def agg_weekly_product_sales(self) -> DataFrame:
        return self._keep(m.agg_weekly_product_sales(self.fct_order_item), "agg_weekly_product_sales")

    def model(self, name: str) -> DataFrame:
        if name not in MODEL_NAMES:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)
