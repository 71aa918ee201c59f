"""The stored raw history: every version of every order that arrived, load by load.

A full snapshot and each delivery add the rows that the history doesn't hold yet. Nothing is
rewritten. Small loads can be merged into one, which changes no row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.plans.history import HISTORY_COLUMNS, unseen_rows, unseen_versions
from basketry.sources.load_store import LoadStore

HISTORY = "orders_history"


def _add(store: LoadStore, rows: DataFrame) -> None:
    load = store.begin()
    if not load.write(HISTORY, rows).isEmpty():
        load.commit()


def add_snapshot(store: LoadStore, rows: DataFrame) -> None:
    """Add a full extract: all rows of the first one, later only those whose order id and row hash are new."""
    held = store.table(HISTORY)
    _add(store, rows.select(*HISTORY_COLUMNS) if held is None else unseen_rows(rows, held))


def add_deliveries(store: LoadStore, records: DataFrame) -> None:
    """Add loaded feed records as one load; a delivery that was added before adds nothing."""
    _add(store, unseen_versions(records, store.table(HISTORY)))


def add_each_delivery(store: LoadStore, records: DataFrame) -> None:
    """Add each delivery of `records` as a load of its own, in arrival order."""
    store.add_each(HISTORY, unseen_versions(records, store.table(HISTORY), "_delivery").checkpoint(), "_delivery")


def merge_small_loads(store: LoadStore, before: dt.datetime | None = None, after: dt.datetime | None = None) -> None:
    """Merge the loads whose rows all arrived after `after` and before `before` into one."""
    stamps = store.table(HISTORY).groupBy("load_number").agg(F.min("_loaded_at").alias("first"), F.max("_loaded_at").alias("last"))
    for limit, fits in ((before, F.col("last") < F.lit(before)), (after, F.col("first") > F.lit(after))):
        stamps = stamps if limit is None else stamps.where(fits)
    store.merge(HISTORY, [row.load_number for row in stamps.select("load_number").collect()])


def with_load_bounds(store: LoadStore) -> DataFrame:
    """The history with the first and last arrival in the stored load that holds each row, as load_from and load_to."""
    rows = store.table(HISTORY)
    bounds = rows.groupBy("load_number").agg(F.min("_loaded_at").alias("load_from"), F.max("_loaded_at").alias("load_to"))
    return rows.join(bounds, "load_number").select(*HISTORY_COLUMNS, "load_from", "load_to")
