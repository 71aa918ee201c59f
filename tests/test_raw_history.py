"""The stored history: what each load adds, and merging small loads."""

import datetime as dt

import pytest

from basketry import jobs
from basketry.plans import raw_history
from basketry.sources.snapshot import with_audit_columns
from tests.helpers import EXTRACT_SCHEMA, rows_of

AT = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def order(order_id, total="1"):
    return ("C1", "Ann", "", "", order_id, "2024-01-02", total, "[]")


def snapshot(spark, *orders, day=0):
    return with_audit_columns(spark.createDataFrame(list(orders), EXTRACT_SCHEMA), AT + dt.timedelta(days=day))


def versions(store):
    return sorted((r.order_id, r.order_total, r._loaded_at.day) for r in store.table(raw_history.HISTORY).collect())


def test_compacted_history_equals_the_plain_one(spark, data_root):
    folder = f"{data_root}/odd"
    found = jobs.compact_loads(spark, folder)
    assert rows_of(found.drop("load_from", "load_to")) == rows_of(jobs.append_changed_rows(spark, folder))
    merged = found.where("load_from < load_to").select("load_from", "load_to").distinct().collect()
    assert len(merged) <= 1 and all(r.load_to < dt.datetime(2024, 12, 16) for r in merged)
