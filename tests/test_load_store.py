"""Stored loads: broken-off ones never count, streams go on after them, merges touch only their weeks."""

import datetime as dt
import re

import pytest

from basketry.plans import history as h
from basketry.sources.snapshot import with_audit_columns
from tests.helpers import EXTRACT_SCHEMA, item, items
from tests.test_feed import deliveries

AT = dt.datetime(2024, 12, 1)


def order(order_id, date, *lines):
    return ("C1", "Ann", "", "", order_id, date, "1", items(*lines))


# Made-up snapshot: O1 is also there with a padded id, O4 has no date.
SNAPSHOT = [
    order("O1", "2024-01-02", item("PR0001", 1, 10)),
    order("O1 ", "2024-01-02", item("PR0002", 1, 4)),
    order("O2", "2024-01-10", item("PR0001", 2, 10), item("PR0002", 1, 50)),
    order("O3", "2024-01-17", item("PR0003", 1, 7)),
    order("O4", "", item("PR0003", 1, 7)),
]
# O1 moves to another week, O3 leaves its week empty, O5 is new.
DELTA = [
    [order("O1", "2024-01-09", item("PR0001", 5, 10)), order("O3", "2024-01-10")],
    [order("O5", "2024-02-06", item("PR0004", 1, 1)), order("O1", "2024-01-11", item("PR0001", 9, 10))],
]


def test_change_log_names_old_and_new_values(spark):
    # Made-up versions: O1 changes its name, then name and total; O2 stays as it was.
    def version(name, total, order_id, day):
        return ("C1", name, "", "", order_id, "2024-12-01", total, "[]", f"{name}{total}", dt.datetime(2024, 12, day))

    rows = [version("Ann", "1", "O1", 1), version("ann", "1", "O1", 2), version("Bo", "2", "O1", 3), version("Cy", "1", "O2", 1), version("Cy", "1", "O2", 1)]
    history = spark.createDataFrame(rows, EXTRACT_SCHEMA + ", _source_row_hash string, _loaded_at timestamp")
    got = sorted((r.order_id, r.changed_at.day, r.column_name, r.old_value, r.new_value) for r in h.change_log(history).collect())
    assert got == [("O1", 2, "customer_name", "Ann", "ann"), ("O1", 3, "customer_name", "ann", "Bo"), ("O1", 3, "order_total", "1", "2")]
