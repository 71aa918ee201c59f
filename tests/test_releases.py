"""Finding failing orders, publishing around them, loading CSV folders and qualified metric names."""

import datetime as dt
import uuid

import pytest
from basketry.plans import metrics
from tests.helpers import EXTRACT_SCHEMA, item, items

AT = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
GOOD = items(item("PR0001", 1, 10))


def extract(spark, *orders):
    rows = [("C1", "Ann", "+44-123456", "a@x.org", *order) for order in orders]
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


# Made-up orders, named for what is wrong with them.
ORDERS = [
    ("fine", "2024-01-02", "10", GOOD),
    ("twice", "2024-01-02", "10", GOOD), (" twice", "2024-01-02", "10", GOOD),
    ("undated", "2024-02-30", "10", GOOD),
    ("no total", "2024-01-02", "N/A", GOOD), ("refund", "2024-01-02", "-1", GOOD),
    ("cut", "2024-01-02", "10", '[{"quan'), ("trailing", "2024-01-02", "10", "[] x"),
    ("word", "2024-01-02", "10", items(item("PR0001", '"two"', 10))),
    ("too large", "2024-01-02", "10", items(item("PR0001", 1, "1e15"))),
    ("empty", "2024-01-02", "10", "[]"), ("blank", "2024-01-02", "10", " "), ("object", "2024-01-02", "10", item("PR0001", 1, 10)),
    ("none sold", "2024-01-02", "10", items(item("PR0001", 0.4, 10))), ("no price", "2024-01-02", "10", items(item("PR0001", 1, "null"))),
    ("text number", "2024-01-02", "10", items(item("PR0001", '"2"', '"3.5"'))),
]
REASONS = {
    ("twice", "repeated_order", 2), ("undated", "no_date", 1), ("no total", "no_total", 1), ("refund", "negative_total", 1),
    ("cut", "unreadable_items", 1), ("trailing", "unreadable_items", 1), ("word", "unreadable_items", 1),
    ("too large", "unreadable_items", 1), ("empty", "no_lines", 1), ("blank", "no_lines", 1), ("object", "no_lines", 1),
    ("none sold", "bad_line", 1), ("no price", "bad_line", 1),
}


def test_a_qualified_name_must_belong_to_its_table():
    assert metrics.resolve_metric(" Line Items . UNITS ") == "total_quantity"
    assert metrics.resolve_metric("Buyers.customers") == "customer_count"
    assert metrics.resolve_dimension("order lines.SKU") == "product_id"
    for name in ("orders.units", "shops.units", ".units", "items.profit"):
        with pytest.raises(metrics.UnknownName):
            metrics.resolve_metric(name)
