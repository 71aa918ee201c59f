"""The models on a small hand-made extract whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from basketry.plans.pipeline import DEFAULT_LOAD_INSTANT, OrderModels
from basketry.sources.snapshot import raw_rows
from tests.helpers import EXTRACT_SCHEMA, item, items

D = Decimal


@pytest.fixture(scope="module")
def edge_models(spark):
    # Made-up orders covering padding, placeholders, ties, a Sunday order and an unparseable date.
    rows = [
        (" K1 ", "Ida", '"+44-1234567"', " Ida@Mail.ORG ", "T1", "2024-03-04", "200",
         items(item("A1", 2, 50), item("B1", 1, 100))),
        ("K1", "Ida", "N/A", "ida@mail.org", "T2", "2024-03-17", "260",
         items(item("A1", 1, 50, "Bolt"), item("A1", 1, 50, "bolt"), item("B1", 1, 150))),
        ("K1", "Ida", "+1-7654321", "n/a", "T3", "oops", "50", items(item("A1", 1, 50))),
        ("K2", "Bo", "123456", "invalid-email", "T4", "2024-03-25", "75", "[]"),
        ("K3", "Lu", " +44-1234567", "", "T5", "2024-04-01", "", items(item("C1", 1, 50))),
        ("K3", "Lu", "+44-1234567", "lu@mail.org", "T6", "2024-04-01", "10.005", items(item("Z9", 1, 10.01))),
    ]
    extract = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    return OrderModels(raw_rows(extract, DEFAULT_LOAD_INSTANT))


def test_customers_take_latest_row_and_flag_contacts(edge_models):
    got = {r.customer_id: r for r in edge_models.dim_customer.collect()}
    assert set(got) == {"K1", "K2", "K3"}
    assert (got["K1"].customer_phone, got["K1"].is_valid_phone, got["K1"].is_valid_email) == ("N/A", False, True)
    assert got["K2"].has_valid_contact is False
    assert (got["K3"].customer_email, got["K3"].is_valid_phone, got["K3"].is_valid_email) == ("lu@mail.org", True, True)


def test_phone_is_not_trimmed(spark, edge_models):
    staged = edge_models.raw.where("order_id = 'T5'")
    cust = OrderModels(staged).stg_customers.collect()[0]
    assert cust.customer_phone == " +44-1234567" and cust.is_valid_phone is False


def test_line_fact_totals(edge_models):
    lines = edge_models.fct_order_item.collect()
    assert len(lines) == 8
    assert sum(r.quantity for r in lines) == 9
    assert sum(r.line_total for r in lines) == D("560.01")
    assert {r.week_start for r in lines if r.order_id == "T2"} == {dt.date(2024, 3, 11)}
    assert {r.week_start for r in lines if r.order_id == "T3"} == {None}


def test_order_fact_mismatch_flags(edge_models):
    got = {r.order_id: r for r in edge_models.fct_order.collect()}
    assert {k: v.has_total_mismatch for k, v in got.items()} == {
        "T1": False, "T2": True, "T3": False, "T4": True, "T5": None, "T6": False,
    }
    assert (got["T4"].line_item_count, got["T4"].total_quantity, got["T4"].computed_total) == (None, None, None)
    assert got["T6"].order_total == D("10.01")


def test_weekly_report_ranks_with_ties(edge_models):
    got = sorted(
        (str(r.week_start), r.product_id, r.total_revenue, r.total_quantity, r.line_item_count, r.order_count,
         r.revenue_rank, r.is_top_seller, r.product_name)
        for r in edge_models.agg_weekly_product_sales.collect()
    )
    assert got == sorted([
        ("2024-03-04", "A1", D("100.00"), 2, 1, 1, 1, True, "A1"),
        ("2024-03-04", "B1", D("100.00"), 1, 1, 1, 1, True, "B1"),
        ("2024-03-11", "B1", D("150.00"), 1, 1, 1, 1, True, "B1"),
        ("2024-03-11", "A1", D("100.00"), 2, 2, 1, 2, False, "bolt"),
        ("2024-04-01", "C1", D("50.00"), 1, 1, 1, 1, True, "C1"),
        ("2024-04-01", "Z9", D("10.01"), 1, 1, 1, 2, False, "Z9"),
        ("None", "A1", D("50.00"), 1, 1, 1, 1, True, "A1"),
    ])


def test_items_that_are_not_arrays_give_no_lines(spark):
    rows = [
        ("C", "n", "p", "e", "N1", "2024-01-01", "1", '{"product_id": "A"}'),
        ("C", "n", "p", "e", "N2", "2024-01-01", "1", "null"),
        ("C", "n", "p", "e", "N3", "2024-01-01", "1", "7"),
        ("C", "n", "p", "e", "N4", "2024-01-01", "1", ""),
        ("C", "n", "p", "e", "N5", "2024-01-01", "1", '[{"product_id": " a ", "quantity": "2", "price": "1.005"},'
                                                      ' {"quantity": 2.5}, {"quantity": null, "price": null}]'),
    ]
    models = OrderModels(raw_rows(spark.createDataFrame(rows, EXTRACT_SCHEMA), DEFAULT_LOAD_INSTANT))
    got = sorted(tuple(r) for r in models.stg_order_items.collect())
    assert got == [
        ("N5", 0, "a", None, 2, D("1.01")),
        ("N5", 1, None, None, 3, None),
        ("N5", 2, None, None, None, None),
    ]


def test_non_numeric_quantity_stops_the_line_model(spark):
    rows = [("C", "n", "p", "e", "X1", "2024-01-01", "1", '[{"quantity": "x", "price": 1}, {"quantity": 1, "price": true}]')]
    models = OrderModels(raw_rows(spark.createDataFrame(rows, EXTRACT_SCHEMA), DEFAULT_LOAD_INSTANT))
    with pytest.raises(Exception, match="not numeric"):
        models.stg_order_items.collect()
    from basketry.operators.nested import flatten_items, uncastable_values

    bad = sorted(tuple(r) for r in uncastable_values(flatten_items(models.stg_orders)).collect())
    assert bad == [("X1", 0, "quantity", '"x"'), ("X1", 1, "price", "true")]


def test_repartitioning_changes_nothing(spark, edge_models):
    raw = edge_models.raw.repartition(5)
    again = OrderModels(raw).agg_weekly_product_sales
    assert sorted(map(tuple, again.collect()), key=str) == sorted(
        map(tuple, edge_models.agg_weekly_product_sales.collect()), key=str
    )
