"""Contact history, linked accounts, unit forecasts and restated weeks."""

import datetime as dt
import random

import pytest

from basketry import jobs
from basketry.plans import customers, forecast
from basketry.plans.history import current_orders, with_parsed_items
from basketry.plans.metrics import metrics_by_week
from basketry.plans.pipeline import DEFAULT_LOAD_INSTANT, OrderModels
from basketry.sources.snapshot import raw_rows
from tests.helpers import EXTRACT_SCHEMA, rows_of


def raw(spark, rows):
    """Made-up orders of (customer, name, phone, email, order, date)."""
    return raw_rows(spark.createDataFrame([(*r, "1", "[]") for r in rows], EXTRACT_SCHEMA), DEFAULT_LOAD_INSTANT)


def test_contact_history_of_one_customer(spark):
    orders = [
        ("C1", "Ann", "", "a@x.org", "O1", "2024-01-01"), ("C1", "Ann", "", "b@x.org", "O2", "2024-01-05"),
        # The greater order id counts for the day, and undated orders for none.
        ("C1", "Zoe", "", "a@x.org", "O0", "2024-01-05"), ("C1", "Ann", "", "c@x.org", "O9", "soon"),
        ("C1", "Ann", "", "B@x.org ", "O3", "2024-01-07"), ("C1", "Ann", "", "a@x.org", "O4", "2024-02-01"),
        ("C2", "Bo", "", "", "O5", "never"),
    ]
    found = customers.customer_contact_history(raw(spark, orders)).orderBy("valid_from").collect()
    day = dt.date
    assert [(r.valid_from, r.valid_to, r.customer_email) for r in found] == [
        (day(2024, 1, 1), day(2024, 1, 5), "a@x.org"), (day(2024, 1, 5), day(2024, 2, 1), "b@x.org"), (day(2024, 2, 1), None, "a@x.org"),
    ]


def groups_by_search(uses):
    """Groups of (customer, contact) pairs, found by walking from each customer."""
    found = {}
    for start in sorted({c for c, _ in uses}):
        if start in found:
            continue
        group, left = {start}, [start]
        while left:
            mine = {k for c, k in uses if c == left[-1] and k}
            left.pop()
            near = {c for c, k in uses if k in mine} - group
            group |= near
            left.extend(near)
        found |= {c: (min(group), len(group)) for c in group}
    return found


def test_linked_accounts_match_a_search(spark):
    pick = random.Random(4)
    uses = [(f"K{n:03}", f"shared{pick.randrange(120)}@x.org") for n in range(100) for _ in range(pick.choice([1, 1, 2]))]
    # A long chain, a contact of very many accounts, and accounts that nothing valid connects.
    uses += [(f"L{n:02}", f"chain{n + step}@x.org") for n in range(40) for step in (0, 1)]
    uses += [(f"H{n:03}", "all@x.org") for n in range(300)] + [("", "")] + [(f"N{n}", "") for n in range(3)]
    rows = [(c, "n", "+1-7654321" if c in ("L05", "H250") else "123456", k or "none", f"O{n}", "2024-01-01") for n, (c, k) in enumerate(uses)]
    expected = groups_by_search(uses + [("L05", "+1"), ("H250", "+1")])
    found = {r.customer_id: (r.group_id, r.group_size) for r in customers.link_customer_accounts(raw(spark, rows)).collect()}
    assert found == expected and found["L39"] == ("H000", 340)


def test_forecast_follows_a_trend_and_ignores_later_weeks(spark):
    first = dt.date(2024, 9, 30)
    week = lambda n: first + dt.timedelta(weeks=n)
    steady = [("flat", week(n), 10) for n in range(-150, 8)]
    growing = [("up", week(n), 300 + 2 * n) for n in range(-149, 8)]
    other = [("new", week(2), 5), ("old", week(-140), 7), (None, week(-1), 1), ("flat", None, 1), ("refund", week(-1), -50)]
    schema = "product_id string, week_start date, quantity long"
    rows = rows_of(forecast.forecast_weekly_units(spark.createDataFrame(steady + growing + other, schema), first))
    by = {(p, w): (actual, guess) for p, w, actual, guess in rows}
    assert {p for p, _ in by} == {"flat", "up", "old", "refund"} and len(by) == 32
    for n in range(8):
        assert by["flat", week(n)] == (10, pytest.approx(10)) and by["old", week(n)] == (0, 0)
        assert by["up", week(n)][1] == pytest.approx(300 + 2 * n, abs=0.01) and by["refund", week(n)][1] == 0
    changed = spark.createDataFrame([r for r in steady + growing + other if r[1] is None or r[1] < first] + [("up", first, 10**6)], schema)
    assert [(r[0], r[1], r[3]) for r in rows_of(forecast.forecast_weekly_units(changed, first))] == [(r[0], r[1], r[3]) for r in rows]


def test_forecast_is_no_worse_than_a_recent_mean(spark, data_root):
    folder, first = f"{data_root}/sf0.01", dt.date(2024, 9, 30)
    lines = jobs.snapshot_models(spark, folder).fct_order_item.where("product_id is not null")
    recent = lines.where((lines.week_start < first) & (lines.week_start >= first - dt.timedelta(weeks=8)))
    means = {r.product_id: r.units / 8 for r in recent.groupBy("product_id").agg({"quantity": "sum"}).withColumnRenamed("sum(quantity)", "units").collect()}
    rows = jobs.forecast_weekly_units(spark, folder).collect()
    error = sum((r.actual_quantity - r.forecast_quantity) ** 2 for r in rows)
    assert error <= 1.05 * sum((r.actual_quantity - means.get(r.product_id, 0)) ** 2 for r in rows)


def test_restated_weeks_equal_the_report_of_each_instant(spark, data_root):
    folder = f"{data_root}/odd"
    history = jobs.append_changed_rows(spark, folder).checkpoint()
    found = jobs.weekly_restatements(spark, folder).checkpoint()
    sizes = set()
    for instant in jobs.RESTATED_AT:
        known = with_parsed_items(current_orders(history.where(history._loaded_at <= instant)))
        expected = rows_of(metrics_by_week(OrderModels(known).fct_order_item).select("week_start", "total_revenue", "order_count"))
        assert rows_of(found.where(found.known_at == instant).drop("known_at")) == expected
        sizes.add(str(expected))
    assert len(sizes) > 1
