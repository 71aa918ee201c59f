"""Stored tables stay readable, failing data is never published, odd feed files load."""

import datetime as dt
import pathlib
import uuid

import pytest

from basketry import jobs
from basketry.functions.parsing import parse_items
from basketry.plans.pipeline import MODEL_NAMES
from basketry.sources.feed import split_csv_records
from basketry.sources.load_log import LOG_TABLE, logged_load
from basketry.sources.warehouse import Warehouse
from tests.helpers import EXTRACT_SCHEMA, item, items

AT = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, database=f"stored_{uuid.uuid4().hex[:8]}")


def test_results_opened_before_a_refresh_can_still_be_read(spark, warehouse):
    first = warehouse.publish(spark.range(3), "numbers")
    second = warehouse.publish(spark.range(5), "numbers")
    assert (first.count(), second.count(), warehouse.table("numbers").count()) == (3, 5, 5)
    assert warehouse.drop_old_versions(3600) == []
    assert len(warehouse.drop_old_versions(0)) == 1
    assert warehouse.table("numbers").count() == 5


def test_several_jobs_on_one_folder_leave_each_others_results_alone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    opened = [f(spark, folder) for f in (jobs.fct_order_item, jobs.fct_order, jobs.feed_rejected_records, jobs.feed_load_results)]
    lines, orders, _, files = [df.count() for df in opened]
    assert lines > orders > 0 and files > 0


def test_a_failed_write_leaves_no_version(spark, warehouse):
    warehouse.publish(spark.range(3), "numbers")
    with pytest.raises(Exception):
        warehouse.publish(spark.sql("SELECT raise_error('stop') AS id"), "numbers")
    assert warehouse.table("numbers").count() == 3
    assert len([t for t in spark.catalog.listTables(warehouse.database) if t.name.startswith("numbers__v")]) == 1


def test_jobs_that_read_leave_published_tables_alone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = jobs.warehouse_for(spark, folder)
    tables = lambda: {t.name for t in spark.catalog.listTables(before.database) if t.name in MODEL_NAMES}
    published, releases_before = tables(), jobs.store_for(spark, folder, "releases").last()
    for job in (jobs.dim_customer, jobs.fct_order_item, jobs.fct_order, jobs.sales_star, jobs.metric_totals, jobs.metrics_by_contact_status,
                jobs.check_facts_reconcile, jobs.cross_layer_audit, jobs.fill_missing_weeks):
        job(spark, folder).count()
    assert tables() == published and jobs.store_for(spark, folder, "releases").last() == releases_before


def test_text_after_the_items_fails_the_job(spark):
    rows = spark.createDataFrame([('[{"quantity":1}] cut',)], "items string")
    with pytest.raises(Exception, match="not one JSON value"):
        rows.select(parse_items("items").cast("string")).collect()


def test_long_fields_and_lone_carriage_returns_stay_whole():
    long = "x" * 200_000
    assert split_csv_records(f'a,b\n{long},1\r\n"open,2\n')[0]["fields"] == [long, "1"]
    assert [r["fields"] for r in split_csv_records("a,b\nv\rw,1\r\nz,2\n")] == [["v\rw", "1"], ["z", "2"]]


def test_every_load_run_is_logged_and_failed_ones_publish_nothing(spark, warehouse):
    # Made-up extracts: a good one with a repeated row, one with cut-off items text, an empty one.
    good = [("C1", "Ann", "", "", order, "2024-01-02", "10", "[]") for order in ("O1", "O2", "O2")]
    cut = good + [("C2", "Ben", "", "", "O3", "2024-01-02", "5", '[{"quan')]
    for day, rows in enumerate([cut, good, cut, [], good], start=1):
        logged_load(warehouse, "extract", spark.createDataFrame(rows, EXTRACT_SCHEMA), AT + dt.timedelta(days=day))
    assert not logged_load(warehouse, "extract", spark.createDataFrame(good, EXTRACT_SCHEMA).drop("order_id"), AT)
    got = [tuple(r)[3:] for r in warehouse.table(LOG_TABLE).orderBy("run").collect()]
    assert got == [
        ("failed", 4, 3, 1, 0, None), ("published", 3, 2, 0, 3, 1), ("failed", 4, 3, 1, 0, 1), ("failed", 0, 0, 0, 0, 1), ("published", 3, 2, 0, 3, 2),
        ("failed", 3, None, None, 0, 2),
    ]
    assert warehouse.table("orders_raw").count() == 3
