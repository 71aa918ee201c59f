"""Runnable jobs: each takes a session and the folder holding the source tables.

The folder holds `order_extract.parquet` (the current full snapshot, decoded
from CSV), `prior_extract.parquet` (the previous snapshot) and
`feed_files.parquet` (delta file deliveries). Every job returns a DataFrame;
jobs that publish tables return the published rows read back. Written tables
go to a warehouse database of their own per source folder, under the
session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.keys import EXTRACT_COLUMNS
from basketry.operators import nested
from basketry.plans import build, buying, customers, forecast, history, metrics, quarantine, raw_history, releases, reports, restatements, rollup
from basketry.plans import models as m
from basketry.plans import quality as q
from basketry.plans.pipeline import DEFAULT_LOAD_INSTANT, STORED_MODELS, OrderModels
from basketry.sources import feed, load_log, snapshot
from basketry.sources.extract import read_table
from basketry.sources.load_store import LoadStore
from basketry.sources.snapshot import raw_rows
from basketry.sources.warehouse import Warehouse
from basketry.session import shared_dir
from basketry.streaming import feed_stream


def source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table of the folder. Jobs define dates and load stamps in UTC,
    so the session's time zone is pinned to UTC first."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, data_dir, name)


def warehouse_for(spark: SparkSession, data_dir: str, purpose: str = "") -> Warehouse:
    """The warehouse database that holds the tables built from one source folder.

    A `purpose` gives a stream its own database, so streams with different
    checkpoints never share progress tables.
    """
    digest = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:10]
    return Warehouse(spark, database=f"basketry_{digest}{'_' + purpose if purpose else ''}")


def store_for(spark: SparkSession, data_dir: str, purpose: str) -> LoadStore:
    """The append-only tables that this application keeps for one source folder and purpose."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:10]
    return LoadStore(spark, f"{shared_dir(spark)}/loads/{spark.sparkContext.applicationId}/{digest}_{purpose}")


def snapshot_rows(spark: SparkSession, data_dir: str, table: str = "order_extract") -> DataFrame:
    """The raw rows a load of the snapshot publishes, without the load's guards."""
    return raw_rows(source_table(spark, data_dir, table), DEFAULT_LOAD_INSTANT)


def snapshot_models(spark: SparkSession, data_dir: str, store: tuple[str, ...] = ()) -> OrderModels:
    keep = warehouse_for(spark, data_dir).keep if store else None
    return OrderModels(snapshot_rows(spark, data_dir), keep, store=store)


# --- models -----------------------------------------------------------------


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_models(spark, data_dir).stg_orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_models(spark, data_dir).stg_order_items


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_models(spark, data_dir).stg_customers


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_models(spark, data_dir, store=("dim_customer",)).dim_customer


def fct_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_models(spark, data_dir, store=("fct_order_item",)).fct_order_item


def fct_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_models(spark, data_dir, store=("fct_order_item", "fct_order")).fct_order


def agg_weekly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_models(spark, data_dir).agg_weekly_product_sales


def weekly_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product earned most in each week, every tied leader included."""
    return m.weekly_top_sellers(snapshot_models(spark, data_dir).agg_weekly_product_sales)


def top_n_per_week(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return m.top_n_per_week(snapshot_models(spark, data_dir).agg_weekly_product_sales, n)


# --- load -------------------------------------------------------------------


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded all-or-nothing load of the current extract into the raw table."""
    extract = source_table(spark, data_dir, "order_extract")
    return snapshot.load_snapshot(warehouse_for(spark, data_dir), extract, DEFAULT_LOAD_INSTANT)


# Nightly loads by source table and load time: the previous extract, the current one, and a late rerun of the first.
NIGHTLY_RUNS = (
    ("prior_extract", dt.datetime(2024, 11, 24, tzinfo=dt.timezone.utc)),
    ("order_extract", dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)),
    ("prior_extract", dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc)),
)


def load_history(spark: SparkSession, data_dir: str, runs: tuple[tuple[str, dt.datetime], ...] = NIGHTLY_RUNS) -> DataFrame:
    """Load extracts one after the other into a raw table of their own; one stored row per run, failed runs included."""
    warehouse = warehouse_for(spark, data_dir, f"loads_{uuid.uuid4().hex[:8]}")
    for source, loaded_at in runs:
        load_log.logged_load(warehouse, source, source_table(spark, data_dir, source), loaded_at)
    return warehouse.table(load_log.LOG_TABLE)


def rejected_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the previous extract whose items JSON makes a load fail.

    The extract is staged and checked as a load would, but never published.
    """
    extract = source_table(spark, data_dir, "prior_extract")
    staged = snapshot.with_audit_columns(extract, DEFAULT_LOAD_INSTANT).withColumnRenamed("order_items", "order_items_raw")
    warehouse = warehouse_for(spark, data_dir)
    return snapshot.rejected_rows(warehouse.table(warehouse.store(staged, "checked_extract")))


def uncastable_item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item quantities or prices that would stop the line model, found before running it."""
    orders = m.stg_orders(snapshot_rows(spark, data_dir))
    return nested.uncastable_values(nested.flatten_items(orders))


# --- quality ------------------------------------------------------------------


def stored_models(spark: SparkSession, data_dir: str) -> OrderModels:
    """Models with the dimension and facts stored, for jobs that read them repeatedly."""
    return snapshot_models(spark, data_dir, store=STORED_MODELS)


def check_not_null_stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_not_null_stg_orders(snapshot_models(spark, data_dir).stg_orders)


def check_not_null_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_not_null_item_facts(snapshot_models(spark, data_dir).fct_order_item)


def check_unique_raw_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_unique_raw_order_id(snapshot_rows(spark, data_dir))


def check_unique_item_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_unique_item_key(snapshot_models(spark, data_dir).fct_order_item)


def check_order_customer_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    mm = snapshot_models(spark, data_dir)
    return q.check_order_customer_exists(mm.fct_order, mm.dim_customer)


def check_accepted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_accepted_products(snapshot_models(spark, data_dir).fct_order_item, q.DEFAULT_ACCEPTED_PRODUCTS)


def check_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_total_mismatch(snapshot_models(spark, data_dir).fct_order)


def check_nonnegative_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    mm = snapshot_models(spark, data_dir)
    return q.check_nonnegative_measures(mm.fct_order_item, mm.stg_orders)


def check_weekly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_weekly_measures(snapshot_models(spark, data_dir).agg_weekly_product_sales)


def check_week_has_top_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_week_has_top_seller(snapshot_models(spark, data_dir).agg_weekly_product_sales)


def check_order_has_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_order_has_lines(snapshot_models(spark, data_dir).fct_order)


def check_facts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    mm = stored_models(spark, data_dir)
    return q.check_facts_reconcile(mm.fct_order, mm.fct_order_item)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check over the raw table and the seven models, one verdict each.

    The models are published only if no error check fails.
    """
    return releases.gated_release(store_for(spark, data_dir, "releases"), snapshot_rows(spark, data_dir))


def quarantine_failing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that would fail an error check, with the reasons; their rows go to a quarantine table as received."""
    warehouse, extract = warehouse_for(spark, data_dir), source_table(spark, data_dir, "order_extract")
    failing = warehouse.publish(quarantine.failing_orders(extract), "failing_orders")
    warehouse.publish(quarantine.rows_of_orders(extract, failing, keep=True), "orders_quarantine")
    return failing


RELEASE_SCHEMA = "release string, failed_checks long, warned_checks long, published boolean, live_orders long, live_lines long"


def gated_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish the extract as received, then without the orders that fail checks; one row per release."""
    run = f"releases_{uuid.uuid4().hex[:8]}"
    warehouse, store, extract = warehouse_for(spark, data_dir, run), store_for(spark, data_dir, run), source_table(spark, data_dir, "order_extract")
    failing = warehouse.keep(quarantine.failing_orders(extract), "failing_orders")
    tries = {"as_received": extract, "held_back": quarantine.rows_of_orders(extract, failing, keep=False)}
    outcomes = [(name, *releases.try_release(warehouse, store, rows, DEFAULT_LOAD_INSTANT)) for name, rows in tries.items()]
    return spark.createDataFrame(outcomes, RELEASE_SCHEMA)


def published_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readers of the weekly report see after a good release, one that may fail, and other jobs.

    The first release is the previous extract without its failing orders, the second the
    whole current extract. Jobs that build the same models for themselves run after both.
    """
    run = f"releases_{uuid.uuid4().hex[:8]}"
    warehouse, store = warehouse_for(spark, data_dir, run), store_for(spark, data_dir, run)
    (first, first_at), (second, second_at) = NIGHTLY_RUNS[:2]
    before = source_table(spark, data_dir, first)
    failing = warehouse.keep(quarantine.failing_orders(before), "failing_orders")
    releases.try_release(warehouse, store, quarantine.rows_of_orders(before, failing, keep=False), first_at)
    releases.try_release(warehouse, store, source_table(spark, data_dir, second), second_at)
    for job in (fct_order, sales_star, metric_totals):
        job(spark, data_dir).write.format("noop").mode("overwrite").save()
    report = releases.published_weekly_report(store)
    if report is None:
        unseen = OrderModels(raw_rows(before, first_at)).agg_weekly_product_sales.where(F.lit(False))
        return unseen.withColumn("release_loaded_at", F.lit(first_at).cast("timestamp"))
    return report


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot, then build the models behind the error checks."""
    warehouse = warehouse_for(spark, data_dir)
    raw = snapshot.load_snapshot(warehouse, source_table(spark, data_dir, "order_extract"), DEFAULT_LOAD_INSTANT)
    return build.build_marts(spark, warehouse, raw, q.DEFAULT_ACCEPTED_PRODUCTS)


# --- metrics ------------------------------------------------------------------


def star(spark: SparkSession, data_dir: str) -> metrics.Star:
    mm = stored_models(spark, data_dir)
    return metrics.Star(mm.fct_order_item, mm.fct_order, mm.dim_customer)


def sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sales_star(star(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_by_product(snapshot_models(spark, data_dir).fct_order_item)


def revenue_by_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_by_product_name(snapshot_models(spark, data_dir).fct_order_item)


def metrics_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_by_week(snapshot_models(spark, data_dir).fct_order_item)


def orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.orders_by_date(snapshot_models(spark, data_dir).fct_order_item)


def revenue_by_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    mm = snapshot_models(spark, data_dir)
    return metrics.revenue_by_customer_name(mm.fct_order_item, mm.dim_customer)


def metrics_by_contact_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_by_contact_status(star(spark, data_dir))


def metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metric_totals(star(spark, data_dir))


def ask_metric_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover and number of orders by week commencing, for reachable customers."""
    mm = snapshot_models(spark, data_dir)
    model = metrics.Star(mm.fct_order_item, mm.fct_order, mm.dim_customer)
    return metrics.metric_query(model, ["turnover", "number of orders"], ["week commencing"], {"reachable": True})


def ask_question_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, orders and buyers per product, asked for by table and name."""
    mm = snapshot_models(spark, data_dir)
    model = metrics.Star(mm.fct_order_item, mm.fct_order, mm.dim_customer)
    return metrics.metric_query(model, ["line items.units", "purchases.number of orders", "Buyers.customers"], ["order lines.SKU"])


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    by_product = metrics.revenue_by_product(snapshot_models(spark, data_dir).fct_order_item)
    return metrics.top_products(by_product, "total_revenue", k)


def top_products_by_units(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    by_product = metrics.revenue_by_product(snapshot_models(spark, data_dir).fct_order_item)
    return metrics.top_products(by_product, "total_quantity", k)


# --- reports --------------------------------------------------------------------


def contact_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = snapshot_rows(spark, data_dir)
    return reports.contact_quality_profile(raw, OrderModels(raw).dim_customer)


def unreachable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unreachable_customers(snapshot_models(spark, data_dir).dim_customer)


def revenue_vs_quantity_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_vs_quantity_leaders(snapshot_models(spark, data_dir).agg_weekly_product_sales)


def cross_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = snapshot_rows(spark, data_dir)
    mm = OrderModels(raw, warehouse_for(spark, data_dir).keep, store=("fct_order_item",))
    return reports.cross_layer_audit(raw, mm.fct_order, mm.fct_order_item, mm.agg_weekly_product_sales)


def fill_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fill_missing_weeks(snapshot_models(spark, data_dir, store=("agg_weekly_product_sales",)).agg_weekly_product_sales)


def approx_weekly_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_weekly_order_count(snapshot_models(spark, data_dir).fct_order_item)


def approx_customers_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_customers_per_week(snapshot_models(spark, data_dir).fct_order_item)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = warehouse_for(spark, data_dir)
    sets = warehouse.store(buying.baskets(snapshot_models(spark, data_dir).fct_order_item), "baskets")
    return buying.products_bought_together(warehouse.table(sets))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    mm = snapshot_models(spark, data_dir)
    return buying.customer_retention(mm.stg_orders, mm.fct_order_item)


def customer_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_contact_history(snapshot_rows(spark, data_dir))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.link_customer_accounts(snapshot_rows(spark, data_dir))


def forecast_weekly_units(spark: SparkSession, data_dir: str, first_week: dt.date = dt.date(2024, 9, 30), weeks: int = 8) -> DataFrame:
    """Units per product and week from `first_week` on, forecast from the weeks before it, beside what was sold."""
    return forecast.forecast_weekly_units(snapshot_models(spark, data_dir).fct_order_item, first_week, weeks)


# --- delta feed, batch form ---------------------------------------------------------


@dataclass
class FeedLoad:
    deliveries: DataFrame
    records: DataFrame


def feed_load(spark: SparkSession, data_dir: str) -> FeedLoad:
    """All deliveries with their content key, and the stored records of the taken ones."""
    deliveries = feed.with_content_key(source_table(spark, data_dir, "feed_files"))
    records = feed.delivery_records(feed.taken_deliveries(deliveries))
    stored = warehouse_for(spark, data_dir).publish(records, "feed_records_batch")
    return FeedLoad(deliveries, stored)


def snapshot_text_rows(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = DEFAULT_LOAD_INSTANT) -> DataFrame:
    """Snapshot rows as loaded, items kept as text: the start of the raw history."""
    return snapshot.with_audit_columns(source_table(spark, data_dir, "order_extract"), loaded_at)


def feed_load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    fl = feed_load(spark, data_dir)
    return feed.load_results(fl.deliveries, fl.records)


def feed_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.rejected_records(feed_load(spark, data_dir).records)


def append_changed_rows(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = DEFAULT_LOAD_INSTANT) -> DataFrame:
    """The stored raw history after the present snapshot and the feed added what it lacked.

    Running it again adds nothing, unless the extract or the feed changed. Give a changed
    extract its own `loaded_at`, so that its versions count as newer.
    """
    store = store_for(spark, data_dir, "history")
    raw_history.add_snapshot(store, snapshot_text_rows(spark, data_dir, loaded_at))
    raw_history.add_deliveries(store, feed.loaded_records(feed_load(spark, data_dir).records))
    return store.table(raw_history.HISTORY).select(*history.HISTORY_COLUMNS)


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields of each order changed from load to load: both snapshots, then the feed."""
    store = store_for(spark, data_dir, "changes")
    for name, loaded_at in NIGHTLY_RUNS[:2]:
        raw_history.add_snapshot(store, snapshot.with_audit_columns(source_table(spark, data_dir, name), loaded_at))
    raw_history.add_deliveries(store, feed.loaded_records(feed_load(spark, data_dir).records))
    return history.change_log(store.table(raw_history.HISTORY))


def compact_loads(spark: SparkSession, data_dir: str, merge_at: dt.datetime = dt.datetime(2024, 12, 16, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The raw history with the loads that hold it: deliveries before `merge_at` merged into one, later ones apart."""
    store = store_for(spark, data_dir, f"compact_{uuid.uuid4().hex[:8]}")
    records = feed.loaded_records(feed_load(spark, data_dir).records)
    raw_history.add_snapshot(store, snapshot_text_rows(spark, data_dir))
    raw_history.add_each_delivery(store, records.where(F.col("received_at") < F.lit(merge_at)))
    raw_history.merge_small_loads(store, after=DEFAULT_LOAD_INSTANT)
    raw_history.add_each_delivery(store, records.where(F.col("received_at") >= F.lit(merge_at)))
    return raw_history.with_load_bounds(store)


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.current_orders(append_changed_rows(spark, data_dir))


def order_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.order_version_counts(append_changed_rows(spark, data_dir))


# Seven Monday mornings over the weeks in which the feed arrives.
RESTATED_AT = tuple(dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=n) for n in range(7))


def weekly_restatements(spark: SparkSession, data_dir: str, instants: tuple[dt.datetime, ...] = RESTATED_AT) -> DataFrame:
    """Revenue and orders of each week as the raw history knew them at each instant."""
    versions = restatements.versions_known(append_changed_rows(spark, data_dir), instants)
    return restatements.weekly_restatements(warehouse_for(spark, data_dir).keep(versions, "versions_known"))


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest delta version of each order into the snapshot and replace the raw table with it."""
    loaded = feed.loaded_records(feed_load(spark, data_dir).records)
    merged = history.upsert_orders(snapshot_text_rows(spark, data_dir), loaded)
    warehouse = warehouse_for(spark, data_dir)
    stored = warehouse.publish(merged, "orders_merged")
    warehouse.publish(history.with_parsed_items(stored), snapshot.RAW_TABLE)
    return stored


def weekly_sales_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly product report recomputed over the snapshot with the feed merged in."""
    upsert_orders(spark, data_dir)
    return OrderModels(warehouse_for(spark, data_dir).table(snapshot.RAW_TABLE)).agg_weekly_product_sales


def incremental_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report after the feed, with only the weeks it touches computed again."""
    store = store_for(spark, data_dir, f"rollup_{uuid.uuid4().hex[:8]}")
    load = store.begin()
    rollup.start_rollup(load, snapshot_text_rows(spark, data_dir))
    load.commit()
    merge = store.begin()
    rollup.merge_into_rollup(store, merge, feed.loaded_records(feed_load(spark, data_dir).records))
    merge.commit()
    report = rollup.weekly_report(store)
    return report.withColumn("recomputed", F.col("load_number") == merge.number).drop("load_number")


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    previous = snapshot.with_audit_columns(source_table(spark, data_dir, "prior_extract"), DEFAULT_LOAD_INSTANT)
    return history.load_drift(previous, snapshot_text_rows(spark, data_dir))


# The instant freshness is measured at when none is given: noon UTC on 2025-01-01.
DEFAULT_FRESHNESS_AS_OF = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)


def source_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    return history.source_freshness(source_table(spark, data_dir, "feed_files"), as_of)


# --- delta feed, streaming form -----------------------------------------------------


def _run_feed_stream(
    spark: SparkSession, data_dir: str, settings: feed_stream.FeedStreamSettings, purpose: str, location: str | None
) -> LoadStore:
    """Run the feed stream over the folder's deliveries until all are processed.

    Given the same `location`, a new application continues where the last one stopped.
    """
    store = LoadStore(spark, location) if location else store_for(spark, data_dir, purpose)
    # A stream takes a path that may be one file or a folder of files only as a pattern.
    deliveries = feed_stream.read_deliveries_stream(spark, f"{data_dir.rstrip('/')}/feed_files.parque[t]")
    feed_stream.start_feed_stream(deliveries, store, settings).awaitTermination()
    return store


def ingest_feed_files(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stream the deliveries into the loaded-records table; returns it after all deliveries."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    store = _run_feed_stream(spark, data_dir, feed_stream.FeedStreamSettings(), "ingest", location)
    return feed_stream.loaded_rows(store).select(
        "file_name", "received_at", "record_number", *EXTRACT_COLUMNS, "_source_row_hash", "_loaded_at"
    )


def stream_current_orders(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    settings = feed_stream.FeedStreamSettings(keep_history=True, snapshot=source_table(spark, data_dir, "order_extract"))
    return feed_stream.current_orders(_run_feed_stream(spark, data_dir, settings, "current", location))


def stream_weekly_product_sales(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    settings = feed_stream.FeedStreamSettings(keep_weekly=True, snapshot=source_table(spark, data_dir, "order_extract"))
    return rollup.weekly_report(_run_feed_stream(spark, data_dir, settings, "weekly", location)).drop("load_number")
