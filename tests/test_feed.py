"""Delta feed loading, history, upserts and the stream, against brute-force statements."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry import jobs
from basketry.functions.keys import EXTRACT_COLUMNS, extract_row_hash
from basketry.plans import history as h
from basketry.sources import feed
from basketry.sources.snapshot import with_audit_columns
from tests.helpers import EXTRACT_SCHEMA, item, items

HEADER = "customer_id,customer_name,customer_phone,customer_email,order_id,order_date,order_total,order_items"
T0 = dt.datetime(2024, 12, 2, 8, 0)


def csv_line(*fields):
    return ",".join('"' + f.replace('"', '""') + '"' for f in fields)


def order_line(order_id, total, qty=1):
    return csv_line("C1", "Ann", "+44-123456", "a@x.org", order_id, "2024-12-01", total, items(item("PR0001", qty, 10)))


def deliveries(spark):
    # Made-up landing-folder deliveries covering each verdict.
    good = HEADER + "\n" + order_line("O1", "10") + "\r\n" + order_line("O2", "20") + "\n"
    multiline = HEADER + "\r\n" + csv_line("C2", "Bo\nBo", "", "", "O3", "2024-12-01", "5", "[]") + "\r\n"
    partial = HEADER + "\n" + order_line("O4", "10") + "\n" + "C9,x,y\n" + csv_line(
        "C1", "Ann", "", "", "O5", "2024-12-01", "1", '[{"cut'
    ) + "\n"
    failed = HEADER + "\n" + "a,b\n"
    changed = HEADER + "\n" + order_line("O1", "11", qty=2) + "\n"
    rows = [
        ("orders_1.csv", T0, good),
        ("orders_2.csv", T0 + dt.timedelta(hours=1), multiline),
        ("orders_3.csv", T0 + dt.timedelta(hours=2), partial),
        ("orders_4.csv", T0 + dt.timedelta(hours=3), failed),
        ("orders_1.csv", T0 + dt.timedelta(hours=4), good),
        ("orders_1.csv", T0 + dt.timedelta(hours=5), changed),
        ("orders_5.csv", T0 + dt.timedelta(hours=6), HEADER + "\n"),
        ("orders_5.csv", T0 + dt.timedelta(hours=6), HEADER + "\n"),
        ("orders_6.CSV", T0 + dt.timedelta(hours=7), good),
        ("returns_1.csv", T0 + dt.timedelta(hours=7), good),
        ("manifest.json", T0 + dt.timedelta(hours=8), '{"files": 3}'),
    ]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp, content string")


def test_csv_records_keep_quoted_line_breaks():
    text = HEADER + "\r\n" + csv_line("a", "b\r\nc", "", "", "", "", "", "") + "\r\n" + "x,y\n"
    got = feed.split_csv_records(text)
    assert [r["record_number"] for r in got] == [1, 2]
    assert got[0]["fields"][1] == "b\r\nc" and len(got[0]["fields"]) == 8 and got[1]["fields"] == ["x", "y"]


def test_load_results_give_each_delivery_its_verdict(spark):
    dels = feed.with_content_key(deliveries(spark))
    records = feed.delivery_records(feed.taken_deliveries(dels))
    got = sorted(
        (r.file_name, r.received_at.hour, r.status, r.records, r.rows_loaded, r.rows_rejected)
        for r in feed.load_results(dels, records).collect()
    )
    assert got == sorted([
        ("orders_1.csv", 8, "loaded", 2, 2, 0),
        ("orders_2.csv", 9, "loaded", 1, 1, 0),
        ("orders_3.csv", 10, "partially_loaded", 3, 1, 2),
        ("orders_4.csv", 11, "load_failed", 1, 0, 1),
        ("orders_1.csv", 12, "already_loaded", 0, 0, 0),
        ("orders_1.csv", 13, "loaded", 1, 1, 0),
        ("orders_5.csv", 14, "loaded", 0, 0, 0),
        ("orders_5.csv", 14, "already_loaded", 0, 0, 0),
        ("orders_6.CSV", 15, "not_matched", 0, 0, 0),
        ("returns_1.csv", 15, "not_matched", 0, 0, 0),
        ("manifest.json", 16, "not_matched", 0, 0, 0),
    ])
    rejected = sorted((r.file_name, r.record_number, r.reason, r.fields) for r in feed.rejected_records(records).collect())
    assert rejected == [("orders_3.csv", 2, "field_count", 3), ("orders_3.csv", 3, "invalid_json", 8),
                        ("orders_4.csv", 1, "field_count", 2)]


def brute_force_history(snapshot_rows, batches):
    """History by the rule, one batch at a time."""
    history = list(snapshot_rows)
    for batch in batches:
        seen = {(r["order_id"], r["_source_row_hash"]) for r in history}
        history += [r for r in batch if (r["order_id"], r["_source_row_hash"]) not in seen]
    return history


def feed_records(spark, batches):
    """Loaded-record rows for made-up batches of extract tuples, one delivery per batch."""
    recs = []
    for n, rows in enumerate(batches):
        for i, r in enumerate(rows, start=1):
            recs.append((f"orders_{n}.csv", T0 + dt.timedelta(hours=n), f"k{n}", i, *r))
    df = spark.createDataFrame(
        recs, "file_name string, received_at timestamp, content_sha256 string, record_number int, " + EXTRACT_SCHEMA
    )
    return df.select(
        "file_name", "received_at", "record_number", *EXTRACT_COLUMNS,
        extract_row_hash().alias("_source_row_hash"), F.col("received_at").alias("_loaded_at"), "content_sha256",
    )


# Made-up versions: O1 changes A -> B -> A, O2 is resent unchanged, B arrives twice in one file.
A = ("C1", "Ann", "", "", "O1", "2024-12-01", "10", "[]")
B = ("C1", "Ann", "", "", "O1", "2024-12-01", "11", "[]")
O2 = ("C1", "Ann", "", "", "O2", "2024-12-01", "20", "[]")
BATCHES = [[B, O2], [A], [B, B], [("C3", "Cy", "", "", "O3", "2024-12-02", "5", "[]")] * 2]


def test_history_appends_only_unseen_versions(spark):
    snap = with_audit_columns(spark.createDataFrame([A, O2], EXTRACT_SCHEMA), dt.datetime(2024, 12, 1))
    loaded = feed_records(spark, BATCHES)
    got = h.append_changed_rows(snap, loaded)
    key = lambda r: (r["order_id"], r["_source_row_hash"], str(r["_loaded_at"]))
    expected = brute_force_history(
        [r.asDict() for r in snap.collect()],
        [[r.asDict() for r in loaded.where(F.col("file_name") == f"orders_{n}.csv").collect()] for n in range(4)],
    )
    assert sorted(map(key, (r.asDict() for r in got.collect()))) == sorted(map(key, expected))
    assert got.count() == 5
    current = {r.order_id: r.order_total for r in h.current_orders(got).collect()}
    assert current == {"O1": "11", "O2": "20", "O3": "5"}
    versions = {r.order_id: (r.versions, r.history_rows) for r in h.order_version_counts(got).collect()}
    assert versions == {"O1": (2, 2)}


def test_upsert_replaces_all_rows_of_an_order_and_is_idempotent(spark):
    target = with_audit_columns(spark.createDataFrame([A, A, O2], EXTRACT_SCHEMA), dt.datetime(2024, 12, 1))
    loaded = feed_records(spark, BATCHES)
    once = h.upsert_orders(target, loaded)
    twice = h.upsert_orders(once, loaded)
    got = sorted((r.order_id, r.order_total) for r in once.collect())
    assert got == [("O1", "11"), ("O2", "20"), ("O3", "5")]
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_load_drift_compares_hash_sets(spark):
    prev = with_audit_columns(spark.createDataFrame([A, O2, O2], EXTRACT_SCHEMA), dt.datetime(2024, 12, 1))
    cur = with_audit_columns(spark.createDataFrame([B, O2, BATCHES[3][0]], EXTRACT_SCHEMA), dt.datetime(2024, 12, 1))
    got = h.load_drift(prev, cur).first().asDict()
    assert got == {"rows_previous": 3, "rows_current": 3, "ids_added": 1, "ids_removed": 0,
                   "ids_changed": 1, "ids_unchanged": 1}


def test_a_large_file_is_split_in_chunks(spark):
    # Made-up records that together are some times as long as a chunk.
    text = "a,b\n" + "".join(f"{n},{'x' * 1000}\n" for n in range(3000))
    batch = pa.RecordBatch.from_pydict({"file_name": ["f", "g"], "content": [text, "a,b\n1,2\n"]})
    rows = [row for found in feed._split_files(iter([batch])) for row in found.to_pylist()]
    assert [r["file_name"] for r in rows] == ["f", "f", "f", "g"] and all(r["header"] == ["a", "b"] for r in rows)
    assert all(len(r["records"]) <= 1100 for r in rows)
    assert [r["record_number"] for row in rows[:3] for r in row["records"]] == list(range(3001))


@pytest.mark.parametrize("files", [1, 3])
@pytest.mark.parametrize("job", [jobs.ingest_feed_files, jobs.stream_current_orders, jobs.stream_weekly_product_sales])
def test_streams_read_a_table_stored_as_a_folder(spark, scratch, job, files):
    # Made-up orders beside the made-up deliveries.
    orders = [("C1", "Ann", "", "", "O1", "2024-11-30", "10", items(item("PR0001", 1, 10)))]
    spark.createDataFrame(orders, EXTRACT_SCHEMA).write.parquet(f"{scratch}/order_extract.parquet")
    deliveries(spark).repartition(files).write.parquet(f"{scratch}/feed_files.parquet")
    expected = {jobs.ingest_feed_files: 5, jobs.stream_current_orders: 4, jobs.stream_weekly_product_sales: 1}
    assert job(spark, scratch).count() == expected[job]
