"""The guarded snapshot load: checks, all-or-nothing publication, staging kept on failure."""

import datetime as dt
import uuid

import pytest

from basketry.sources.extract import ExtractError, read_extract_csv
from basketry.sources.snapshot import STAGING_TABLE, SnapshotRejected, load_snapshot, rejected_rows
from basketry.sources.warehouse import Warehouse
from tests.helpers import EXTRACT_SCHEMA, item, items

AT = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def good_rows():
    # Made-up orders.
    return [
        ("C1", "Ann", '"+44-123456"', "A@X.ORG", "O1", "2024-01-02", "10", items(item("PR0001", 1, 10))),
        ("C2", "Ben", "N/A", "", "O2", "2024-01-03", "0", "[]"),
    ]


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, database=f"test_{uuid.uuid4().hex[:8]}")


def test_load_publishes_rows_with_hash_and_stamp(spark, warehouse):
    published = load_snapshot(warehouse, spark.createDataFrame(good_rows(), EXTRACT_SCHEMA), AT)
    rows = {r.order_id: r for r in published.collect()}
    assert set(rows) == {"O1", "O2"}
    assert rows["O2"].customer_email == "" and rows["O2"].customer_phone == "N/A"
    assert len(rows["O1"]._source_row_hash) == 64
    assert {r._loaded_at for r in rows.values()} == {dt.datetime(2024, 12, 1)}
    assert not warehouse.exists(STAGING_TABLE)
    again = load_snapshot(warehouse, spark.createDataFrame(good_rows(), EXTRACT_SCHEMA), AT)
    assert sorted(r._source_row_hash for r in again.collect()) == sorted(r._source_row_hash for r in rows.values())


def test_invalid_json_keeps_old_table_and_staging(spark, warehouse):
    load_snapshot(warehouse, spark.createDataFrame(good_rows(), EXTRACT_SCHEMA), AT)
    # A made-up extract whose items text was cut off mid-export.
    bad = good_rows() + [("C3", "Cy", "", "", "O3", "2024-01-04", "5", '[{"product_id": "PR0001", "quan')]
    with pytest.raises(SnapshotRejected):
        load_snapshot(warehouse, spark.createDataFrame(bad, EXTRACT_SCHEMA), AT)
    assert sorted(r.order_id for r in warehouse.table("orders_raw").collect()) == ["O1", "O2"]
    assert warehouse.exists(STAGING_TABLE)
    listed = rejected_rows(warehouse.table(STAGING_TABLE)).collect()
    assert [r.order_id for r in listed] == ["O3"]


def test_missing_columns_are_named(spark, warehouse):
    df = spark.createDataFrame(good_rows(), EXTRACT_SCHEMA).drop("customer_email", "order_total")
    with pytest.raises(ExtractError, match="customer_email, order_total"):
        load_snapshot(warehouse, df, AT)


def test_empty_extract_is_refused(spark, warehouse):
    with pytest.raises(ExtractError, match="no rows"):
        load_snapshot(warehouse, spark.createDataFrame([], EXTRACT_SCHEMA), AT)


def test_csv_extract_keeps_text_as_received(spark, scratch):
    path = f"{scratch}/extract.csv"
    # Made-up CSV with reordered columns, an extra column, doubled quotes and an embedded line break.
    with open(path, "w", encoding="utf-8") as f:
        f.write("order_id,customer_id,customer_name,customer_phone,customer_email,order_date,order_total,order_items,extra\n")
        f.write('O1,007,"Ann\nSmith","""+44-123456""",,2024-01-02,N/A,"[{""product_id"": ""PR0001""}]",x\n')
    df = read_extract_csv(spark, path)
    row = df.first()
    assert df.columns[0] == "customer_id" and "extra" not in df.columns
    assert row.customer_id == "007" and row.customer_name == "Ann\nSmith"
    assert row.customer_phone == '"+44-123456"' and row.customer_email == "" and row.order_total == "N/A"
    assert row.order_items == '[{"product_id": "PR0001"}]'
