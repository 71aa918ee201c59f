"""One CSV file read in many blocks equals the file read in one piece."""

import csv
import datetime as dt
import random
import uuid

import pytest

from basketry.functions.keys import EXTRACT_COLUMNS
from basketry.sources.csv_file import load_extract_file, read_csv_file
from basketry.sources.snapshot import RAW_TABLE
from basketry.sources.warehouse import Warehouse

AT = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def small_blocks(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "64b")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"], ids=["LF", "CR LF"])
def test_records_may_cross_blocks(spark, tmp_path, small_blocks, end):
    # Made-up values with quotes and line breaks, some longer than several blocks.
    pick = random.Random(3)
    parts = ["a", "N/A", " ", '"', "\n", "\r\n", ",", "007", "é", "x" * 30, '""', "\n\n"]
    rows = [[f"id{i}", *("".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(2))] for i in range(80)] + [["last", "\n" * 300, '"']]
    path = tmp_path / "extract.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as out:
        csv.writer(out, lineterminator=end).writerows([["id", "b", "a b"], *rows])
    df = read_csv_file(spark, str(path))
    assert df.columns == ["id", "b", "a b"]
    assert sorted(map(list, df.collect())) == sorted(rows)


def test_a_bad_file_leaves_the_raw_table(spark, tmp_path):
    warehouse = Warehouse(spark, database=f"file_{uuid.uuid4().hex[:8]}")
    good = ",".join(EXTRACT_COLUMNS) + ",channel\n" + "C1,Ann,,,O1,2024-01-02,1,[],web\n\nC1,Ann\n"
    (tmp_path / "good.csv").write_text(good)
    rows = load_extract_file(warehouse, str(tmp_path / "good.csv"), AT)
    assert sorted((r.order_id, r.order_items) for r in rows.collect()) == [("", ""), ("O1", "[]")]
    for text in (good + "C1,Ann,,,O2,2024-01-02,1,[],web,more\n", good.replace("order_id", "order"), ""):
        (tmp_path / "bad.csv").write_text(text)
        with pytest.raises(Exception, match="more fields|missing columns|is empty"):
            load_extract_file(warehouse, str(tmp_path / "bad.csv"), AT)
        assert warehouse.table(RAW_TABLE).count() == 2
