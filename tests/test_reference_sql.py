"""Each query with DuckDB reference SQL returns exactly the rows that SQL returns."""

import os

import pytest

from basketry import jobs
from basketry.oracle import reference_sql
from tests.helpers import duckdb_rows, rows_of

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert rows_of(getattr(jobs, name)(spark, data_dir)) == duckdb_rows(data_dir, sql)
