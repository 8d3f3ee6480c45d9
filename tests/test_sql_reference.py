"""Every query that has reference SQL matches it on DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from depotline import jobs
from depotline.sql import reference_sql
from tests.helpers import assert_same_rows, duckdb_rows, rows_of, spark_rows

SQL = reference_sql()
ORDERED = {"top_businesses_by_spend"}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, data)
    expected = duckdb_rows(data, SQL[name])
    assert list(result.columns) == list(expected.columns)
    assert_same_rows(spark_rows(result), rows_of(expected), ordered=name in ORDERED)
