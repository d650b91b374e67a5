"""Tests that each query with a DuckDB SQL reference returns the same rows as that reference."""

import pytest

from candlemill.plans.catalog import duckdb_sql, has_sql, named_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, sample_root, awkward_folder) -> str:
    return str(sample_root / "sf0.01") if request.param == "sample" else awkward_folder


@pytest.fixture(scope="module")
def results(spark, folder, side_by_side):
    return side_by_side(lambda name: QUERIES[name](spark, folder).toArrow())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folder, name):
    expected = run_sql(folder, duckdb_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
