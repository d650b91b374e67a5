"""Tests that every query returns an empty result for empty input tables instead of failing."""

import pytest

from candlemill.plans.catalog import named_queries
from tests.tables import make_market_data

QUERIES = named_queries()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    folder = make_market_data(spark, tmp_path_factory.mktemp("empty")).folder
    return side_by_side(lambda name: QUERIES[name](spark, folder).collect())


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(results, name):
    assert results[name].result() == []
