"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.analytics.sketches import RETURN_QUANTILES, find_heavy_hitters
from candlemill.plans import audits, market
from candlemill.plans.catalog import duckdb_sql
from tests.comparison import run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_root, awkward_folder) -> str:
    return str(sample_root / "sf0.1") if request.param == "sample" else awkward_folder


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    returns = run_sql(folder, duckdb_sql("priced")).to_pandas().dropna(subset="r")
    returns_by_month = dict(
        list(returns.groupby([date.replace(day=1) for date in returns["date"]])["r"])
    )
    estimates = market.approx_return_quantiles(spark, folder).collect()
    assert {row.month_start: row.return_count for row in estimates} == {
        month: len(values) for month, values in returns_by_month.items()
    }
    for row in estimates:
        sorted_returns = np.sort(returns_by_month[row.month_start])
        for name, quantile in RETURN_QUANTILES.items():
            ranks = np.flatnonzero(sorted_returns == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_returns)).min()
                <= 0.001 * len(sorted_returns) + 1
            )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = f"""
        SELECT coalesce(run_date::VARCHAR, 'all') AS fetch_day, count(*) AS row_count,
               count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, date)) AS bars
        FROM ({duckdb_sql("judged_feed")}) GROUP BY ROLLUP (run_date) ORDER BY fetch_day
    """
    expected = [
        (
            day,
            num_rows,
            pytest.approx(num_tickers, rel=0.05, abs=2),
            pytest.approx(num_bars, rel=0.05, abs=2),
        )
        for day, num_rows, num_tickers, num_bars in (
            row.values() for row in run_sql(folder, exact_sql).to_pylist()
        )
    ]
    assert sorted(audits.approx_feed_distincts(spark, folder).collect()) == expected


def assert_heavy_hitters(estimates: dict[str, int], exact_counts: dict[str, int]):
    total = sum(exact_counts.values())
    assert {
        ticker for ticker, count in exact_counts.items() if count >= 0.01 * total
    } <= set(estimates)
    assert all(exact_counts[ticker] >= 0.005 * total for ticker in estimates)
    assert estimates == pytest.approx(
        {t: exact_counts[t] for t in estimates}, abs=0.005 * total
    )


def test_heavy_hitters_are_reported_per_feed(spark, folder):
    rows = audits.approx_heavy_tickers(spark, folder).collect()
    for feed in ("daily", "intraday"):
        exact_counts = Counter(
            run_sql(folder, f"SELECT ticker FROM {feed}_feed")["ticker"].to_pylist()
        )
        assert_heavy_hitters(
            {r.ticker: r.estimated_rows for r in rows if r.feed == feed}, exact_counts
        )
        assert {row.feed_rows for row in rows if row.feed == feed} == {
            exact_counts.total()
        }


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    ticker = (
        F.when(bucket < 333, "hot")
        .when(bucket < 343, "limit")
        .when(bucket < 347, "light")
    )
    feed = spark.range(0, 300_000, 1, 16).select(
        ticker.otherwise(F.hex("id")).alias("ticker")
    )
    estimates = {
        row.ticker: row.estimated_rows for row in find_heavy_hitters(feed).collect()
    }
    assert estimates == pytest.approx({"hot": 99_900, "limit": 3000}, abs=1500)
