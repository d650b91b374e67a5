"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F
from candlemill.operators import daily
from candlemill.operators.indicators import enrich, enrich_for_store
from candlemill.operators.joins import KeyFilter
from candlemill.plans import audits, indicators, sessions, signals
from candlemill.session import materialize, get_checkpoint_dir, tune_shuffle_partitions
from candlemill.sources.csv_import import parse_lines, find_unreadable_files
from candlemill.sources.filesystem import scratch_folder
from candlemill.sources.market_data import MarketData
from tests.comparison import get_physical_plan, settings
from tests.tables import AS_OF

# Matches a shuffle whose direct child is the map-side WindowGroupLimit of a deduplication.
GROUP_LIMIT_SHUFFLE_PATTERN = (
    r"hashpartitioning\(ticker#\d+, date#\d+.*\n.*WindowGroupLimit .* Partial"
)


@pytest.fixture(scope="module")
def folder(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        indicators.indicator_table,
        signals.stop_target_outcomes,
        indicators.history_status,
    ],
)
def test_indicators_share_one_shuffle_one_sort_and_one_python_pass(
    spark, folder, query
):
    plan = get_physical_plan(query(spark, folder))
    assert [
        plan.count(operator) for operator in ("Exchange", "Sort [", "ArrowEvalPython")
    ] == [1, 1, 1]
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("compute", [enrich, enrich_for_store])
def test_codegen_methods_stay_below_jit_size_limit(spark, folder, compute):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_physical_plan(
            compute(MarketData(spark, folder).merged_bars(AS_OF)), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_unused_indicators_are_pruned(spark, folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            indicators.indicator_table(spark, folder).select("ticker", "ma5")
        )
    assert "Python" not in plan and "stddev" not in plan
    assert (
        "struct<row_id:bigint,ticker:string,date:date,close:double,adj_close:double>"
        in plan
    )


def test_date_and_validation_filters_are_pushed_down_to_feed_scan(spark, folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_physical_plan(
            audits.daily_feed_clean(spark, folder)
        ).split("PushedFilters")[1]
    for predicate in (
        "GreaterThanOrEqual(ts,",
        "LessThan(ts,",
        "GreaterThan(close,0.0)",
    ):
        assert predicate in pushed_filters


def test_reconciliation_pushes_down_session_date_and_ticker_filters(spark, folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        _, history_scan, feed_scan = get_physical_plan(
            sessions.intraday_daily_reconcile(spark, folder)
        ).split("Pushed")
    assert (
        "GreaterThanOrEqual(date,2025-06" in history_scan
        and "In(ticker" in history_scan
    )
    assert "GreaterThanOrEqual(ts,2025-06" in feed_scan and "In(ticker" in feed_scan


def test_csv_import_shuffles_once_without_revalidating_files(spark, folder):
    files = MarketData(spark, folder).history_files()
    plan = get_physical_plan(
        parse_lines(files, materialize(find_unreadable_files(files)))
    )
    assert plan.count("Exchange") == 1 and "too_many_fields" not in plan


def test_skewed_ticker_is_deduplicated_before_shuffle(spark, folder):
    history = MarketData(spark, folder).daily_history()
    skewed = history.withColumns(
        {"ticker": F.lit("hot"), "n": F.explode(F.lit(list(range(5))))}
    )
    assert re.search(
        GROUP_LIMIT_SHUFFLE_PATTERN,
        get_physical_plan(daily.stored_series(history.union(skewed.drop("n")))),
    )


def test_watchlist_too_large_to_broadcast_is_joined_after_deduplication(spark, folder):
    data = MarketData(spark, folder)
    ticker_filter = KeyFilter(data.ticker_sectors().select("ticker"), limit=0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(enrich(data.merged_bars(AS_OF, ticker_filter)))
    assert "Broadcast" not in plan
    assert plan.rindex("Join") < re.search(GROUP_LIMIT_SHUFFLE_PATTERN, plan).start()


def test_small_watchlist_is_broadcast_joined_before_shuffle(spark, folder):
    data = MarketData(spark, folder)
    ticker_filter = KeyFilter(data.ticker_sectors().select("ticker"), short_list=0)
    plan = get_physical_plan(data.merged_bars(AS_OF, ticker_filter))
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_short_watchlist_is_pushed_down_to_both_scans(spark, folder):
    data = MarketData(spark, folder)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(data.merged_bars(AS_OF, data.listed_tickers()))
    assert "Join" not in plan and plan.count("In(ticker, [") == 2


def test_momentum_top3_uses_map_side_group_limit(spark, folder):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_physical_plan(signals.momentum_top3(spark, folder)),
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) == checkpoint_dir
    assert scratch_folder(spark).startswith(checkpoint_dir)
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    def tune_and_get_partitions(session, input_bytes):
        tune_shuffle_partitions(session, input_bytes)
        return int(session.conf.get("spark.sql.shuffle.partitions"))

    def make_unconfigured_session():
        session = spark.newSession()
        session.conf.unset("spark.sql.shuffle.partitions")
        return session

    assert tune_and_get_partitions(spark, 2**40) == 8
    assert (
        tune_and_get_partitions(make_unconfigured_session(), 0)
        == spark.sparkContext.defaultParallelism
    )
    assert tune_and_get_partitions(make_unconfigured_session(), 2**40) == 16384
