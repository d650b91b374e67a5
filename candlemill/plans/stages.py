"""Intermediate pipeline tables, for tracing why a bar was kept, changed or dropped."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import daily, intraday
from candlemill.operators.windows import DAILY
from candlemill.plans.defaults import AS_OF
from candlemill.sources.market_data import MarketData


def history_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid stored bars used to compute indicators, numbered within each ticker."""
    return (
        MarketData(spark, folder)
        .daily_series()
        .withColumn("session_no", DAILY.position())
    )


def watchlist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid stored bars for watchlist tickers, the subset that a run rewrites."""
    data = MarketData(spark, folder)
    return data.listed_tickers().keep(data.daily_history(), daily.stored_bars)


def daily_normalize(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Normalize valid daily feed rows to dated, rounded bars without deduplicating."""
    return daily.normalize_daily_feed(
        MarketData(spark, folder).daily_feed(), as_of, ["delivery_id"]
    )


def history_union(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Union stored and fetched bars into the merge candidates for each ticker and date."""
    data = MarketData(spark, folder)
    return daily.union_merge_candidates(data.daily_history(), data.daily_feed(), as_of)


def intraday_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid 15-minute feed rows, rounded and in Tokyo time, without deduplicating."""
    return intraday.get_valid_revisions(MarketData(spark, folder).intraday_feed()).drop(
        "date"
    )
