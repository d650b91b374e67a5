"""Plans that replay archived feeds through the streaming jobs in micro-batches."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans.defaults import AS_OF
from candlemill.sources.filesystem import scratch_folder
from candlemill.sources.market_data import MarketData
from candlemill.streaming import daily, health, intraday


def stream_daily_refresh(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Replay the daily feed and return the enriched history for watchlist tickers."""
    data = MarketData(spark, folder)
    output = scratch_folder(spark)
    return daily.HistoryStream(data, output, as_of, summary_table=True).replay()


def stream_late_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return late daily bars, meaning those that arrived after newer ones."""
    return daily.LateBarStream(
        MarketData(spark, folder), scratch_folder(spark)
    ).replay()


def stream_intraday_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the intraday feed and return the final 15-minute snapshot."""
    return intraday.SnapshotStream(
        MarketData(spark, folder), scratch_folder(spark)
    ).replay()


def stream_session_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate new and revised 15-minute bars into live daily bars."""
    return intraday.SessionBarStream(
        MarketData(spark, folder), scratch_folder(spark)
    ).replay()


def stream_intraday_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's latest 15-minute moving average, RSI and MACD."""
    return intraday.BarIndicatorStream(
        MarketData(spark, folder), scratch_folder(spark)
    ).replay()


def stream_breakout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first bar per ticker and day that closes above the stored 52-week high."""
    return intraday.BreakoutAlertStream(
        MarketData(spark, folder), scratch_folder(spark)
    ).replay()


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count downloads, bars and failures per feed and hour."""
    return health.FeedHealthStream(
        MarketData(spark, folder), scratch_folder(spark)
    ).replay()
