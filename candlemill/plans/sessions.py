"""Trading session queries on 15-minute bars."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import sessions
from candlemill.plans.defaults import AS_OF
from candlemill.session import materialize
from candlemill.sources.market_data import MarketData


def intraday_missing_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Check each session against the exchange schedule and report missing bars."""
    return sessions.find_missing_bars(MarketData(spark, folder).intraday_bars())


def intraday_session_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Add the session's running volume, VWAP, high and low to each bar."""
    return sessions.with_running_vwap(MarketData(spark, folder).intraday_bars())


def intraday_relative_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each morning's volume with that of the previous four sessions."""
    return sessions.relative_volume(MarketData(spark, folder).intraday_bars())


def intraday_daily_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each bar with the daily price levels known before its session."""
    data = MarketData(spark, folder)
    return sessions.with_daily_levels(data.intraday_bars(), data.daily_series())


def intraday_daily_reconcile(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Reconcile each session's aggregated intraday bars with its daily bar."""
    data = MarketData(spark, folder)
    session_bars_df = materialize(sessions.aggregate_session_bars(data.intraday_bars()))
    daily_bars_df = sessions.get_daily_bars_for_sessions(
        session_bars_df, data.daily_history(), data.daily_feed(), as_of
    )
    return sessions.reconcile_sessions(session_bars_df, daily_bars_df)
