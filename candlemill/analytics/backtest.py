"""Backtesting of the buy and sell recommendations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.analytics.screens import (
    RECOMMENDATION_INDICATORS,
    session_recommendation,
)
from candlemill.operators.indicators import with_indicators, with_returns
from candlemill.operators.summary import with_trend


def compute_daily_recommendations(series: DataFrame) -> DataFrame:
    """Return each row's ``daily_return`` and the ``advice`` from its end-of-day indicators."""
    enriched_df = with_trend(
        with_indicators(with_returns(series), *RECOMMENDATION_INDICATORS)
    )
    return enriched_df.select(
        "ticker", "date", "daily_return", session_recommendation().alias("advice")
    )


def backtest_recommendations(recommendations: DataFrame) -> DataFrame:
    """Compare an equal-weight portfolio that follows ``advice`` with holding all tickers, per date.

    A ticker is held from the session after a ``buy`` through the session of the next ``sell``,
    which avoids look-ahead bias. Transaction costs, stops and short sales are not modeled. Both
    portfolio values start from 1. ``share_of_peak`` is the strategy value divided by its running
    maximum.
    """
    advice, is_held = F.col("advice"), F.col("held")
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    preceding_rows = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    last_signal = F.last(F.nullif(advice, F.lit("wait")), ignorenulls=True).over(
        preceding_rows
    )
    daily_df = (
        recommendations.withColumn("held", last_signal.eqNullSafe("buy"))
        .groupBy("date")
        .agg(
            F.count_if(is_held).alias("positions"),
            F.count_if(~is_held & (advice == "buy")).alias("entries"),
            F.count_if(is_held & (advice == "sell")).alias("exits"),
            _mean_or_zero(F.when(is_held, F.col("daily_return"))).alias(
                "strategy_return"
            ),
            _mean_or_zero(F.col("daily_return")).alias("benchmark_return"),
        )
    )
    # An unpartitioned window is safe here because the aggregation leaves one row per date.
    cumulative_window = Window.orderBy("date")
    portfolio_values = {
        f"{portfolio}_value": F.product(1 + F.col(f"{portfolio}_return")).over(
            cumulative_window
        )
        for portfolio in ("strategy", "benchmark")
    }
    share_of_peak = F.try_divide(
        "strategy_value", F.max("strategy_value").over(cumulative_window)
    )
    return daily_df.withColumns(portfolio_values).withColumn(
        "share_of_peak", share_of_peak
    )


def _mean_or_zero(value: Column) -> Column:
    return F.coalesce(F.avg(value), F.lit(0.0))
