"""Forecasting, clustering and anomaly detection queries on the stored daily history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import forecasts
from candlemill.models import bad_ticks, styles
from candlemill.plans.defaults import TRAINING_CUTOFF
from candlemill.sources.filesystem import scratch_folder
from candlemill.sources.market_data import MarketData


def next_day_direction_model(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict, for each row, the probability of a price increase in the next session."""
    return forecasts.forecast_direction(
        MarketData(spark, folder), scratch_folder(spark), cutoff
    )


def range_forecast_model(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast the next daily range for each row, with the trailing average as a baseline."""
    return forecasts.forecast_range(
        MarketData(spark, folder), scratch_folder(spark), cutoff
    )


def ticker_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tickers into five styles by volatility, trend and trading activity."""
    return styles.cluster_styles(
        styles.ticker_traits(MarketData(spark, folder).daily_series())
    )


def bad_tick_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return an anomaly score and reason for each valid stored bar, to detect data errors."""
    return bad_ticks.score_bars(MarketData(spark, folder).daily_series())
