"""Indicators and other views derived from the stored daily history, for all tickers and dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import bars
from candlemill.operators import summary
from candlemill.operators.daily import BAR_COLUMNS
from candlemill.operators.indicators import (
    PRICE,
    Atr,
    BollingerBands,
    ExponentialAverages,
    Indicator,
    Macd,
    MovingAverages,
    Rsi,
    TrueRange,
    YearHigh,
    enrich,
    with_indicators,
)
from candlemill.sources.market_data import MarketData


def indicator_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored bars with all 14 indicator columns."""
    return enrich(MarketData(spark, folder).daily_series()).drop("sessions_back")


def latest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the last three stored sessions for all tickers, without merging the feed."""
    return summary.summarize(enrich(MarketData(spark, folder).daily_series()))


def history_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's history length and latest close, high, RSI and long-term average."""
    return summary.series_status(MarketData(spark, folder).daily_series())


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return simple moving averages over 5, 25, 75 and 200 sessions, with the input price."""
    return _select_daily_indicators(spark, folder, MovingAverages(), beside=[PRICE])


def exponential_averages(
    spark: SparkSession, folder: str, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute unrounded exponential moving averages over each ticker's full history."""
    return _select_daily_indicators(spark, folder, ExponentialAverages(tuple(spans)))


def wilder_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-session relative strength index with its smoothed gains and losses."""
    return _select_daily_indicators(spark, folder, Rsi())


def macd_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram (12, 26, 9)."""
    return _select_daily_indicators(spark, folder, Macd())


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 20-session mean, standard deviation and bands at two standard deviations."""
    return _select_daily_indicators(spark, folder, BollingerBands())


def average_true_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the true range and its 14-session smoothed average."""
    return _select_daily_indicators(spark, folder, TrueRange(), Atr())


def week52_highs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 52-week high and flag whether its window covers a full year of sessions."""
    return _select_daily_indicators(spark, folder, YearHigh())


def daily_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the absolute and percent change in the close from the previous session."""
    series_df = MarketData(spark, folder).daily_series()
    return summary.with_daily_change(series_df.select("ticker", "date", "close"))


def trend_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the deviation from the 25-session average and a bullish, bearish or range label."""
    return summary.with_trend(
        _select_daily_indicators(
            spark, folder, MovingAverages((25, 75)), beside=["close"]
        )
    )


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return bars.resample_bars(MarketData(spark, folder).daily_series())


def split_adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Rescale OHLC prices to the adjusted close basis."""
    return bars.adjust_prices(MarketData(spark, folder).daily_series())


def _select_daily_indicators(
    spark: SparkSession, folder: str, *indicators: Indicator, beside: Sequence[str] = ()
) -> DataFrame:
    df = with_indicators(MarketData(spark, folder).daily_series(), *indicators)
    indicator_cols = [name for name in df.columns if name not in (*BAR_COLUMNS, PRICE)]
    return df.select("ticker", "date", *beside, *indicator_cols)
