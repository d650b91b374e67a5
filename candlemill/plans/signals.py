"""Plans for latest-session screens and full-history trading signals."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import backtest, screens, signals
from candlemill.operators.daily import stored_series
from candlemill.operators.watchlist import extract_watchlist_entries
from candlemill.plans.defaults import AS_OF
from candlemill.sources.market_data import MarketData


def overheated_oversold_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return tickers currently overbought or oversold by RSI or moving average deviation."""
    return screens.screen_overbought_oversold(MarketData(spark, folder).daily_series())


def atr_stop_target(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's stop, target, support and resistance for the next session."""
    return screens.compute_trade_levels(MarketData(spark, folder).daily_series())


def bollinger_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's Bollinger band containment rate and current band position."""
    return screens.compute_band_containment(MarketData(spark, folder).daily_series())


def breakout_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank bullish tickers by proximity to their 52-week high."""
    return screens.rank_breakout_candidates(MarketData(spark, folder).daily_series())


def ticker_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the last 30 sessions in one row per ticker."""
    return screens.summarize_technicals(MarketData(spark, folder).daily_series())


def position_advice(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Recommend buy, wait or sell for each watchlist ticker, with target, stop and reasons."""
    data = MarketData(spark, folder)
    series = data.listed_tickers().keep(data.daily_history(), stored_series)
    return screens.recommend_trades(
        series, extract_watchlist_entries(data.watchlist_lines()), as_of
    )


def advice_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the recommendations against a buy-and-hold portfolio of all watchlist tickers."""
    data = MarketData(spark, folder)
    series = data.listed_tickers().keep(data.daily_history(), stored_series)
    return backtest.backtest_recommendations(
        backtest.compute_daily_recommendations(series)
    )


def perfect_order_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods when the close and the three longer moving averages were in bullish alignment."""
    return signals.find_perfect_order_runs(MarketData(spark, folder).daily_series())


def macd_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Find MACD golden crosses and sessions with increasing upward momentum."""
    return signals.find_momentum_signals(MarketData(spark, folder).daily_series())


def momentum_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top three tickers by momentum gain on rising volume."""
    return signals.rank_momentum_leaders(MarketData(spark, folder).daily_series())


def week52_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions that closed above the previous 52-week high."""
    return signals.find_breakouts(MarketData(spark, folder).daily_series())


def volume_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Find price gains on at least twice the usual volume."""
    return signals.find_buying_surges(MarketData(spark, folder).daily_series())


def atr_trailing_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a trailing stop two ATR below the close that only moves up until triggered."""
    return signals.compute_trailing_stops(MarketData(spark, folder).daily_series())


def stop_target_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether each golden cross hit its stop or its target first."""
    return signals.evaluate_golden_crosses(MarketData(spark, folder).daily_series())


def signal_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare 1-, 5- and 25-session forward returns per signal type with an all-session baseline."""
    return signals.compute_forward_returns(MarketData(spark, folder).daily_series())


def max_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return signals.compute_max_drawdowns(MarketData(spark, folder).daily_series())
