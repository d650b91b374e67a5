"""Stock screens that report the current technical state, with one row per ticker."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions import readings
from candlemill.functions.numeric import round_indicator
from candlemill.operators.indicators import (
    PRICE,
    Atr,
    BollingerBands,
    SeriesExtent,
    Macd,
    MovingAverages,
    Rsi,
    YearHigh,
    latest_indicators,
    with_indicators,
)
from candlemill.operators.ranking import with_global_row_number
from candlemill.operators.summary import with_trend
from candlemill.session import materialize

# Minimum absolute net score for a buy or sell recommendation.
MIN_NET_SCORE = 2
RECOMMENDATION_INDICATORS = (
    MovingAverages((25, 75, 200)),
    Rsi(),
    Macd(),
    Atr(),
    YearHigh(),
)
# A series is stale if its latest bar is more than this many days before the as-of date.
STALE_DAYS = 10


def screen_overbought_oversold(series: DataFrame) -> DataFrame:
    """Return tickers whose latest RSI or moving average deviation is overbought or oversold."""
    latest = latest_indicators(series, Rsi(), MovingAverages((25,)))
    deviation = readings.percent_above(F.col("close"), F.col("ma25"))
    state_columns = {
        "rsi_state": readings.classify_oscillator(
            F.col("rsi14"), readings.RSI_THRESHOLDS
        ),
        "deviation_state": readings.classify_oscillator(
            F.col("ma25_div_pct"), readings.DEVIATION_THRESHOLDS
        ),
    }
    return (
        latest.select(
            "ticker", "date", "close", "rsi14", deviation.alias("ma25_div_pct")
        )
        .withColumns(state_columns)
        .filter(
            (F.col("rsi_state") != "neutral") | (F.col("deviation_state") != "neutral")
        )
    )


def compute_trade_levels(series: DataFrame) -> DataFrame:
    """Compute stop loss, profit target, support and resistance for each ticker's next session."""
    latest = latest_indicators(series, Atr(), BollingerBands()).filter(
        F.col("atr14") > 0
    )
    return latest.select(
        "ticker",
        "date",
        "close",
        "atr14",
        readings.atr_level(-readings.STOP_ATR_MULTIPLE).alias("stop_price"),
        readings.atr_level(readings.TARGET_ATR_MULTIPLE).alias("target_price"),
        (100 * readings.STOP_ATR_MULTIPLE * F.col("atr14") / F.col("close")).alias(
            "risk_pct"
        ),
        F.col("bb_lower").alias("support"),
        F.col("bb_upper").alias("resistance"),
    )


def compute_band_containment(series: DataFrame) -> DataFrame:
    """Compute each ticker's share of rows inside its Bollinger bands and latest band position."""
    bands = with_indicators(series, BollingerBands())
    side = F.col("side")
    return (
        bands.withColumn("side", readings.band_position(F.col(PRICE)))
        .groupBy("ticker")
        .agg(
            F.count(side).alias("rows_judged"),
            F.count_if(side == "above").alias("rows_above"),
            F.count_if(side == "below").alias("rows_below"),
            F.try_divide(F.count_if(side == "inside"), F.count(side)).alias(
                "inside_share"
            ),
            F.max_by(side, "date").alias("last_side"),
        )
    )


def rank_breakout_candidates(series: DataFrame) -> DataFrame:
    """Rank bullish tickers on the latest market date by distance from their 52-week high."""
    prices = series.select("ticker", "date", "high", "close", "adj_close")
    latest = materialize(
        latest_indicators(prices, MovingAverages((25, 75)), YearHigh())
    )
    week52_high = F.col("week52_high")
    candidates = latest.filter(
        (F.col("date") == _latest_date(latest))
        & readings.is_bullish()
        & (week52_high > 0)
    ).select(
        "ticker",
        "date",
        "close",
        week52_high,
        "week52_high_confidence",
        ((week52_high - F.col("close")) / week52_high * 100).alias("gap_pct"),
    )
    return with_global_row_number(candidates, "place", "gap_pct", "ticker")


def summarize_technicals(series: DataFrame, lookback: int = 30) -> DataFrame:
    """Summarize each ticker's recent trend, RSI, momentum and distance from its 52-week high."""
    indicators = (
        MovingAverages((25, 75, 200)),
        Rsi(),
        Macd(),
        YearHigh(),
        SeriesExtent(),
    )
    recent = with_indicators(series, *indicators).filter(
        F.col("sessions_back") < lookback
    )
    gap_to_high = round_indicator(F.col("week52_high") - F.col("close"))
    return recent.groupBy("ticker").agg(
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("close"),
        F.count("*").alias("sessions"),
        F.count_if(readings.is_perfect_order()).alias("perfect_order_sessions"),
        F.count_if(F.col("macd_hist") > 0).alias("positive_hist_sessions"),
        F.min("rsi14").alias("rsi_min"),
        F.max("rsi14").alias("rsi_max"),
        F.max_by("rsi14", "date").alias("rsi_last"),
        F.min_by("macd_hist", "date").alias("hist_first"),
        F.max_by("macd_hist", "date").alias("hist_last"),
        F.max_by(gap_to_high, "date").alias("gap_to_high"),
    )


def recommend_trades(
    series: DataFrame, watchlist: DataFrame, as_of: dt.date
) -> DataFrame:
    """Recommend ``buy``, ``wait`` or ``sell`` for each watchlist ticker, with reasons.

    Each buy condition met by the latest row scores +1 and each sell condition -1. A net score of
    at least two in either direction triggers a trade, with the target three ATRs and the stop two
    ATRs from the close. For ``wait``, the target is the 25-session moving average, the price at
    which to re-evaluate. A ticker with no history, no positive ATR or stale bars on ``as_of``
    always gets ``wait`` and a null target, with the cause in ``reasons``.
    """
    tickers = watchlist.select("ticker").distinct()
    history = series.filter(F.col("date") <= F.lit(as_of))
    latest = latest_indicators(
        history.join(tickers, "ticker"), *RECOMMENDATION_INDICATORS
    )
    skip_reason = (
        F.when(F.col("date").isNull(), "no_history")
        .when(F.datediff(F.lit(as_of), "date") > STALE_DAYS, "stale_history")
        .when(F.col("atr14").isNull(), "short_history")
        .when(F.col("atr14") <= 0, "no_movement")
    )
    buy_reasons, sell_reasons = (
        _matched_condition_names(conditions) for conditions in _buy_sell_conditions()
    )
    validated = with_trend(tickers.join(latest, "ticker", "left")).withColumn(
        "obstacle", skip_reason
    )
    is_eligible = F.col("obstacle").isNull()
    scored = validated.withColumns(
        {
            "score": F.when(is_eligible, _net_score()),
            "advice": F.when(is_eligible, session_recommendation()).otherwise("wait"),
            "reasons": F.when(
                is_eligible, F.concat(buy_reasons, sell_reasons)
            ).otherwise(F.array("obstacle")),
        }
    )
    is_buy = F.col("advice") == "buy"
    is_sell = F.col("advice") == "sell"

    def price_level(atr_multiple: int) -> Column:
        return F.greatest(readings.atr_level(atr_multiple), F.lit(0.01))

    target = F.when(is_buy, price_level(readings.TARGET_ATR_MULTIPLE)).when(
        is_sell, price_level(-readings.TARGET_ATR_MULTIPLE)
    )
    stop = F.when(is_buy, price_level(-readings.STOP_ATR_MULTIPLE)).when(
        is_sell, price_level(readings.STOP_ATR_MULTIPLE)
    )
    return scored.select(
        "ticker",
        "date",
        "close",
        "advice",
        target.when(is_eligible, F.coalesce("ma25", "close")).alias("target_price"),
        stop.alias("stop_price"),
        "score",
        F.array_join("reasons", ",").alias("reasons"),
    )


def session_recommendation() -> Column:
    """Return the recommendation for a row, or ``wait`` if it has no positive ATR.

    Requires the ``RECOMMENDATION_INDICATORS`` and trend columns.
    """
    score = F.when(F.col("atr14") > 0, _net_score())
    is_buy = score >= MIN_NET_SCORE
    is_sell = score <= -MIN_NET_SCORE
    return F.when(is_buy, "buy").when(is_sell, "sell").otherwise("wait")


def _net_score() -> Column:
    buy_score, sell_score = (
        sum(F.when(condition, 1).otherwise(0) for condition in conditions.values())
        for conditions in _buy_sell_conditions()
    )
    return buy_score - sell_score


def _buy_sell_conditions() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the buy conditions and the sell conditions, each keyed by name."""
    rsi_state = readings.classify_oscillator(F.col("rsi14"), readings.RSI_THRESHOLDS)
    deviation_state = readings.classify_oscillator(
        F.col("ma25_div_pct"), readings.DEVIATION_THRESHOLDS
    )
    is_near_high = F.col("week52_high") - F.col("close") <= F.col("atr14")
    buy_conditions = {
        "uptrend": readings.is_bullish(),
        "perfect_order": readings.is_perfect_order(),
        "near_52_week_high": readings.is_bullish() & is_near_high,
        "momentum_up": F.col("macd_hist") > 0,
        "rsi_oversold": rsi_state == "oversold",
        "far_below_average": deviation_state == "oversold",
    }
    sell_conditions = {
        "downtrend": readings.is_bearish(),
        "long_downtrend": readings.is_bearish() & (F.col("ma75") < F.col("ma200")),
        "momentum_down": F.col("macd_hist") < 0,
        "rsi_overheated": rsi_state == "overheated",
        "far_above_average": deviation_state == "overheated",
    }
    return buy_conditions, sell_conditions


def _matched_condition_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _latest_date(materialized_df: DataFrame) -> Column:
    return F.lit(materialized_df.agg(F.max("date")).first()[0]).cast("date")
