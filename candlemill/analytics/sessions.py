"""Trading session analytics built from 15-minute bars."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import (
    second_of_day,
    seconds_from_midnight,
    session_slots,
)
from candlemill.functions.readings import band_position, traded_volume
from candlemill.operators.daily import is_dated_between, merge_feed
from candlemill.operators.indicators import (
    Atr,
    BollingerBands,
    MovingAverages,
    YearHigh,
    with_indicators,
)
from candlemill.operators.intraday import BAR_KEY
from candlemill.operators.joins import KeyFilter, asof_join
from candlemill.operators.windows import DAILY, Axis
from candlemill.session import materialize

SESSION_KEY = ["ticker", "date"]
# Snapshot time of the late-morning run.
MORNING_RUN_TIME = dt.time(11, 20)

_SESSION_AXIS = Axis(("ticker", "date"), "datetime")
_DAILY_LEVEL_COLUMNS = ("ma25", "bb_upper", "bb_lower", "atr14", "week52_high")


def aggregate_session_bars(bars: DataFrame) -> DataFrame:
    """Aggregate intraday bars into one OHLCV bar per ticker and date."""
    bar_time = F.col("datetime")
    return bars.groupBy(*SESSION_KEY).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), bar_time)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", bar_time).alias("close"),
        F.try_sum("volume").alias("volume"),
        F.count("*").alias("bars"),
        F.max(bar_time).alias("last_datetime"),
    )


def with_running_vwap(bars: DataFrame) -> DataFrame:
    """Compute the running session volume, VWAP, high and low for each bar."""
    typical_price = F.coalesce(
        (F.col("high") + F.col("low") + F.col("close")) / 3, "close"
    )
    running_volume = F.try_sum(traded_volume()).over(_SESSION_AXIS.so_far)
    running_turnover = F.sum(typical_price * traded_volume()).over(_SESSION_AXIS.so_far)
    return bars.select(
        *BAR_KEY,
        "close",
        running_volume.alias("session_volume"),
        F.try_divide(running_turnover, running_volume).alias("vwap"),
        F.max("high").over(_SESSION_AXIS.so_far).alias("session_high"),
        F.min("low").over(_SESSION_AXIS.so_far).alias("session_low"),
    )


def relative_volume(
    bars: DataFrame, cutoff_time: dt.time = MORNING_RUN_TIME, lookback: int = 4
) -> DataFrame:
    """Compare volume before ``cutoff_time`` with the same hours' average over prior sessions."""
    is_before_cutoff = second_of_day(F.col("datetime")) < seconds_from_midnight(
        cutoff_time
    )
    morning_volumes = bars.groupBy(*SESSION_KEY).agg(
        F.try_sum(F.when(is_before_cutoff, traded_volume()).otherwise(0)).alias(
            "morning_volume"
        )
    )
    lookback_window = DAILY.preceding(lookback)
    with_baseline = morning_volumes.withColumns(
        {
            "usual_volume": F.avg("morning_volume").over(lookback_window),
            "sessions_compared": F.count("*").over(lookback_window),
        }
    )
    return with_baseline.withColumn(
        "relative_volume", F.try_divide("morning_volume", "usual_volume")
    )


def find_missing_bars(bars: DataFrame) -> DataFrame:
    """Find each session's missing scheduled bars, ignoring slots after the ticker's latest bar."""
    slots = session_slots()
    bar_second = second_of_day(F.col("datetime"))
    # A bitmask with one bit per slot lets map-side aggregation reduce a session to a few numbers.
    slot_bits = F.map_from_arrays(
        F.lit(list(slots)), F.lit([1 << i for i in range(len(slots))])
    )
    slot_bit = F.try_element_at(slot_bits, bar_second.cast("int"))
    sessions = bars.groupBy(*SESSION_KEY).agg(
        F.coalesce(F.bit_or(slot_bit), F.lit(0)).alias("filled"),
        F.count(slot_bit).alias("slots_filled"),
        F.count_if(slot_bit.isNull()).alias("off_grid_bars"),
        F.max(bar_second).alias("last_second"),
    )
    elapsed_count = F.size(
        F.filter(F.lit(list(slots)), lambda slot: slot <= F.col("last_second"))
    )
    expected_count = F.when(DAILY.lead("date").isNull(), elapsed_count).otherwise(
        len(slots)
    )
    missing = F.filter(
        F.lit(list(slots.values())),
        lambda _, i: (i < F.col("slots_due")) & (F.bit_get("filled", i) == 0),
    )
    return sessions.withColumn("slots_due", expected_count.cast("bigint")).select(
        *SESSION_KEY,
        "slots_due",
        "slots_filled",
        "off_grid_bars",
        missing.alias("missing_slots"),
    )


def get_daily_bars_for_sessions(
    sessions: DataFrame, history: DataFrame, feed: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return merged daily bars, scanning only the tickers and date range of ``sessions``.

    ``sessions`` should already be materialized.
    """
    date_range = sessions.agg(F.min("date"), F.max("date")).first()
    start_date, end_date = (F.lit(day).cast("date") for day in date_range)
    return merge_feed(
        history.filter(F.col("date").between(start_date, end_date)),
        feed.filter(is_dated_between(start_date, end_date)),
        as_of,
        KeyFilter(sessions.select("ticker").distinct()),
    )


def reconcile_sessions(sessions: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Reconcile the output of :func:`aggregate_session_bars` with the daily bars.

    Different closing prices do not count as a mismatch.
    """
    is_above = F.col("bars.high") > F.col("daily.high")
    is_below = F.col("bars.low") < F.col("daily.low")
    status = (
        F.when(F.col("daily.close").isNull(), "no_daily_bar")
        .when(is_above | is_below, "outside_range")
        .when(F.col("bars.volume") > F.col("daily.volume"), "excess_volume")
        .otherwise("consistent")
    )
    comparison_columns = (
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in ("bars", "daily")
        for name in ("high", "low", "close", "volume")
    )
    joined = sessions.alias("bars").join(daily_bars.alias("daily"), SESSION_KEY, "left")
    return joined.select(*SESSION_KEY, *comparison_columns, status.alias("verdict"))


def is_effective_from(session_date: dt.date | Column | None) -> Column:
    """Check whether a daily row is effective on or after ``session_date``, using ``next_date``.

    This prunes years of superseded rows before an as-of join with a few days of bars.
    """
    return F.col("next_date").isNull() | (F.col("next_date") >= F.lit(session_date))


def with_daily_levels(bars: DataFrame, series: DataFrame) -> DataFrame:
    """Join each bar to the latest daily levels available before its session opened."""
    bars = materialize(bars.select(*BAR_KEY, "date", "close"))
    first_session = bars.agg(F.min("date")).first()[0]
    indicators = (MovingAverages((25,)), BollingerBands(), Atr(), YearHigh())
    levels = (
        with_indicators(series.withColumn("next_date", DAILY.lead("date")), *indicators)
        .filter(is_effective_from(first_session))
        .select(
            *SESSION_KEY, F.col("close").alias("previous_close"), *_DAILY_LEVEL_COLUMNS
        )
    )
    move_in_atr = F.when(
        F.col("atr14") > 0, (F.col("close") - F.col("previous_close")) / F.col("atr14")
    )
    return bars.join(asof_join(bars, levels), SESSION_KEY).select(
        *BAR_KEY,
        "close",
        "level_date",
        "previous_close",
        *_DAILY_LEVEL_COLUMNS,
        move_in_atr.alias("move_in_atr"),
        band_position(F.col("close")).alias("band_side"),
    )
