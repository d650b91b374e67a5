"""Latest moving average, RSI and MACD of 15-minute bars, computed from per-session summaries.

Exponential smoothing is linear: its value on the last bar is a sum of all earlier price changes,
each decayed by its distance from the end. A session's partial sum is independent of the other
sessions. Sessions can therefore be summarized in parallel, a revised bar only requires recomputing
its own session, and a ticker's indicators are aggregated from one row per trading day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numeric import exact_mean, round_indicator, split_cents
from candlemill.operators.indicators import Macd, Rsi
from candlemill.operators.windows import DAILY, Axis

MA_WINDOW_BARS = 25
SESSION_SUMMARY_SCHEMA = (
    "ticker string, date date, datetime timestamp_ntz, bars bigint, first_close double, "
    "first_move double, last_closes array<double>, "
    "fast double, slow double, signal double, gain double, loss double"
)

_SESSION_AXIS = Axis(("ticker", "date"), "datetime")
# Per-bar decay factor applied to a price change in each sum.
_DECAY_FACTORS = {
    "fast": 1 - 2 / (Macd.fast + 1),
    "slow": 1 - 2 / (Macd.slow + 1),
    "signal": 1 - 2 / (Macd.signal + 1),
    "gain": 1 - 1 / Rsi.period,
    "loss": 1 - 1 / Rsi.period,
}


def summarize_sessions(bars: DataFrame) -> DataFrame:
    """Return each session's last timestamp, bar count, first and last closes, and decayed sums."""
    changes_df = bars.withColumns(
        {
            "move": F.col("close") - _SESSION_AXIS.lag("close"),
            "position": _SESSION_AXIS.position(),
            "age": _SESSION_AXIS.length() - _SESSION_AXIS.position(),
        }
    )
    recent_closes = F.collect_list(
        F.when(F.col("age") < MA_WINDOW_BARS, F.struct("age", "close"))
    )
    return changes_df.groupBy(*_SESSION_AXIS.keys).agg(
        F.max("datetime").alias("datetime"),
        F.count("*").alias("bars"),
        F.min_by("close", "position").alias("first_close"),
        F.max(F.when(F.col("position") == 2, F.col("move"))).alias("first_move"),
        F.sort_array(recent_closes)["close"].alias("last_closes"),
        *(
            F.sum(_decayed_change(name, F.col("move"), F.col("age"))).alias(name)
            for name in _DECAY_FACTORS
        ),
    )


def compute_latest_bar_indicators(session_summaries: DataFrame) -> DataFrame:
    """Return each ticker's indicators as of its latest bar, with periods in bars, not days."""
    later_bar_count = F.sum("bars").over(DAILY.whole) - F.sum("bars").over(DAILY.so_far)
    overnight_change = F.col("first_close") - DAILY.lag(F.col("last_closes")[0])
    sessions_df = session_summaries.withColumns(
        {"age": later_bar_count, "overnight": overnight_change}
    )
    age = F.col("age")
    first_change = F.coalesce("overnight", "first_move")

    def sum_decayed_changes(name: str) -> Column:
        overnight_term = _decayed_change(
            name, F.col("overnight"), age + F.col("bars") - 1
        )
        return F.sum(
            overnight_term + F.col(name) * F.pow(F.lit(_DECAY_FACTORS[name]), age)
        ).alias(name)

    recent_closes = F.collect_list(
        F.when(age < MA_WINDOW_BARS, F.struct("age", "last_closes"))
    )
    ticker_totals_df = sessions_df.groupBy("ticker").agg(
        F.max("datetime").alias("datetime"),
        F.sum("bars").alias("bars"),
        F.slice(
            F.flatten(F.sort_array(recent_closes)["last_closes"]), 1, MA_WINDOW_BARS
        ).alias("closes"),
        F.min_by(first_change, F.when(first_change.isNotNull(), F.col("date"))).alias(
            "first_move"
        ),
        *map(sum_decayed_changes, _DECAY_FACTORS),
    )
    macd = _ema_lag("slow") - _ema_lag("fast")
    signal = _signal_smoothed_lag("slow") - _signal_smoothed_lag("fast")
    return ticker_totals_df.select(
        "ticker",
        "datetime",
        "bars",
        F.col("closes")[0].alias("close"),
        _mean_price(F.col("closes")).alias(f"ma{MA_WINDOW_BARS}"),
        _rsi().alias(f"rsi{Rsi.period}"),
        round_indicator(macd).alias("macd"),
        round_indicator(signal).alias("macd_signal"),
        round_indicator(macd - signal).alias("macd_hist"),
    )


def _decayed_change(name: str, change: Column, age: Column) -> Column:
    """Return a price change's contribution to the named sum after ``age`` bars, or 0 if null."""
    zero = F.lit(0.0)
    rsi_components = {
        "gain": F.greatest(change, zero),
        "loss": F.greatest(-change, zero),
    }
    return rsi_components.get(name, F.coalesce(change, zero)) * F.pow(
        F.lit(_DECAY_FACTORS[name]), age
    )


def _ema_lag(ema_name: str) -> Column:
    """Return the close minus the named exponential moving average."""
    return _DECAY_FACTORS[ema_name] * F.col(ema_name)


def _signal_smoothed_lag(ema_name: str) -> Column:
    """Return the EMA lag smoothed with the signal line's weight, as a geometric sum per change."""
    ema_decay = _DECAY_FACTORS[ema_name]
    signal_decay = _DECAY_FACTORS["signal"]
    return (
        (1 - signal_decay)
        * ema_decay
        / (ema_decay - signal_decay)
        * (_ema_lag(ema_name) - _ema_lag("signal"))
    )


def _rsi() -> Column:
    """Compute the RSI. The first price change seeds the smoothing, so it has a period's weight."""
    gain, loss = (
        F.col(name)
        + (Rsi.period - 1)
        * _decayed_change(name, F.col("first_move"), F.col("bars") - 2)
        for name in ("gain", "loss")
    )
    rsi = round_indicator(100 - 100 / (1 + F.try_divide(gain, loss)))
    return F.coalesce(F.when(F.col("bars") > Rsi.period, rsi), F.lit(50.0))


def _mean_price(prices: Column) -> Column:
    cents = F.aggregate(
        prices, F.lit(0.0), lambda acc, price: acc + split_cents(price)[0]
    )
    zero = F.lit(0).cast("bigint")
    residuals = F.aggregate(
        prices, zero, lambda acc, price: acc + split_cents(price)[1]
    )
    return exact_mean(cents, residuals, F.size(prices))
