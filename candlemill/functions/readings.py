"""Row-level technical analysis expressions over indicator columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.numeric import round_indicator, round_price

# Trend labels published in the summary.
BULLISH = "Bullish (上昇基調)"
BEARISH = "Bearish (下降基調)"
RANGE = "Range (保ち合い)"

# Oversold and overbought thresholds.
RSI_THRESHOLDS = (30, 70)
DEVIATION_THRESHOLDS = (-5, 5)

# Stop loss and profit target distances from the close, in multiples of average true range (ATR).
STOP_ATR_MULTIPLE = 2
TARGET_ATR_MULTIPLE = 3


def is_bullish() -> Column:
    """Check for an uptrend: close > ma25 > ma75."""
    return (F.col("close") > F.col("ma25")) & (F.col("ma25") > F.col("ma75"))


def is_bearish() -> Column:
    """Check for a downtrend: close < ma25 < ma75."""
    return (F.col("close") < F.col("ma25")) & (F.col("ma25") < F.col("ma75"))


def is_perfect_order() -> Column:
    """Check for full bullish moving average alignment: close > ma25 > ma75 > ma200."""
    return is_bullish() & (F.col("ma75") > F.col("ma200"))


def trend_status() -> Column:
    """Return the row's trend label; ties and null moving averages give ``RANGE``."""
    return F.when(is_bullish(), BULLISH).when(is_bearish(), BEARISH).otherwise(RANGE)


def percent_above(value: Column, base: Column) -> Column:
    """Return the rounded percent deviation from ``base``, or 0 unless ``base`` is positive."""
    return F.when(base > 0, round_price((value - base) / base * 100)).otherwise(0.0)


def classify_oscillator(value: Column, thresholds: tuple[float, float]) -> Column:
    """Classify a value as ``oversold``, ``overheated`` or ``neutral`` using inclusive thresholds."""
    lower, upper = thresholds
    return (
        F.when(value >= upper, "overheated")
        .when(value <= lower, "oversold")
        .otherwise("neutral")
    )


def band_position(price: Column) -> Column:
    """Classify a price as ``above``, ``below`` or ``inside`` the Bollinger bands.

    Returns null if the price or the bands are null.
    """
    return (
        F.when(price > F.col("bb_upper"), "above")
        .when(price < F.col("bb_lower"), "below")
        .when(price <= F.col("bb_upper"), "inside")
    )


def atr_level(multiple: float) -> Column:
    """Return the close plus ``multiple`` times the ATR, rounded to cents."""
    return round_indicator(F.col("close") + multiple * F.col("atr14"))


def traded_volume() -> Column:
    """Return the row's volume, treating null or negative values as 0."""
    return F.greatest(F.col("volume"), F.lit(0))
