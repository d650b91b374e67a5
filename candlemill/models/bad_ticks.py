"""Anomaly scoring for stored bars that pass validation but look like data errors.

Baselines are estimated per ticker using medians, which are robust to the errors themselves. A real
jump or a split persists, while a bad tick reverts within two days or is inconsistent with the rest
of its bar. Jumps too recent to classify are reported with a separate reason.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numeric import positive
from candlemill.models.folds import WEIGHT_DECIMALS
from candlemill.operators.windows import DAILY
from candlemill.schemas import OHLC
from candlemill.session import materialize

# Minimum score for flagging a bar, in multiples of the typical daily swing.
ANOMALY_THRESHOLD = 8.0

# Each ticker's swing is shrunk toward the market swing, a prior weighted as this many bars.
_PRIOR_BARS = 20
# Floor on the typical swing, as a fraction of price. Very cheap shares are floored at one yen.
_MIN_TYPICAL_MOVE = 1e-3
# Floating-point tolerance, as a log distance, for a price outside its bar's range.
_TOLERANCE = 1e-9


def score_bars(series: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each bar's anomaly ``score``, ``is_suspect`` flag and, if flagged, ``reason``.

    The score is the bar's largest anomaly as a multiple of ``typical_swing``, the ticker's median
    daily swing in log space. Structurally impossible bars score at least ``threshold``.
    """
    bars = materialize(_compute_anomaly_features(series))
    market_swing = bars.agg(F.exp(F.avg(F.log("own_swing")))).first()[0] or 0.0
    ticker_swing = F.coalesce("own_swing", F.lit(0.0))
    weight = F.col("swings")
    smoothed_swing = (
        ticker_swing * weight + round(market_swing, WEIGHT_DECIMALS) * _PRIOR_BARS
    ) / (weight + _PRIOR_BARS)
    swing = F.col("typical_swing")

    def score_violation(name: str) -> Column:
        return F.when(F.col(name) > _TOLERANCE, threshold + F.col(name) / swing)

    anomaly_scores = {
        "close_spike": F.col("close_spike") / swing,
        "adjustment_spike": F.col("adjustment_spike") / swing,
        "unconfirmed_jump": F.col("unconfirmed_jump") / swing,
        "stray_extreme": F.col("stray_extreme") / swing,
        "outside_range": score_violation("outside_range"),
        "inverted_range": score_violation("inverted_range"),
        "impossible_value": F.when(F.col("impossible_value"), threshold),
    }
    top_anomaly = F.greatest(
        *(
            F.struct(
                F.coalesce(score, F.lit(0.0)).alias("score"),
                F.lit(name).alias("reason"),
            )
            for name, score in anomaly_scores.items()
        )
    )
    one_yen_move = F.log1p(1 / F.greatest("close", F.lit(1.0)))
    scored = bars.withColumn(
        "typical_swing",
        F.greatest(smoothed_swing, one_yen_move, F.lit(_MIN_TYPICAL_MOVE)),
    )
    is_suspect = F.col("worst.score") >= threshold
    return scored.withColumn("worst", top_anomaly).select(
        "ticker",
        "date",
        "close",
        swing,
        "worst.score",
        F.when(is_suspect, F.col("worst.reason")).alias("reason"),
        is_suspect.alias("is_suspect"),
    )


def _compute_anomaly_features(series: DataFrame) -> DataFrame:
    """Compute each bar's anomaly features as log distances, along with its ticker's median swing."""
    log_prices = series.withColumns(
        {f"log_{name}": F.log(positive(F.col(name))) for name in OHLC}
    )
    open_, high, low, close = (F.col(f"log_{name}") for name in OHLC)
    log_prices = log_prices.withColumn(
        "log_factor", F.log(positive(F.col("adj_close"))) - close
    )
    bar_range = F.abs(high - low)
    midpoint = (high + low) / 2
    prev_close = DAILY.lag(close)
    # A split moves the close but not the adjusted close.
    jumps = (
        F.abs(price - _neighbor_median(price, -1))
        for price in (close, close + F.col("log_factor"))
    )
    features = {
        "swing": positive(F.greatest(bar_range, F.abs(close - prev_close))),
        "close_spike": _spike_magnitude(close),
        "adjustment_spike": _spike_magnitude(F.col("log_factor")),
        "unconfirmed_jump": F.when(DAILY.lead("date", 2).isNull(), F.least(*jumps)),
        "stray_extreme": F.greatest(
            high - F.greatest(close, prev_close), F.least(close, prev_close) - low
        ),
        "outside_range": F.greatest(F.abs(open_ - midpoint), F.abs(close - midpoint))
        - bar_range / 2,
        "inverted_range": low - high,
        "impossible_value": (F.least(*OHLC, "adj_close") <= 0) | (F.col("volume") < 0),
    }
    ticker_window = Window.partitionBy("ticker")
    return log_prices.withColumns(features).select(
        "ticker",
        "date",
        "close",
        *features,
        F.median("swing").over(ticker_window).alias("own_swing"),
        F.count("swing").over(ticker_window).alias("swings"),
    )


def _spike_magnitude(value: Column) -> Column:
    """Return how far a value spikes past its neighbors on both sides; null at series boundaries."""
    diff_before = value - _neighbor_median(value, -1)
    diff_after = value - _neighbor_median(value, 1)
    return F.when(
        diff_before * diff_after > 0, F.least(F.abs(diff_before), F.abs(diff_after))
    )


def _neighbor_median(value: Column, direction: int) -> Column:
    """Return the median of the three preceding (-1) or following (1) values.

    Falls back to the farthest available value when there are fewer than three.
    """
    near, middle, far = (DAILY.lead(value, direction * offset) for offset in (1, 2, 3))
    far = F.coalesce(far, middle, near)
    return F.greatest(F.least(near, middle), F.least(F.greatest(near, middle), far))
