"""Median regression on recent ranges to forecast the next daily range.

Ranges are skewed, so their trailing mean overestimates on most days. The median minimizes the
absolute error of a stop distance.
"""

import datetime as dt
import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numeric import clamp, finite
from candlemill.models.folds import TRAIN, WEIGHT_DECIMALS, assign_fold, weighted_sum
from candlemill.operators.windows import DAILY, Rolling

BASELINE_SESSIONS = 14

_WINDOW_SIZES = (1, 5, BASELINE_SESSIONS, 60)
_FEATURE_NAMES = ("one", *(f"mean{size}" for size in _WINDOW_SIZES))
# Wider ranges are treated as data errors and clipped to this value in the features.
_MAX_RANGE = 0.3
# Floor on residuals when reweighting, so that zero residuals do not stall the fit.
_MIN_ERROR = 1e-5


@dataclass(frozen=True)
class RangeModel:
    """A linear model over the trailing mean ranges."""

    weights: dict[str, float]

    def score(self, examples: DataFrame) -> DataFrame:
        """Return each example's fold, baseline, label and ``forecast``."""
        forecast = F.greatest(finite(weighted_sum(self.weights)), F.lit(0.0)).alias(
            "forecast"
        )
        return examples.select(
            "ticker", "date", "fold", "baseline", "next_range", forecast
        )

    def report(self, predictions: DataFrame) -> DataFrame:
        """Return the mean absolute error per fold for the model and the trailing-mean baseline."""

        def mean_absolute_error(name: str) -> Column:
            return F.avg(F.abs(F.col(name) - F.col("next_range")))

        labelled = predictions.filter(F.col("next_range").isNotNull())
        return labelled.groupBy("fold").agg(
            F.count("*").alias("cases"),
            mean_absolute_error("forecast").alias("model_error"),
            mean_absolute_error("baseline").alias("baseline_error"),
        )


def range_examples(series: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build the fold, label and point-in-time features for each row with a recent range."""
    high, low = F.col("high"), F.col("low")
    relative_range = F.when((high >= low) & (low > 0), (high - low) / F.col("close"))
    ranges = series.withColumns(
        {"range": relative_range, "tamed": clamp(relative_range, 0.0, _MAX_RANGE)}
    )
    rolling = Rolling(DAILY)
    means = {
        f"mean{size}": F.try_divide(
            rolling.sum("tamed", size), rolling.count("tamed", size)
        )
        for size in _WINDOW_SIZES
    }
    base_columns = {
        "fold": assign_fold(cutoff),
        "next_range": DAILY.lead("range"),
        "baseline": F.avg("range").over(DAILY.trailing(BASELINE_SESSIONS)),
        "one": F.lit(1.0),
    }
    examples = rolling.add_columns(ranges, means | base_columns).filter(
        F.col("baseline").isNotNull()
    )
    imputed_means = (
        F.coalesce(name, f"mean{BASELINE_SESSIONS}").alias(name) for name in means
    )
    return examples.select("ticker", "date", *base_columns, *imputed_means)


def fit_range(
    examples: DataFrame, passes: int = 12, tolerance: float = 1e-3
) -> RangeModel:
    """Fit the model on the labelled ``train`` rows of persisted examples.

    Uses iteratively reweighted least squares (IRLS). Each pass runs one aggregation that returns
    the error and the normal equations. The fit starts from the baseline and keeps the best weights
    seen, so its training error never exceeds the baseline's.
    """
    train = examples.filter((F.col("fold") == TRAIN) & F.col("next_range").isNotNull())
    weights = {"baseline": 1.0}
    best_weights, best_error = weights, np.inf
    for _ in range(passes):
        error, equations = _build_normal_equations(train, weights)
        has_improved = error < best_error * (1 - tolerance)
        if error < best_error:
            best_weights, best_error = weights, error
        if not has_improved or not np.isfinite(equations).all():
            break
        solution = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[0]
        weights = dict(zip(_FEATURE_NAMES, solution.round(WEIGHT_DECIMALS).tolist()))
    return RangeModel(best_weights)


def _build_normal_equations(
    train: DataFrame, weights: dict[str, float]
) -> tuple[float, np.ndarray]:
    """Return the mean absolute error and the reweighted normal equations; NaN for empty input."""
    abs_error = F.abs(F.col("next_range") - weighted_sum(weights))
    weighted = train.withColumn("miss", abs_error).withColumn(
        "weight", 1 / F.greatest("miss", F.lit(_MIN_ERROR))
    )
    column_pairs = itertools.product(_FEATURE_NAMES, [*_FEATURE_NAMES, "next_range"])
    sum_exprs = (f"sum(weight * {left} * {right})" for left, right in column_pairs)
    aggregates = np.array(
        weighted.selectExpr("avg(miss)", *sum_exprs).first(), dtype=np.float64
    )
    return aggregates[0], aggregates[1:].reshape(len(_FEATURE_NAMES), -1)
