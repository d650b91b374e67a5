"""Logistic regression on technical indicators to predict whether a ticker rises next session."""

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numeric import clamp, simple_return
from candlemill.models.folds import TRAIN, WEIGHT_DECIMALS, assign_fold, weighted_sum
from candlemill.operators.indicators import (
    PRICE,
    Macd,
    MovingAverages,
    Rsi,
    with_basis_price,
    with_indicators,
)
from candlemill.operators.windows import DAILY

# Ridge penalty strength, in equivalent rows. It stabilizes short histories and decays with more data.
_PRIOR_ROWS = 25
_MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class DirectionModel:
    """Coefficients for the log odds of a price rise, plus the base rate used as a baseline."""

    intercept: float
    weights: dict[str, float]
    base_rate: float

    def score(self, examples: DataFrame) -> DataFrame:
        """Return each example's fold, label and predicted probability ``p_up``."""
        log_odds = clamp(
            self.intercept + weighted_sum(self.weights), -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        probability = (1 / (1 + F.exp(-log_odds))).alias("p_up")
        return examples.select("ticker", "date", "fold", "went_up", probability)

    def report(self, predictions: DataFrame) -> DataFrame:
        """Return the mean log loss per fold for the model and the base-rate baseline."""

        def log_loss(probability: Column) -> Column:
            return F.avg(
                -F.log(F.when(F.col("went_up"), probability).otherwise(1 - probability))
            )

        labelled = predictions.filter(F.col("went_up").isNotNull())
        return labelled.groupBy("fold").agg(
            F.count("*").alias("cases"),
            log_loss(F.col("p_up")).alias("model_loss"),
            log_loss(F.lit(self.base_rate)).alias("baseline_loss"),
        )


def direction_examples(series: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build the fold, label and point-in-time features for each row with a positive price."""
    window_columns = {
        "fold": assign_fold(cutoff),
        "next_price": DAILY.lead(PRICE),
        "day_ago": DAILY.lag(PRICE),
        "week_ago": DAILY.lag(PRICE, 5),
    }
    prices = with_basis_price(series).withColumns(window_columns)
    indicators = with_indicators(prices, MovingAverages((25,)), Rsi(), Macd()).filter(
        F.col(PRICE) > 0
    )
    went_up = F.when(F.col("next_price") > 0, F.col("next_price") > F.col(PRICE))
    # Splits and bad ticks produce extreme outliers, so clip each feature to its typical range.
    features = (
        F.coalesce(clamp(value / scale, -1.0, 1.0), F.lit(0.0)).alias(name)
        for name, (value, scale) in _build_features().items()
    )
    return indicators.select(
        "ticker", "date", "fold", went_up.alias("went_up"), *features
    )


def fit_direction(examples: DataFrame) -> DirectionModel:
    """Fit the model on the labelled ``train`` rows of persisted examples."""
    train = examples.filter((F.col("fold") == TRAIN) & F.col("went_up").isNotNull())
    num_examples, num_positives = train.agg(F.count("*"), F.count_if("went_up")).first()
    if num_positives in (0, num_examples):
        smoothed_rate = (num_positives + 1) / (num_examples + 2)
        return DirectionModel(
            math.log(smoothed_rate / (1 - smoothed_rate)), {}, smoothed_rate
        )
    feature_names = list(_build_features())
    assembled = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(train)
    model = LogisticRegression(regParam=_PRIOR_ROWS / num_examples, maxIter=30).fit(
        assembled.select("features", F.col("went_up").cast("double").alias("label"))
    )
    weights = model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
    return DirectionModel(
        round(model.intercept, WEIGHT_DECIMALS),
        dict(zip(feature_names, weights)),
        num_positives / num_examples,
    )


def _build_features() -> dict[str, tuple[Column, float]]:
    """Map each feature name to its zero-centered expression and typical maximum magnitude."""
    price, low = F.col(PRICE), F.col("low")
    return {
        "day_return": (simple_return(F.col("day_ago"), price), 0.05),
        "week_return": (simple_return(F.col("week_ago"), price), 0.1),
        "above_average": (simple_return(F.col("ma25"), price), 0.15),
        "strength": (F.col("rsi14") - 50, 50),
        "momentum": (F.col("macd_hist") / price, 0.02),
        "close_in_range": (
            F.try_divide(F.col("close") - low, F.col("high") - low) - 0.5,
            0.5,
        ),
    }
