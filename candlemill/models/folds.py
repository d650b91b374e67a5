"""Time-based train/test split that prevents future data from leaking into training."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.operators.windows import DAILY

TRAIN, TEST = "train", "test"
# Fitted weights are rounded to this many decimals. This removes floating-point noise from the
# summation order across tasks, so predictions are reproducible.
WEIGHT_DECIMALS = 8


def assign_fold(cutoff: dt.date) -> Column:
    """Return ``train`` if the next row (the label source) is before ``cutoff``, else ``test``."""
    return F.when(DAILY.lead("date") < F.lit(cutoff), TRAIN).otherwise(TEST)


def weighted_sum(weights: dict[str, float]) -> Column:
    """Return the linear combination of the named columns."""
    return sum((F.col(name) * weight for name, weight in weights.items()), F.lit(0.0))
