"""Forecast jobs. Each trains on data before a cutoff, scores all rows and reports error by fold."""

import datetime as dt
import logging

from pyspark.sql import DataFrame

from candlemill.models.direction import (
    DirectionModel,
    direction_examples,
    fit_direction,
)
from candlemill.models.price_range import RangeModel, fit_range, range_examples
from candlemill.operators.daily import stored_series
from candlemill.session import materialize
from candlemill.sources.market_data import MarketData
from candlemill.sources.versioned import publish_table

_log = logging.getLogger(__name__)


def forecast_direction(data: MarketData, output: str, cutoff: dt.date) -> DataFrame:
    """Publish each row's probability of a rise in the next session, and the log loss per fold."""
    examples = materialize(
        direction_examples(stored_series(data.current_history(output)), cutoff)
    )
    return _publish_predictions(
        fit_direction(examples), examples, f"{output}/direction"
    )


def forecast_range(data: MarketData, output: str, cutoff: dt.date) -> DataFrame:
    """Publish each row's forecast of the next daily range, and the absolute error per fold."""
    examples = materialize(
        range_examples(stored_series(data.current_history(output)), cutoff)
    )
    return _publish_predictions(fit_range(examples), examples, f"{output}/range")


def _publish_predictions(
    model: DirectionModel | RangeModel, examples: DataFrame, path_prefix: str
) -> DataFrame:
    predictions = publish_table(model.score(examples), f"{path_prefix}_forecasts")
    report = publish_table(model.report(predictions), f"{path_prefix}_report")
    _log.info("%s: %s", model, [fold.asDict() for fold in report.collect()])
    return predictions
