"""Tests that recurrences match pandas, including across batch and block boundaries."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlemill.operators.recurrence import Recurrence, SeriesBlock, run_recurrences
from candlemill.operators.windows import DAILY


def make_ragged_series(lengths) -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"ticker": np.repeat(np.arange(len(lengths)), lengths)})
    pdf["date"] = pdf.groupby("ticker").cumcount()
    pdf["value"] = np.where(
        rng.random(len(pdf)) < 0.3, np.nan, rng.normal(size=len(pdf))
    )
    return pdf


def reference_ewm(pdf: pd.DataFrame, alpha: float, min_periods: int) -> np.ndarray:
    ewm = pdf.groupby("ticker")["value"].ewm(
        alpha=alpha, min_periods=min_periods, adjust=False
    )
    return ewm.mean().to_numpy()


@pytest.mark.parametrize(("weight", "warm_up"), [(0.25, 1), (0.07, 14), (1.0, 1)])
def test_smoothing_handles_missing_values_and_variable_length_series(weight, warm_up):
    pdf = make_ragged_series([1, 300, 2, 1, 40, 300, 1])
    block = SeriesBlock(pdf["date"].to_numpy())
    actual = block.smooth(pdf["value"].to_numpy(), weight, warm_up)
    np.testing.assert_allclose(actual, reference_ewm(pdf, weight, warm_up), atol=1e-14)


def test_shift_and_forward_fill_respect_series_boundaries():
    pdf = make_ragged_series([5, 1, 2, 30, 4])
    block = SeriesBlock(pdf["date"].to_numpy())
    values = pdf["value"].to_numpy()
    np.testing.assert_array_equal(
        block.shift(values, 2), pdf.groupby("ticker")["value"].shift(2)
    )
    np.testing.assert_array_equal(
        block.fill_forward(values), pdf.groupby("ticker").value.ffill()
    )


@pytest.mark.parametrize("positions", [[1, 2], [0, 2], [0, 1, 0, 2, 1]])
def test_rejects_incomplete_or_unordered_series(positions):
    with pytest.raises(ValueError, match="whole series in time order"):
        SeriesBlock(np.array(positions))


@pytest.mark.parametrize("block_rows", [1, 15_000, 1_000_000])
def test_series_can_span_arrow_batches(spark, block_rows):
    pdf = make_ragged_series([25_000, *[700] * 60, 1, 10_000])
    recurrence = Recurrence(
        ("value",), ("mean",), lambda block, value: [block.smooth(value, 0.1)]
    )
    df = spark.createDataFrame(pdf).repartition(2, "ticker")
    numbered = df.withColumn("n", DAILY.position())
    result = numbered.withColumn(
        "out", run_recurrences([recurrence], F.col("n"), block_rows)
    )
    actual = result.select("ticker", "date", "out.mean").toArrow().to_pandas()
    expected = reference_ewm(pdf, 0.1, 1)
    np.testing.assert_allclose(
        actual.sort_values(["ticker", "date"])["mean"], expected, atol=1e-14
    )


@pytest.mark.parametrize("cut", range(0, 40, 3))
def test_smoothing_resumed_from_state_matches_full_recompute_exactly(cut):
    values = make_ragged_series([60])["value"].to_numpy()
    values[:2] = values[19:26] = np.nan

    def smooth_twice(block, values):
        return block.smooth(block.smooth(values, 0.3) + values, 0.1, warm_up=9)

    prefix_block = SeriesBlock(np.arange(cut + 1))
    states = np.full(60, None)
    smooth_twice(prefix_block, values[: cut + 1])
    states[cut] = prefix_block.final_states()[cut].values.to_numpy()
    masked_values = np.where(np.arange(60) <= cut, 7.0, values)
    resumed_block = SeriesBlock(np.arange(60), states)
    full_block = SeriesBlock(np.arange(60))
    suffix = slice(cut + 1, None)
    np.testing.assert_equal(
        smooth_twice(resumed_block, masked_values)[suffix],
        smooth_twice(full_block, values)[suffix],
    )
    assert resumed_block.final_states().equals(full_block.final_states())
