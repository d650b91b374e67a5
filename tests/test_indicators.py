"""Tests for technical indicators on short series with manually verifiable results."""

import decimal
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from candlemill.operators.indicators import (
    STANDARD_INDICATORS,
    BollingerBands,
    ExponentialAverages,
    MovingAverages,
    PriorHigh,
    YearHigh,
    enrich,
    latest_indicators,
    with_indicators,
)
from tests.comparison import collect_column, collect_rows
from tests.tables import day, make_input_df, make_series_df, history_row

CASES = {
    "one bar": ([100], {}),
    "rising": (range(100, 126), {}),
    "falling": (range(200, 174, -1), {}),
    "one jump": ([100, *[114] * 13, 113], {}),
    "late basis": ([10, 20, 30], {"adj_close": [None, None, 30]}),
    "no basis": ([10, 20, 30], {"adj_close": [None] * 3}),
    "split": ([1000, 1000, 100], {"adj_close": [100] * 3}),
    "old high": ([99] * 253, {"high": [999] + [100] * 252}),
    "tie": ([10.00, 10.01, 10.02, 10.03], {}),
    "outlier": ([1e300, *[10.00, 10.01] * 100], {}),
}


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        history_row(
            n,
            n,
            close,
            ticker=name,
            **{key: values[n] for key, values in columns.items()},
        )
        for name, (closes, columns) in CASES.items()
        for n, close in enumerate(closes)
    ]
    random.Random(0).shuffle(rows)
    return make_input_df(spark, "daily_history", rows)


def test_bollinger_bands_round_half_even_for_high_precision_prices(spark):
    rng, rows, expected = random.Random(1), [], []
    for ticker_id, (scale, sign) in enumerate([(7, 1), (7, -1), (9, 1), (9, -1)] * 50):
        midpoint = Decimal(rng.randrange(1000, 10**6)) / 100 + Decimal("0.005")
        offset = Decimal(rng.randrange(10**scale))
        epsilon = Decimal(rng.choice([-1, 0, 0, 1]))
        offset = offset.scaleb(-scale)
        epsilon = epsilon.scaleb(-scale)
        # Prices at mean +/- offset have a population standard deviation equal to the offset.
        mean = midpoint + epsilon - 2 * sign * offset
        prices = enumerate(
            [float(mean - offset), float(mean + offset)] * rng.randint(1, 10)
        )
        rows += [
            history_row(n, n, price, ticker=f"{ticker_id:03}") for n, price in prices
        ]
        expected.append(
            (float(round(mean + 2 * offset, 2)), float(round(mean - 2 * offset, 2)))
        )
    latest_df = latest_indicators(
        make_input_df(spark, "daily_history", rows), BollingerBands()
    )
    assert [
        row[1:] for row in collect_rows(latest_df, "ticker", "bb_upper", "bb_lower")
    ] == expected


def test_moving_averages_are_exact_for_high_precision_and_large_prices(spark):
    rng = random.Random(0)
    pairs = [(Decimal("2092.6810798"), Decimal("2092.6889202"))]
    for digits, scale in [(4, 7), (4, 10), (1, 13), (10, 4)] * 100:
        midpoint = Decimal(rng.randrange(100, 10 ** (digits + 2))) / 100 + Decimal(
            "0.005"
        )
        offset = Decimal(rng.randrange(10**scale))
        epsilon = Decimal(rng.choice([-1, 0, 0, 1]))
        pairs.append(
            (midpoint - offset / 10**scale, midpoint + (offset + epsilon) / 10**scale)
        )
    rows = [
        history_row(n, n, float(price), ticker=f"{ticker_id:03}")
        for ticker_id, pair in enumerate(pairs)
        for n, price in enumerate(pair)
    ]
    latest_df = enrich(make_input_df(spark, "daily_history", rows)).where(
        "sessions_back = 0"
    )
    expected = [float((sum(pair) / 2).quantize(Decimal("0.01"))) for pair in pairs]
    assert expected[0] == 2092.68
    assert (
        collect_column(latest_df, "ma5")
        == collect_column(latest_df, "bb_mid")
        == expected
    )


def test_latest_indicators_match_last_row_of_full_history(cases):
    indicators = (*STANDARD_INDICATORS, PriorHigh())
    full_history_df = with_indicators(cases, *indicators)
    expected = {row[1]: row for row in collect_rows(full_history_df)}
    latest_rows = collect_rows(
        latest_indicators(cases, *indicators), *full_history_df.columns
    )
    assert {row[1]: row for row in latest_rows} == expected


def test_downstream_filter_does_not_truncate_indicator_history(spark):
    ema_df = with_indicators(
        make_series_df(spark, [10, 20, 30]), ExponentialAverages((3,))
    )
    assert collect_column(ema_df.where(F.col("date") == day(2)), "ema3") == [22.5]


def test_null_price_forward_fills_ema_and_decays_its_weight(spark):
    bars_df = make_series_df(spark, [1] * 4, adj_close=[10, None, 20, 30])
    ema_values = collect_column(
        with_indicators(bars_df, ExponentialAverages((7,))), "ema7"
    )
    assert ema_values == pytest.approx([10, 10, 13.0769, 17.3077], abs=1e-4)


def test_bollinger_bands_match_decimal_reference_on_rounding_ties(spark):
    rng = random.Random(0)
    prices = {}
    for ticker_id in range(300):
        base = Decimal(rng.choice([3, 854, 41_000, 4_800_000]))
        tick = Decimal(rng.randint(1, 99)).scaleb(-rng.choice([2, 2, 3]))
        prices[f"T{ticker_id:03d}"] = [
            base + tick * rng.choice([0, 0, 0, 1]) for _ in range(25)
        ]
    rows = [
        history_row(n, n, float(price), ticker=ticker)
        for ticker, series in prices.items()
        for n, price in enumerate(series)
    ]
    bands_df = with_indicators(
        make_input_df(spark, "daily_history", rows), BollingerBands()
    )

    def compute_exact_bands(window):
        with decimal.localcontext(prec=60):
            n, total = len(window), sum(window)
            scaled_stddev = (
                n * sum(price * price for price in window) - total * total
            ).sqrt()
            return tuple(
                float(round((total + multiplier * scaled_stddev) / n, 2))
                for multiplier in (2, 0, -2)
            )

    expected = [
        compute_exact_bands(series[max(n - 19, 0) : n + 1])
        for series in prices.values()
        for n in range(25)
    ]
    actual = collect_rows(bands_df, "ticker", "date", "bb_upper", "bb_mid", "bb_lower")
    assert [row[2:] for row in actual] == expected


@pytest.mark.parametrize("width", [1, 3, 20, 47])
def test_window_indicators_match_pandas_rolling(spark, width):
    rng = random.Random(width)
    prices = [
        rng.choice([None, rng.randint(1, 999), rng.randint(1, 999)]) for _ in range(120)
    ]
    bars_df = make_series_df(spark, [1] * 120, adj_close=prices, high=prices)
    result_df = with_indicators(
        bars_df, MovingAverages((width,)), YearHigh(width), PriorHigh(width)
    )
    actual = result_df.orderBy("date").toPandas()
    window = pd.Series(prices, dtype=float).rolling(width, min_periods=1)
    np.testing.assert_allclose(actual[f"ma{width}"], window.mean(), atol=0.00500001)
    np.testing.assert_array_equal(actual["week52_high"], window.max())
    np.testing.assert_array_equal(actual["prior_high"], window.max().shift())


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="at least one row"):
        with_indicators(make_series_df(spark, [1]), MovingAverages((0,)))


def test_rejects_duplicate_indicator_types(spark):
    with pytest.raises(ValueError, match="one at a time"):
        with_indicators(
            make_series_df(spark, [1]), BollingerBands(10), BollingerBands(20)
        )
