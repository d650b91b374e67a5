"""Tests for daily recommendations and portfolio backtesting on synthetic data."""

import pytest

from candlemill.analytics.backtest import (
    compute_daily_recommendations,
    backtest_recommendations,
)
from tests.tables import day, make_series_df


def test_net_score_of_two_triggers_buy_or_sell(spark):
    recommendations = (
        compute_daily_recommendations(
            make_series_df(spark, [100] * 30 + [101, 99, 99, 90])
        )
        .orderBy("date")
        .collect()
    )
    assert [row.advice for row in recommendations] == [
        *["wait"] * 30,
        # 101 > 100.04 > 100.03 is an uptrend, the close is near the 102 high, and momentum is up.
        "buy",
        # Both averages are 100 and RSI is 31.7, so only momentum contributes to the score.
        "wait",
        # 99 < 99.96 < 99.97 is a downtrend, and momentum is down.
        "sell",
        # Trend and momentum are still down, but RSI and deviation from the average signal oversold.
        "wait",
    ]
    expected_returns = [None, *[0] * 29, 1 / 100, -2 / 101, 0, -9 / 99]
    assert [row.daily_return for row in recommendations] == pytest.approx(
        expected_returns
    )


def test_recommendation_takes_effect_in_next_session(spark):
    series_a = [
        (None, "buy"),
        (1.0, "buy"),
        (None, "wait"),
        (-0.5, "sell"),
        (0.2, "wait"),
    ]
    series_b = [
        (None, "sell"),
        (0.0, "wait"),
        (0.1, "wait"),
        (0.1, "wait"),
        (0.4, "buy"),
    ]
    rows = [
        (ticker, day(n), *row)
        for ticker, series in zip("AB", (series_a, series_b))
        for n, row in enumerate(series)
    ]
    schema = "ticker string, date date, daily_return double, advice string"
    daily_results = (
        backtest_recommendations(spark.createDataFrame(rows, schema))
        .orderBy("date")
        .drop("date")
        .collect()
    )
    expected = [
        (0, 1, 0, 0, 0, 1, 1, 1),
        (1, 0, 0, 1, 0.5, 2, 1.5, 1),
        (1, 0, 0, 0, 0.1, 2, 1.65, 1),
        (1, 0, 1, -0.5, -0.2, 1, 1.32, 0.5),
        (0, 1, 0, 0, 0.3, 1, 1.716, 0.5),
    ]
    assert list(map(tuple, daily_results)) == list(map(pytest.approx, expected))
