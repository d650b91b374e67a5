"""Tests comparing column expressions with Python's numeric and datetime results."""

import csv
import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.functions import clock, csv_text, numeric, readings
from tests.tables import make_arrow_table


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="double"):
        schema = f"n bigint, value {data_type}"
        arrow_table = make_arrow_table(
            ({"n": n, "value": value} for n, value in enumerate(values)), schema
        )
        result_df = spark.createDataFrame(arrow_table, schema).select(
            "n", expression(F.col("value"))
        )
        return result_df.toArrow().sort_by("n")[1].to_pylist()

    return evaluate_expression


def generate_rounding_edge_cases() -> list[float]:
    rng = random.Random(0)
    limits = [10**digits for digits in range(1, 17)] * 200
    midpoints = [(rng.randrange(-limit, limit) + 0.5) / 100 for limit in limits]
    adjacent_floats = [
        math.nextafter(value, direction)
        for value in midpoints
        for direction in (-math.inf, math.inf)
    ]
    return [2.675, 1.115, 0.025, 0.125, 0.005, 0.004, *midpoints, *adjacent_floats]


def test_round_price_matches_python_round(evaluate):
    values = [*generate_rounding_edge_cases(), 1.7e308, -1e300, 5e-324]
    assert evaluate(numeric.round_price, values) == [
        round(value, 2) for value in values
    ]


def test_round_indicator_matches_numpy_round(evaluate):
    values = generate_rounding_edge_cases()
    assert evaluate(numeric.round_indicator, values) == np.round(values, 2).tolist()


@pytest.mark.parametrize("rounding", [numeric.round_price, numeric.round_indicator])
def test_rounding_normalizes_negative_zero(evaluate, rounding):
    assert list(map(repr, evaluate(rounding, [-0.001, None]))) == ["0.0", "None"]


def test_finite_and_positive_return_null_for_invalid_values(evaluate):
    values = [math.nan, math.inf, -math.inf, None, -1.0, 0.0, 2.0]
    assert evaluate(numeric.finite, values) == [None] * 4 + [-1.0, 0.0, 2.0]
    assert evaluate(numeric.positive, values) == [None] * 6 + [2.0]


def test_whole_number_truncates_and_returns_null_on_overflow(evaluate):
    values = [12.9, -12.9, -(2.0**63), 2.0**63, math.nan, -math.inf]
    assert evaluate(numeric.whole_number, values) == [
        12,
        -12,
        -(2**63),
        None,
        None,
        None,
    ]


def test_tokyo_day_starts_at_1500_utc(evaluate):
    midnight = dt.datetime(2025, 3, 8, 15, tzinfo=dt.UTC)
    timestamps = [
        midnight + dt.timedelta(seconds=seconds) for seconds in (-1e-6, 0, 9000)
    ]
    dates = [dt.date(2025, 3, 8), dt.date(2025, 3, 9), dt.date(2025, 3, 9)]
    assert evaluate(clock.exchange_date, timestamps, "timestamp") == dates
    assert list(map(str, evaluate(clock.exchange_time, timestamps, "timestamp"))) == [
        "2025-03-08 23:59:59",
        "2025-03-09 00:00:00",
        "2025-03-09 02:30:00",
    ]
    assert evaluate(clock.day_start, dates[1:2], "date") == [midnight]


def test_truncation_to_seconds_ignores_session_timezone_dst(evaluate):
    times = [
        dt.datetime(2025, 3, 9, 2, 30, 1, 999999),
        dt.datetime(1960, 1, 1, 9, 0, 0, 1),
    ]
    expected = [time.replace(microsecond=0) for time in times]
    assert evaluate(clock.whole_seconds, times, "timestamp_ntz") == expected


def test_trading_session_has_23_slots_excluding_lunch_break():
    labels = list(clock.session_slots().values())
    assert len(labels) == 23
    assert (labels[0], *labels[10:12], labels[-1]) == (
        "09:00",
        "11:30",
        "12:30",
        "15:15",
    )


def test_field_counts_match_csv_module(evaluate):
    rng = random.Random(0)
    lines = ["".join(rng.choices('a,"', k=rng.randint(1, 9))) for _ in range(500)]
    field_counts = [len(next(csv.reader([line]))) for line in lines]
    assert (
        list(map(len, evaluate(csv_text.csv_fields, lines, "string"))) == field_counts
    )
    texts = [f"a,b\n{line}\n1,2" for line in lines]
    has_extra_fields = evaluate(
        lambda text: csv_text.exceeds_field_count(text, F.lit(2)), texts, "string"
    )
    assert has_extra_fields == [count > 2 for count in field_counts]


def test_long_quoted_field_is_parsed_intact(evaluate):
    long_field = 'a, ""b""' * 50_000
    assert evaluate(csv_text.csv_fields, [f'1,"{long_field}",2'], "string") == [
        ["1", long_field, "2"]
    ]


def test_parsers_accept_only_valid_numbers_and_dates(evaluate):
    numbers = {
        " 1.5 ": 1.5,
        "1e2": 100.0,
        ".5": 0.5,
        "12f": None,
        "NaN": None,
        "1e999": None,
    }
    counts = {
        "100.9": 100,
        "-.5": 0,
        "1e3": 1000,
        f"{2**63 - 1}": 2**63 - 1,
        f"{2**63}": None,
    }
    dates = {
        "2024-02-29": dt.date(2024, 2, 29),
        "2025-02-29": None,
        "2025-1-6": None,
        "2025": None,
    }
    assert evaluate(csv_text.parse_number, numbers, "string") == list(numbers.values())
    assert evaluate(csv_text.parse_count, counts, "string") == list(counts.values())
    assert evaluate(csv_text.parse_date, dates, "string") == list(dates.values())


def test_oscillator_thresholds_are_inclusive(evaluate):
    states = evaluate(
        lambda rsi: readings.classify_oscillator(rsi, readings.RSI_THRESHOLDS),
        [30, 30.01, 70, None],
    )
    assert states == ["oversold", "neutral", "overheated", "neutral"]
