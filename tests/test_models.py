"""Tests for models: holdout accuracy, absence of look-ahead bias, and determinism."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.analytics.screens import recommend_trades
from candlemill.jobs import forecasts
from candlemill.models import direction, price_range
from candlemill.models.bad_ticks import score_bars
from candlemill.models.styles import STYLE_FEATURES, cluster_styles
from candlemill.plans import models
from candlemill.plans.catalog import duckdb_sql
from candlemill.sources.market_data import MarketData
from candlemill.sources.versioned import read_table
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.tables import day, make_input_df, make_series_df, history_row

CUTOFF = dt.date(2025, 1, 1)
FORECASTERS = {
    "direction": (direction.direction_examples, direction.fit_direction, "p_up"),
    "range": (price_range.range_examples, price_range.fit_range, "forecast"),
}


@pytest.fixture(params=["sample", "awkward"])
def data(request, spark, sample_root, awkward_folder) -> MarketData:
    is_sample = request.param == "sample"
    return MarketData(
        spark, str(sample_root / "sf0.01") if is_sample else awkward_folder
    )


def read_report(data, output, model_name) -> dict[str, tuple]:
    report = read_table(data.spark, f"{output}/{model_name}_report")
    return {fold: pytest.approx(tuple(errors)) for fold, _, *errors in report.collect()}


def test_direction_model_is_no_worse_than_base_rate(data, output):
    result = forecasts.forecast_direction(data, output, CUTOFF)
    assert_same_rows(
        result.drop("p_up"), run_sql(data.folder, duckdb_sql("direction_labels"))
    )
    scored = result.toPandas()
    assert scored["p_up"].between(0, 1, inclusive="neither").all()
    labelled = scored.dropna().astype({"went_up": bool})
    base_rate = labelled.query("fold == 'train'")["went_up"].mean()
    log_losses = {
        fold: tuple(
            -np.log(np.where(rows.went_up, p, 1 - p)).mean()
            for p in (rows.p_up, base_rate)
        )
        for fold, rows in labelled.groupby("fold")
    }
    assert log_losses["train"][0] < log_losses["train"][1]
    assert log_losses["test"][0] <= log_losses["test"][1] + 0.01
    assert log_losses == read_report(data, output, "direction")


def test_range_model_outperforms_trailing_average(data, output):
    result = forecasts.forecast_range(data, output, CUTOFF)
    labels = run_sql(data.folder, duckdb_sql("range_labels"))
    assert_same_rows(result.drop("forecast"), labels, unrounded={"baseline"})
    scored = result.toPandas()
    assert scored["forecast"].between(0, math.inf, inclusive="left").all()
    errors = {
        fold: tuple(
            rows[["forecast", "baseline"]].sub(rows["next_range"], axis=0).abs().mean()
        )
        for fold, rows in scored.dropna().groupby("fold")
    }
    assert errors["train"][0] < errors["train"][1]
    assert errors["test"][0] <= 1.05 * errors["test"][1]
    assert errors == read_report(data, output, "range")


@pytest.mark.parametrize("name", FORECASTERS)
def test_forecasts_are_independent_of_future_data_and_partitioning(
    spark, sample_root, name
):
    make_examples, fit, prediction_col = FORECASTERS[name]
    in_date_range = F.col("date") < dt.date(2025, 2, 1)

    def fit_and_predict(bars, num_partitions):
        examples = make_examples(bars, CUTOFF).repartition(num_partitions).checkpoint()
        scored = fit(examples).score(examples).where(in_date_range)
        return [
            row[-1] for row in collect_rows(scored, "ticker", "date", prediction_col)
        ]

    bars = MarketData(spark, str(sample_root / "sf0.001")).daily_series()
    assert fit_and_predict(bars, 2) == fit_and_predict(bars.where(in_date_range), 3)


@pytest.mark.parametrize("name", FORECASTERS)
@pytest.mark.parametrize("cutoff", [day(0), CUTOFF])
def test_forecasts_handle_empty_or_constant_training_data(spark, name, cutoff):
    make_examples, fit, prediction_col = FORECASTERS[name]
    examples = make_examples(make_series_df(spark, [100] * 5), cutoff).checkpoint()
    predictions = [
        row[prediction_col] for row in fit(examples).score(examples).collect()
    ]
    assert len(predictions) == 5 and all(0 < value < 1 for value in predictions)


def test_each_ticker_is_assigned_to_nearest_centroid(spark, data):
    result = models.ticker_style_clusters(spark, data.folder)
    features = result.drop("cluster_no")
    assert_same_rows(
        features,
        run_sql(data.folder, duckdb_sql("ticker_traits")),
        unrounded=STYLE_FEATURES,
    )
    pdf = result.toPandas()
    scaled = pdf[list(STYLE_FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = scaled.groupby(pdf["cluster_no"]).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert centroids["typical_move"].is_monotonic_increasing
    assert distances.argmin(axis=1).tolist() == pdf["cluster_no"].tolist()
    assert collect_rows(cluster_styles(features.repartition(3))) == collect_rows(result)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_cluster_count_matches_distinct_feature_vectors_up_to_k(spark, distinct):
    moves = [0.0] * 200 + [1e-4, 2e-4, 3e-4, 50.0][: distinct - 1]
    rows = [(f"T{n}", move, 0.1, 9.0) for n, move in enumerate(moves)]
    clusters = cluster_styles(spark.createDataFrame(rows, ["ticker", *STYLE_FEATURES]))
    assert collect_rows(clusters.select("cluster_no").distinct()) == [
        (n,) for n in range(distinct)
    ]


def test_flags_injected_errors_but_not_real_price_jumps(spark):
    # Synthetic errors, keyed by day: (expected reason, multiplier per column).
    injected_errors = {
        20: ("outside_range", {"close": 10, "adj_close": 10}),
        40: ("inverted_range", {"high": 0.9, "low": 1.1}),
        60: ("stray_extreme", {"high": 10}),
        80: ("adjustment_spike", {"adj_close": 3}),
        90: (
            "close_spike",
            dict.fromkeys(["open", "high", "low", "close", "adj_close"], 10),
        ),
        95: ("impossible_value", {"low": 0}),
    }
    rng, rows = random.Random(0), []
    for ticker, volatility in {"calm": 0.004, "wild": 0.05}.items():
        price = 1000.0
        for n in range(200):
            # A five-for-one split on day 120 and a real crash on day 150.
            price *= math.exp(rng.gauss(0, volatility)) * {120: 0.2, 150: 0.6}.get(n, 1)
            row = history_row(
                n, n, price, ticker=ticker, adj_close=price / (5 if n < 120 else 1)
            )
            row |= {"high": price * (1 + volatility), "low": price * (1 - volatility)}
            _, factors = injected_errors.get(n, (None, {}))
            rows.append(
                row
                | {column: row[column] * factor for column, factor in factors.items()}
            )
    rows.append(history_row(0, 0, 500, ticker="new", low=None))
    scores = score_bars(make_input_df(spark, "daily_history", rows))
    assert scores.where("score >= 0").count() == 401
    assert collect_rows(scores.where("is_suspect"), "ticker", "date", "reason") == [
        (ticker, day(n), reason)
        for ticker in ("calm", "wild")
        for n, (reason, _) in injected_errors.items()
    ]


def test_flags_two_bar_spike_and_latest_bar_jump_but_not_recent_split(spark):
    # The 10x prices are synthetic errors.
    factors_by_ticker = {
        "double": {30: 10, 31: 10},
        "last": {59: 10},
        "split": {59: 0.2},
    }
    rows = []
    for ticker, factors_by_day in factors_by_ticker.items():
        for n in range(60):
            price = (1000 + 5 * (n % 3)) * factors_by_day.get(n, 1)
            adj_close = price / 5 if ticker == "split" and n < 59 else price
            rows.append(history_row(n, n, price, ticker=ticker, adj_close=adj_close))
    flagged_bars = score_bars(make_input_df(spark, "daily_history", rows)).where(
        "is_suspect"
    )
    assert collect_rows(flagged_bars, "ticker", "date", "reason") == [
        ("double", day(30), "close_spike"),
        ("double", day(31), "close_spike"),
        ("last", day(59), "unconfirmed_jump"),
    ]


def test_recommendations_match_indicators_and_cover_all_watchlist_tickers(spark):
    def make_trending_closes(slope):
        return [
            round(1000 + slope * n * n / 1000 + 4 * (-1) ** n, 2) for n in range(260)
        ]

    closes_by_ticker = {
        "up": make_trending_closes(1)[1:-1],
        "down": make_trending_closes(-1)[2:],
        "flat": [1000] * 258,
        "stale": make_trending_closes(1)[:200],
        "unlisted": make_trending_closes(1),
    }
    rows = [
        history_row(n, n, c, ticker=t)
        for t, closes in closes_by_ticker.items()
        for n, c in enumerate(closes)
    ]
    bars = make_input_df(
        spark, "daily_history", [*rows, history_row(0, 257, 5, ticker="new")]
    )
    tickers = ["up", "up", "down", "flat", "stale", "new", "unknown"]
    watchlist = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    recommendations = recommend_trades(bars, watchlist, day(257)).collect()
    by_ticker = {row.ticker: row for row in recommendations}
    assert len(recommendations) == len(by_ticker) == 6
    assert recommend_trades(
        bars, watchlist.where("ticker = 'stale'"), day(257)
    ).collect() == [by_ticker["stale"]]
    up = by_ticker.pop("up")
    down = by_ticker.pop("down")
    flat = by_ticker.pop("flat")
    assert up.advice == "buy" and up.stop_price < up.close < up.target_price
    assert up.reasons.startswith("uptrend,perfect_order")
    assert down.advice == "sell" and down.target_price < down.close < down.stop_price
    assert (flat.advice, flat.score, flat.target_price, flat.stop_price) == (
        "wait",
        0,
        1000,
        None,
    )
    assert {
        t: (row.advice, row.target_price, row.reasons) for t, row in by_ticker.items()
    } == {
        "stale": ("wait", None, "stale_history"),
        "new": ("wait", None, "short_history"),
        "unknown": ("wait", None, "no_history"),
    }
