"""Tests that indicators computed for storage avoid sliding window frames and stay bit-identical."""

import random

import pytest

from candlemill.operators.indicators import enrich, enrich_for_files, enrich_for_store
from candlemill.schemas import INDICATOR_COLUMNS
from tests.comparison import get_physical_plan
from tests.tables import make_input_df, history_row


@pytest.mark.parametrize("compute", [enrich_for_store, enrich_for_files])
def test_storage_indicators_match_sliding_window_results(spark, compute):
    rng, rows = random.Random(0), []
    price_generators = {
        "cents": lambda: round(rng.uniform(90, 110), 2),
        "ties": lambda: rng.choice([10.005, 10.015, 10.02]),
        "flat": lambda: 0.1,
        "fine": lambda: rng.uniform(0.001, 5000),
        "gappy": lambda: rng.choice([None] * 12 + [-3.125, 7.5]),
        "huge": lambda: rng.choice([12.34] * 50 + [1.23456789e17, 1e200, 1.7e308]),
    }
    for ticker, make_price in price_generators.items():
        rows += [
            history_row(
                n, n, 9, ticker=ticker, adj_close=make_price(), high=make_price()
            )
            for n in range(300)
        ]
    rows += [history_row(n, n, 3 + n, ticker="short", adj_close=None) for n in range(3)]
    bars = make_input_df(spark, "daily_history", rows).drop("row_id")

    def collect_row_reprs(enriched_df) -> list[str]:
        return sorted(
            map(
                repr, enriched_df.select("ticker", "date", *INDICATOR_COLUMNS).collect()
            )
        )

    assert "stddev_pop" not in get_physical_plan(compute(bars))
    assert collect_row_reprs(compute(bars)) == collect_row_reprs(enrich(bars))
