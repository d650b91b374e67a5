"""Tests for named queries using small input tables and hand-calculated expected rows."""

import datetime as dt

import pytest
from pytest import approx

from candlemill.functions.readings import BEARISH, BULLISH, RANGE
from candlemill.plans import audits, indicators, runs, sessions, signals, streams
from candlemill.plans import market as market_queries
from tests.comparison import collect_rows
from tests.tables import (
    TOKYO,
    datetime_at,
    make_bar,
    day,
    feed_row,
    watchlist_rows,
    make_market_data,
    history_row,
)


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on the given tables and return the selected columns (default all) as sorted tuples."""
    return lambda query, *columns, **tables: collect_rows(
        query(spark, make_market_data(spark, tmp_path, **tables).folder), *columns
    )


def history_rows(**bars_by_ticker) -> list[dict]:
    """Build history rows per ticker from day 0. Each bar is a close price or a dict of column values."""
    bars = [
        (ticker, n, bar)
        for ticker, ticker_bars in bars_by_ticker.items()
        for n, bar in enumerate(ticker_bars)
    ]
    return [
        history_row(
            row_id,
            n,
            ticker=ticker,
            **(bar if isinstance(bar, dict) else {"close": bar}),
        )
        for row_id, (ticker, n, bar) in enumerate(bars)
    ]


def sector_rows(**sector_by_ticker) -> list[dict]:
    return [
        {"ticker": ticker, "sector": sector}
        for ticker, sector in sector_by_ticker.items()
    ]


def june_datetime(day_of_month: int, time: str = "16:00") -> dt.datetime:
    return dt.datetime.combine(
        dt.date(2025, 6, day_of_month), dt.time.fromisoformat(time), TOKYO
    )


def test_perfect_order_starts_when_moving_averages_diverge_and_ends_on_dip(ask):
    rows = history_rows(A=[*range(1, 78), 1, 79, 80])
    assert ask(signals.perfect_order_spells, daily_history=rows) == [
        ("A", day(75), day(76), 2, False),
        ("A", day(78), day(79), 2, True),
    ]


def test_overheated_oversold_thresholds_are_inclusive(ask):
    # A gain of 7 followed by a loss of 39 gives a smoothed gain/loss ratio of 7:3 (RSI 70).
    rows = history_rows(
        high=[95, 105],
        low=[105, 95],
        nearly=[95.01, 104.99],
        rsi30=[10000, 9993] + [10032] * 13,
        rsi70=[10000, 10007] + [9968] * 13,
    )
    assert ask(signals.overheated_oversold_screen, daily_history=rows) == [
        ("high", day(1), 105, 50, 5, "neutral", "overheated"),
        ("low", day(1), 95, 50, -5, "neutral", "oversold"),
        ("rsi30", day(14), 10032, 30, 0.05, "oversold", "neutral"),
        ("rsi70", day(14), 9968, 70, -0.05, "overheated", "neutral"),
    ]


def test_bollinger_containment_counts_band_touch_as_inside_and_skips_null_prices(ask):
    rows = history_rows(
        above=[10] * 5 + [20],
        below=[20] * 5 + [10],
        touch=[10] * 4 + [20],
        unpriced=[10, {"close": 99, "adj_close": None}],
    )
    assert ask(signals.bollinger_containment, daily_history=rows) == [
        ("above", 6, 1, 0, approx(5 / 6), "above"),
        ("below", 6, 0, 1, approx(5 / 6), "below"),
        ("touch", 5, 0, 0, 1, "inside"),
        ("unpriced", 1, 0, 0, 1, None),
    ]


def test_atr_stop_target_requires_positive_atr_and_allows_negative_stop(ask):
    zero_range_bars = [{"close": 5, "high": 5, "low": 5}] * 14
    rows = history_rows(
        A=[100] * 14, cheap=[2] * 14, short=[100] * 13, still=zero_range_bars
    )
    assert ask(signals.atr_stop_target, daily_history=rows) == [
        ("A", day(13), 100, 2, 96, 106, 4, 100, 100),
        ("cheap", day(13), 2, 2, -2, 8, 200, 2, 2),
    ]


def test_week52_breakout_must_exceed_non_null_prior_high(ask):
    rows = history_rows(
        A=[9, 10, 22, 23, 48, 98],
        blind=[{"close": 5, "high": None}, 50],
        year=[9] * 252 + [15],
    )
    assert ask(signals.week52_breakouts, daily_history=rows) == [
        ("A", day(2), 22, 11, 100, "partial", None),
        ("A", day(4), 48, 24, 100, "partial", 2),
        ("A", day(5), 98, 49, 100, "partial", 1),
        ("year", day(252), 15, 10, 50, "full", None),
    ]


def test_breakout_candidates_are_bullish_on_latest_date_and_break_ties_by_ticker(ask):
    rising_closes = range(73, 100)
    rows = history_rows(
        C=rising_closes,
        B=rising_closes,
        A=range(23, 50),
        ended=rising_closes[1:],
        flat=[99] * 27,
    )
    assert ask(signals.breakout_candidates, daily_history=rows) == [
        ("A", day(26), 49, 50, "partial", 2, 3),
        ("B", day(26), 99, 100, "partial", 1, 1),
        ("C", day(26), 99, 100, "partial", 1, 2),
    ]


def test_momentum_top3_requires_rising_volume_and_breaks_ties_by_ticker(ask):
    def make_price_jump(final_close, volume=101):
        # An initial move of 351 gives a MACD line of 28, a signal line of 5.6 and a histogram of 22.4.
        return [
            final_close - 351,
            final_close - 351,
            {"close": final_close, "volume": volume},
        ]

    rows = history_rows(
        B=make_price_jump(1000),
        A=make_price_jump(1000),
        C=make_price_jump(500),
        D=make_price_jump(2000),
        E=make_price_jump(400, 100),
        F=make_price_jump(400, None),
    )
    assert ask(signals.momentum_top3, daily_history=rows) == [
        (day(2), 1, "C", approx(4.48), 22.4, 0, 101, 100),
        (day(2), 2, "A", approx(2.24), 22.4, 0, 101, 100),
        (day(2), 3, "B", approx(2.24), 22.4, 0, 101, 100),
    ]


def test_ticker_diagnosis_covers_30_sessions_and_preserves_boundary_nulls(ask):
    bars_with_nulls = [
        {"close": 5, "adj_close": None, "high": None},
        {"close": 6, "high": None},
    ]
    rows = history_rows(A=[649] * 39 + [1000], B=bars_with_nulls)
    assert ask(signals.ticker_diagnosis, daily_history=rows) == [
        ("A", day(39), 1000, 30, 0, 1, 50, 50, 50, 0, 22.4, 1),
        ("B", day(1), 6, 2, 0, 0, 50, 50, 50, None, 0, None),
    ]


def test_forward_returns_require_both_prices_and_do_not_count_zero_as_gain(ask):
    rows = history_rows(
        A=[100, 200, 200, 100, 100, 150], B=[10, 40, {"close": 9, "adj_close": None}]
    )
    assert ask(signals.signal_forward_returns, daily_history=rows) == [
        ("all", 1, 6, approx(4 / 6), 0.25, 0.5),
        ("all", 5, 1, 0.5, 0.5, 1),
        ("breakout", 1, 1, 0, 0, 0),
    ]


def test_sector_rotation_handles_weeks_without_returns_or_turnover(ask):
    rows = history_rows(A=[10, 20], B=[35, 35], C=[{"close": 1, "volume": -5}])
    tables = {"ticker_sectors": sector_rows(A="steel", B=None, C="gas")}
    rows.append(history_row(9, 7, 10, volume=0))
    assert ask(market_queries.sector_rotation, daily_history=rows, **tables) == [
        (day(0), "gas", 1, None, 0, 0, None, None),
        (day(0), "steel", 1, 1, 3000, 0.3, None, 1),
        (day(0), "unknown", 1, 0, 7000, 0.7, None, 2),
        (day(7), "steel", 1, -0.5, 0, None, 0.3, 1),
    ]


def test_market_breadth_does_not_count_first_rows_or_ties_as_moves(ask):
    rows = history_rows(A=[10, 11, 11], B=[20, 19, 21])
    assert ask(market_queries.market_breadth, daily_history=rows) == [
        (day(0), 2, 0, 0, 0, 0, 0, 0, 0),
        (day(1), 2, 1, 1, 0, 0, 1, 1, 0),
        (day(2), 2, 1, 0, 0, 0, 2, 1, 1),
    ]


def test_trend_transitions_label_first_25_sessions_as_range_and_last_phase_as_ongoing(
    ask,
):
    rows = history_rows(A=range(1, 28), B=[5] * 3, C=range(50, 24, -1))
    tables = {"daily_history": rows, "ticker_sectors": sector_rows(B=None, C="steel")}
    assert ask(market_queries.trend_transitions, **tables) == [
        ("steel", BEARISH, "ongoing", 1, 1, 1, 1),
        ("steel", RANGE, BEARISH, 1, 25, 25, 1),
        ("unknown", BULLISH, "ongoing", 1, 2, 2, 1),
        ("unknown", RANGE, BULLISH, 1, 25, 25, 0.5),
        ("unknown", RANGE, "ongoing", 1, 3, 3, 0.5),
    ]


def test_relative_strength_ties_share_rank_and_do_not_count_as_outperformance(ask):
    base_closes = [10] * 75
    rows = history_rows(
        A=[*base_closes, 20],
        B=[*base_closes, 20],
        C=[*base_closes, 15],
        D=[*base_closes, 5],
        short=base_closes,
    )
    tables = {
        "daily_history": rows,
        "ticker_sectors": sector_rows(A="steel", C="steel"),
    }
    assert ask(market_queries.relative_strength_ranks, **tables) == [
        ("A", day(75), "steel", 1, 1, 1, 0.5),
        ("B", day(75), "unknown", 1, 1, 1, 0.5),
        ("C", day(75), "steel", 0.5, 3, 2, 0.25),
        ("D", day(75), "unknown", -0.5, 4, 2, 0),
    ]


def test_period_bars_allow_weeks_spanning_months_and_ignore_non_positive_values(ask):
    rows = [
        history_row(1, 29, 10, open=0, volume=-1),
        history_row(2, 30, 20),
        history_row(3, 31, 30, high=-1, low=None),
    ]
    assert ask(indicators.period_bars, daily_history=rows) == [
        ("A", "month", day(0), day(30), 20, 21, 9, 20, 100, 2),
        ("A", "month", day(31), day(31), 30, None, None, 30, 100, 1),
        ("A", "week", day(28), day(31), 20, 21, 9, 30, 200, 3),
    ]


def test_single_adj_close_of_any_sign_switches_price_basis(ask):
    unadjusted = [{"close": 5, "adj_close": None}]
    rows = history_rows(
        plain=unadjusted, switch=unadjusted, negative=[{"close": 5, "adj_close": -1}]
    )
    feed = [feed_row(1, 1, 6, ticker="switch"), feed_row(2, 1, 6, ticker="new")]
    assert ask(audits.price_basis_report, daily_history=rows, daily_feed=feed) == [
        ("negative", "adj_close", "adj_close", 1, 0, day(0)),
        ("new", None, "adj_close", 1, 0, day(1)),
        ("plain", "close", "close", 1, 0, day(0)),
        ("switch", "close", "adj_close", 2, 1, day(1)),
    ]


def test_restatements_compare_history_with_latest_rounded_feed_row(ask):
    rows = history_rows(A=[{"close": 10, "volume": None}, 20])
    feed = [feed_row(1, 0, 99), feed_row(2, 0, 10, adj_close=5), feed_row(3, 1, 20.001)]
    feed.append(feed_row(4, 2, 7))
    assert ask(audits.feed_restatements, daily_history=rows, daily_feed=feed) == [
        ("A", day(0), "adj_close", 10, 5, 2),
        ("A", day(0), "volume", None, 100, 2),
    ]


def test_daily_run_replay_appends_backfills_and_switches_price_basis(ask):
    tables = {
        "watchlist_lines": watchlist_rows("A", "B"),
        "daily_history": history_rows(A=[10], B=[{"close": 5, "adj_close": None}]),
        "daily_feed": [
            feed_row(1, 2, 20, fetched_at=june_datetime(23, "23:59")),
            feed_row(2, 3, 30, fetched_at=june_datetime(24, "00:00")),
            feed_row(3, 1, 40, fetched_at=june_datetime(25)),
            feed_row(4, 1, 7, fetched_at=june_datetime(26), ticker="B"),
        ],
    }
    columns = (
        "ticker",
        "run_date",
        "row_count",
        "rows_added",
        "last_date",
        "close",
        "ma200",
    )
    assert [row[2:] for row in ask(runs.daily_run_replay, *columns, **tables)] == [
        (2, 1, day(2), 20, 15),
        (3, 1, day(3), 30, 20),
        (4, 1, day(3), 30, 25),
        (4, 0, day(3), 30, 25),
        *[(1, 0, day(0), 5, 5)] * 3,
        (2, 1, day(1), 7, 7),
    ]


def test_intraday_bars_use_daily_levels_from_strictly_earlier_dates(ask):
    closes = {
        datetime_at(0, "09:00"): 7,
        datetime_at(13, "09:00"): 100,
        datetime_at(20, "09:00"): 104,
        datetime_at(20, "09:15"): 99,
    }
    feed = [feed_row(seq, *item) for seq, item in enumerate(closes.items())]
    tables = {"daily_history": history_rows(A=[100] * 14), "intraday_feed": feed}
    assert [row[2:] for row in ask(sessions.intraday_daily_levels, **tables)] == [
        (7, *[None] * 9),
        (100, day(12), 100, 100, 100, 100, None, 101, None, "inside"),
        (104, day(13), 100, 100, 100, 100, 2, 101, 2, "above"),
        (99, day(13), 100, 100, 100, 100, 2, 101, -0.5, "below"),
    ]


def test_reconciliation_returns_first_matching_verdict(ask):
    bars = [(100, 100), (100.5, 999), (100, 101), (500, 100), (100, 100), (100, 100)]
    tables = {
        "daily_history": history_rows(A=[100, 100, 100, {"close": 100, "high": None}]),
        "daily_feed": [feed_row(1, datetime_at(5, "23:59"), 100)],
        "intraday_feed": [
            feed_row(n, datetime_at(n, "09:00"), close, volume=volume)
            for n, (close, volume) in enumerate(bars)
        ],
    }
    assert ask(sessions.intraday_daily_reconcile, "date", "verdict", **tables) == [
        (day(0), "consistent"),
        (day(1), "outside_range"),
        (day(2), "excess_volume"),
        (day(3), "consistent"),
        (day(4), "no_daily_bar"),
        (day(5), "consistent"),
    ]


def test_recent_history_export_returns_30_sessions_with_indicators_from_full_history(
    ask,
):
    tables = {
        "watchlist_lines": watchlist_rows("A", "A", "B", "absent"),
        "daily_history": history_rows(A=range(1, 32), B=[7], unlisted=[1]),
    }
    rows = ask(
        runs.recent_history_export,
        "ticker",
        "sessions_back",
        "close",
        "ma200",
        **tables,
    )
    assert (rows[0], rows[29:]) == (
        ("A", 0, 31, 16),
        [("A", 29, 2, 1.5), ("B", 0, 7, 7)],
    )


def test_intraday_export_includes_refreshed_and_retained_snapshots(ask):
    snapshot_ts = datetime_at(0, "09:00")
    feed_ts = datetime_at(9, "09:15")
    tables = {
        "watchlist_lines": watchlist_rows("A"),
        "intraday_snapshot": [
            make_bar(5, ticker=ticker, datetime=snapshot_ts, open=None)
            for ticker in "AB"
        ],
        "intraday_feed": [feed_row(1, feed_ts, 10.004)],
    }
    assert ask(runs.intraday_csv_export, **tables) == [
        ("A", feed_ts, 10, 11, 9, 10, 100),
        ("B", snapshot_ts, None, 6, 4, 5, 100),
    ]


def test_late_bars_are_detected_only_against_earlier_valid_deliveries(ask):
    arrivals = [
        (1, 5, 10),
        (1, 2, 10),
        (1, 9, 0),
        (2, 3, 10),
        (2, 2, 10),
        (2, 7, 10),
        (3, 3, 10),
    ]
    arrivals.append((3, 6, 1))
    feed = [
        feed_row(seq, n, close, delivery_id=delivery_id)
        for seq, (delivery_id, n, close) in enumerate(arrivals)
    ]
    assert ask(streams.stream_late_bars, daily_feed=feed) == [
        ("A", day(3), 2, day(5), 2),
        ("A", day(6), 3, day(7), 1),
    ]


def test_intraday_indicators_span_sessions_and_apply_revisions(ask):
    feed = [
        feed_row(1, datetime_at(0, "15:15"), 1),
        feed_row(2, datetime_at(3, "09:00"), 1000),
    ]
    for n, close in enumerate([10000, 10007] + [9968] * 13):
        feed.append(
            feed_row(10 + n, datetime_at((n + 3) // 4, f"09:{n:02}"), close, ticker="B")
        )
    feed.append(feed_row(99, datetime_at(0, "15:15"), 649))
    row_a, row_b = ask(streams.stream_intraday_indicators, intraday_feed=feed)
    assert row_a == ("A", datetime_at(3, "09:00"), 2, 1000, 824.5, 50, 28, 5.6, 22.4)
    assert row_b[:6] == ("B", datetime_at(4, "09:14"), 15, 9968, 9972.73, 70)


def test_breakout_alerts_keep_first_breakout_per_day_despite_revisions(ask):
    bars = [(0, 999), (1, 101), (1, 102), (1, 50), (1, 103), (2, 150), (9, 202)]
    feed = [
        feed_row(seq, datetime_at(n, "09:00"), close)
        for seq, (n, close) in enumerate(bars)
    ]
    tables = {"daily_history": history_rows(A=[100, 200]), "intraday_feed": feed}
    columns = ("date", "close", "week52_high", "level_date", "seq")
    assert ask(streams.stream_breakout_alerts, *columns, **tables) == [
        (day(1), 102, 101, day(0), 2),
        (day(9), 202, 201, day(1), 6),
    ]


def test_feed_health_deduplicates_rows_and_counts_deliveries_per_hourly_window(ask):
    before_boundary = june_datetime(27, "15:59:59")
    at_boundary = june_datetime(27, "16:00")
    feed = [
        *[feed_row(1, 0, 10, fetched_at=before_boundary)] * 2,
        feed_row(2, 1, 0, fetched_at=before_boundary),
        feed_row(3, 2, None, fetched_at=at_boundary),
        feed_row(4, 0, 0.004, fetched_at=at_boundary, delivery_id=2),
    ]
    rows = ask(streams.stream_feed_health, daily_feed=feed, intraday_feed=feed[:1])
    assert [
        (feed_name, hour.astimezone(TOKYO).hour, *counts)
        for feed_name, hour, *counts in rows
    ] == [
        ("daily", 15, 2, 1, 1, 0),
        ("daily", 16, 2, 1, 2, 1),
        ("intraday", 15, 1, 0, 1, 0),
    ]
