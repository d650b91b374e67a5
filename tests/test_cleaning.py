"""Tests for validating and merging the watchlist, the daily feed and the 15-minute feed."""

import datetime as dt
import math

import pytest

from candlemill.analytics.revisions import build_bar_versions
from candlemill.operators import daily, intraday
from candlemill.operators.watchlist import parse_watchlist
from tests.comparison import collect_column, collect_rows
from tests.tables import (
    AS_OF,
    datetime_at,
    day,
    feed_row,
    make_input_df,
    watchlist_rows,
    history_row,
)


def test_parse_watchlist_takes_first_token_and_ignores_comments(spark):
    lines = watchlist_rows(
        "# c", "", "B.T # c", "　A.T\xa0extra", "\tC.T#c", " #D.T", "B.T", "b.t,"
    )
    assert collect_rows(
        parse_watchlist(make_input_df(spark, "watchlist_lines", lines))
    ) == [
        ("A.T", 4, 1, 2),
        ("B.T", 3, 2, 1),
        ("C.T", 5, 1, 3),
        ("b.t,", 8, 1, 4),
    ]


@pytest.mark.parametrize("hot_rows", [1, 100])
def test_history_deduplication_keeps_first_valid_row_per_date(spark, hot_rows):
    rows = [
        history_row(3, 0, 13),
        history_row(1, 0, math.nan),
        history_row(2, 0, 12, high=math.inf),
        history_row(4, 1, 0),
    ]
    series_df = daily.stored_series(
        make_input_df(spark, "daily_history", rows), hot_rows
    )
    assert collect_rows(series_df, "date", "close", "high") == [(day(0), 12, None)]


def test_daily_rows_are_validated_before_rounding(spark):
    rows = [
        feed_row(1, 0, 10, high=None),
        feed_row(2, 1, 10, open=0),
        feed_row(3, 2, 2.675, low=-1, adj_close=0, volume=12.9),
        feed_row(4, 3, 0.004, low=0.004, adj_close=None, volume=math.nan),
        feed_row(5, 3, 10),
    ]
    cleaned_df = daily.clean_daily_feed(make_input_df(spark, "daily_feed", rows), AS_OF)
    assert collect_rows(cleaned_df, "seq", "low", "close", "adj_close", "volume") == [
        (3, -1, 2.67, 2.67, 12),
        (4, 0, 0, 0, 0),
    ]


def test_daily_feed_is_limited_to_24_months_in_tokyo_time(spark):
    microsecond = dt.timedelta(microseconds=1)
    start = dt.datetime(2023, 6, 28)
    end = dt.datetime(2025, 6, 28)
    rows = [
        feed_row(n, time, 10)
        for n, time in enumerate([start - microsecond, start, end - microsecond, end])
    ]
    cleaned_df = daily.clean_daily_feed(make_input_df(spark, "daily_feed", rows), AS_OF)
    assert collect_column(cleaned_df, "seq") == [1, 2]


def test_rejected_rows_report_first_failed_rule(spark):
    rows = [
        feed_row(1, -400, None),
        *[feed_row(2, 0, -1, high=math.inf)] * 3,
        feed_row(3, 0, -1, open=0),
        feed_row(4, 1, 10, open=0),
        feed_row(5, 0, 10),
        feed_row(6, 0, 11),
    ]
    rejected_df = daily.get_rejected_rows(
        make_input_df(spark, "daily_feed", rows), AS_OF
    )
    assert collect_rows(rejected_df, "seq", "reason", "copies", "covered", "close") == [
        (1, "out_of_range", 1, False, None),
        (2, "missing_price", 3, True, -1),
        (3, "bad_close", 1, True, -1),
        (4, "bad_open", 1, False, 10),
    ]


@pytest.fixture(scope="module")
def store_and_feed(spark):
    history = [
        history_row(1, 0, 100, open=None),
        history_row(2, 1, 0),
        history_row(3, 3, -1),
        history_row(4, 4, 7),
    ]
    feed = [feed_row(n, n, 105) for n in range(3)] + [
        feed_row(8, 2, 106),
        feed_row(9, 4, 0.004),
    ]
    return make_input_df(spark, "daily_history", history), make_input_df(
        spark, "daily_feed", feed
    )


def test_merge_preserves_valid_stored_rows_and_replaces_invalid_ones(store_and_feed):
    history_df, feed_df = store_and_feed
    merged_df = daily.with_origin(
        daily.merge_feed(history_df, feed_df, AS_OF), history_df
    )
    assert collect_rows(merged_df, "date", "open", "close", "origin") == [
        (day(0), None, 100, "stored"),
        (day(1), 105, 105, "healed"),
        (day(2), 105, 105, "added"),
        (day(4), 7, 7, "stored"),
    ]


def test_upsert_uses_latest_bar_unless_close_rounds_to_zero(store_and_feed):
    history_df, feed_df = store_and_feed
    upserted_df = daily.upsert_bars(
        daily.stored_bars(history_df), daily.normalize_daily_feed(feed_df, AS_OF)
    )
    assert collect_rows(upserted_df, "date", "close", "outcome") == [
        (day(0), 105, "updated"),
        (day(1), 105, "inserted"),
        (day(2), 106, "inserted"),
        (day(4), 7, "kept"),
    ]


def test_intraday_deduplication_keeps_latest_valid_revision(spark):
    rows = [
        feed_row(1, datetime_at(0, "09:00"), 10),
        feed_row(2, 0, 11, ts=None, ts_local=datetime_at(0, "09:00:00.9"), open=0),
        feed_row(3, datetime_at(0, "09:00"), 0),
        feed_row(4, datetime_at(0, "09:15"), math.nextafter(0.005, 0)),
        feed_row(5, datetime_at(0, "09:30"), 0.005),
        feed_row(6, 0, 12, ts=None),
    ]
    bars_df = intraday.clean_intraday_feed(make_input_df(spark, "intraday_feed", rows))
    assert collect_rows(bars_df, "datetime", "open", "close") == [
        (datetime_at(0, "09:00"), None, 11),
        (datetime_at(0, "09:30"), 0.01, 0.01),
    ]


def test_last_five_sessions_are_selected_before_validation(spark):
    valid_delivery = [
        feed_row(n, datetime_at(n, "09:00"), 10, delivery_id=1) for n in range(7)
    ]
    invalid_delivery = [
        feed_row(9 + n, datetime_at(n, "09:00"), 10 if n < 2 else 0, delivery_id=2)
        for n in range(7)
    ]
    null_ts_rows = [feed_row(99, 0, 10, ts=None, ticker="B")]
    feed_df = make_input_df(
        spark, "intraday_feed", valid_delivery + invalid_delivery + null_ts_rows
    )
    assert collect_rows(intraday.newest_deliveries(feed_df)) == [
        ("A", 1, day(2)),
        ("B", None, None),
    ]


@pytest.mark.parametrize("rows_per_task", [5, 1000])
def test_bar_versions_merge_across_feed_chunks(spark, rows_per_task):
    closes = [10] * 9 + [11] + [0] + [11] * 6 + [10] * 3
    rows = [
        feed_row(seq, datetime_at(0, "09:00"), close, low=None)
        for seq, close in enumerate(closes)
    ]
    versions_df = build_bar_versions(
        make_input_df(spark, "intraday_feed", rows + rows[:4]), rows_per_task
    )
    assert collect_rows(versions_df, "version_no", "close", "times_seen") == [
        (1, 10, 9),
        (2, 11, 7),
        (3, 10, 3),
    ]


@pytest.mark.parametrize("rows_per_task", [1, 4, 7])
def test_frequently_revised_bar_has_consecutive_versions_across_chunks(
    spark, rows_per_task
):
    closes = [1, 2, 3, 3, 3, 4, 5, 6, 6, 6, 6, 6, 6, 6, 6, 6, 1, 2, 1, 2, 2, 9]
    start = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
    rows = [
        feed_row(
            n,
            datetime_at(0, "09:00"),
            close,
            fetched_at=start + dt.timedelta(seconds=n),
        )
        for n, close in enumerate(closes)
    ]
    versions_df = build_bar_versions(
        make_input_df(spark, "intraday_feed", rows), rows_per_task
    )
    columns = ("version_no", "second(valid_from)", "second(valid_to)", "times_seen")
    starts = [0, 1, 2, 5, 6, 7, 16, 17, 18, 19, 21]
    assert sorted(versions_df.selectExpr(*columns).collect()) == [
        (version_no, valid_from, valid_to, (valid_to or len(closes)) - valid_from)
        for version_no, (valid_from, valid_to) in enumerate(
            zip(starts, [*starts[1:], None]), start=1
        )
    ]
