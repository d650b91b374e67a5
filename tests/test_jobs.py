"""End-to-end tests for batch jobs: outputs written, data left unchanged, and rerun behaviour."""

import dataclasses
import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlemill.jobs import exports, run_log
from candlemill.plans.catalog import duckdb_sql
from candlemill.sources.versioned import read_table
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.tables import (
    AS_OF,
    TOKYO,
    datetime_at,
    make_bar,
    feed_row,
    watchlist_rows,
    make_market_data,
    history_row,
)

HISTORY_ROWS = [
    history_row(1, 0, 100),
    history_row(2, 2, 0),
    history_row(4, 0, -1, ticker="unlisted"),
    history_row(5, 1, 8, ticker="unlisted"),
    history_row(6, 1, 9, ticker="unlisted"),
    history_row(7, 0, 60, ticker="idle"),
    history_row(8, 0, 0, ticker="void"),
]
FEED_ROWS = [
    feed_row(1, 0, 105),
    feed_row(2, 1, 0.004),
    feed_row(3, 2, 110),
    feed_row(4, 5, 7, ticker="unlisted"),
]


@pytest.fixture
def data(spark, tmp_path):
    watchlist = watchlist_rows("A", "A", "idle", "void", "unknown")
    return make_market_data(
        spark,
        tmp_path,
        watchlist_lines=watchlist,
        daily_history=HISTORY_ROWS,
        daily_feed=FEED_ROWS,
    )


def test_missing_adj_close_column_falls_back_to_close(data):
    path = f"{data.folder}/daily_feed.parquet"
    pq.write_table(pq.read_table(path).drop_columns("adj_close"), path)
    assert collect_rows(data.merged_bars(AS_OF).filter("seq = 3"), "adj_close") == [
        (110,)
    ]


def test_second_export_overwrites_files_and_manifest_excludes_previous_run(
    spark, data, tmp_path, output
):
    exports.export_history(data, output)
    rows = [
        history_row(1, 0, 12_345_678.5, low=0.0004),
        history_row(2, 0, -1, ticker="idle"),
    ]
    manifest = exports.export_history(
        make_market_data(spark, tmp_path / "2", daily_history=rows), output
    )
    assert collect_rows(manifest, "ticker", "row_count", "empty_fields") == [
        ("A", 1, 1)
    ]
    price = "12345678.5"
    assert Path(output, "daily_csv/A.csv").read_text().splitlines()[1:] == [
        f"2024-01-01,{price},12345679.5,0.0004,{price},100,{price},{price},{price},{price},{price},"
        f"50.0,0.0,0.0,0.0,{price},{price},{price},,12345679.5,partial"
    ]


def test_export_snapshot_writes_expected_csv(spark, tmp_path, output):
    bars = [make_bar(12_345_678.5, datetime=datetime_at(0, "09:00"), open=None)]
    exports.export_snapshot(
        make_market_data(spark, tmp_path, intraday_snapshot=bars), output
    )
    assert Path(output, "intraday_csv/A.csv").read_text() == (
        "datetime,open,high,low,close,volume\n"
        "2024-01-01 09:00:00,,12345679.5,12345677.5,12345678.5,100\n"
    )


def test_incremental_replay_processes_each_run_exactly_once(spark, tmp_path, output):
    tables = generate_edge_case_tables(seed=3)
    second_day = dt.datetime(2025, 6, 25, tzinfo=TOKYO)
    first_day_rows = [
        row for row in tables["daily_feed"] if row["fetched_at"] < second_day
    ]
    initial_tables = tables | {"daily_feed": first_day_rows}
    run_log.replay_runs(
        make_market_data(spark, tmp_path / "early", **initial_tables), output, AS_OF
    )
    data = make_market_data(spark, tmp_path / "all", **tables)
    run_log.replay_runs(data, output, AS_OF, runs_per_write=1)
    log = run_log.replay_runs(data, output, AS_OF)
    assert_same_rows(log, run_sql(data.folder, duckdb_sql("daily_run_replay")))
