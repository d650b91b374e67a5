"""Runs that need no single summary file leave the whole summary to the tasks."""

from pathlib import Path

import pytest

from candlemill.plans import runs, streams
from candlemill.sources.versioned import read_table
from tests.comparison import collect_rows
from tests.tables import AS_OF, day, feed_row, watchlist_rows, make_market_data


@pytest.mark.parametrize(
    "query",
    [
        runs.daily_refresh,
        runs.history_backfill,
        runs.csv_store_refresh,
        streams.stream_daily_refresh,
    ],
)
def test_the_summary_is_written_as_a_table(spark, tmp_path, output, monkeypatch, query):
    feed = [feed_row(n, n, 10 * n) for n in range(1, 5)] + [
        feed_row(5, 1, 5, ticker="B")
    ]
    data = make_market_data(
        spark,
        tmp_path / "data",
        watchlist_lines=watchlist_rows("A", "B"),
        daily_feed=feed,
    )
    monkeypatch.setattr(f"{query.__module__}.scratch_folder", lambda _: output)
    assert query(spark, data.folder, AS_OF).count() == 5
    summary = collect_rows(
        read_table(spark, f"{output}/summary_state"), "ticker", "date", "close"
    )
    assert summary == [
        ("A", day(2), 20),
        ("A", day(3), 30),
        ("A", day(4), 40),
        ("B", day(1), 5),
    ]
    assert not (Path(output) / "latest_summary.csv").exists()
