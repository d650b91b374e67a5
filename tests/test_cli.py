"""Tests for the CLI, run against the shared test SparkSession."""

import re
from pathlib import Path

import pytest

from candlemill import cli
from candlemill.plans.catalog import named_queries
from candlemill.sources.versioned import read_table
from tests.comparison import collect_rows
from tests.tables import (
    datetime_at,
    feed_row,
    watchlist_rows,
    make_market_data,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    feed = [feed_row(1, 1, 20), feed_row(2, 2, 30), feed_row(3, 1, 5, ticker="B")]
    data = make_market_data(
        spark, tmp_path / "data", watchlist_lines=watchlist_rows("B"), daily_feed=feed
    )
    return lambda *args: cli.main([*map(str, args), "--data", data.folder])


def test_summary_table_flag_writes_summary_as_table(run, output):
    run("run", "daily", "--output", output, "--as-of", "2024-01-02", "--summary-table")
    assert [path.name for path in Path(output).glob("*summary*")] == ["summary_state"]


def test_backfill_from_flat_files_respects_as_of_date(run, tmp_path, output):
    (tmp_path / "tickers.txt").write_text("A # the only one\n")
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/A.csv").write_text("date,close,adj_close\n2024-01-01,10,10\n")
    input_args = [
        "--watchlist",
        tmp_path / "tickers.txt",
        "--csv-folder",
        tmp_path / "csv",
    ]
    run("run", "backfill", "--output", output, "--as-of", "2024-01-02", *input_args)
    lines = (
        (Path(output) / "latest_summary.csv").read_text(encoding="utf-8").splitlines()
    )
    assert [line.split(",")[:5] for line in lines] == [
        ["ticker", "date", "close", "change", "change_pct"],
        ["A", "2024-01-01", "10.0", "0.0", "0.0"],
        ["A", "2024-01-02", "20.0", "10.0", "100.0"],
    ]


def test_stream_processes_available_files_in_landing_folder(
    spark, run, tmp_path, output
):
    rows = [
        feed_row(1, datetime_at(0, "09:00"), 10),
        feed_row(2, datetime_at(0, "09:15"), 12),
    ]
    write_table(
        tmp_path / "landing/intraday_feed/monday/1.parquet", "intraday_feed", rows
    )
    run("stream", "session-bars", "--output", output, "--landing", tmp_path / "landing")
    output_df = read_table(spark, f"{output}/session_bars")
    assert collect_rows(output_df, "open", "close", "bars") == [(10, 12, 2)]


def test_query_prints_results_or_writes_parquet(spark, run, output, capsys):
    run("query", "watchlist_parse")
    assert "first_line_no" in capsys.readouterr().out
    run("query", "daily_feed_clean", "--as-of", "2024-01-02", "--output", output)
    assert collect_rows(spark.read.parquet(output), "close") == [(5,), (20,)]


@pytest.mark.parametrize("command", ["run", "stream", "query"])
def test_help_describes_every_listed_name(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    help_lines = capsys.readouterr().out.split("names:\n")[1].splitlines()
    assert len(help_lines) >= 7 and all(len(line.split()) > 3 for line in help_lines)


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == sorted(
        named_queries()
    )
