"""Tests for readers and writers: round trips, malformed files and interrupted writes."""

import csv
import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from candlemill.operators.daily import stored_bars
from candlemill.operators.joins import KeyFilter
from candlemill.operators.watchlist import extract_watchlist_entries
from candlemill.sources import listing, versioned
from candlemill.sources.csv_import import (
    parse_lines,
    read_csv_folder,
    find_unreadable_files,
)
from candlemill.sources.text import DEFAULT_TICKERS, read_watchlist_file
from candlemill.sources.versioned import VersionedTable, compact_table, read_table
from tests.comparison import collect_rows
from tests.tables import day

SCHEMA = "ticker string, n bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_watchlist_reader_preserves_line_numbers(spark, tmp_path):
    path = tmp_path / "tickers.txt"
    path.write_bytes("﻿B.T # 商事\r\n\r\n# note\nA.T".encode())
    assert collect_rows(
        extract_watchlist_entries(read_watchlist_file(spark, str(path)))
    ) == [
        (1, "B.T"),
        (4, "A.T"),
    ]


def test_watchlist_falls_back_to_defaults_only_when_file_is_missing(spark, tmp_path):
    path = tmp_path / "tickers.txt"
    assert read_watchlist_file(spark, str(path)).count() == len(DEFAULT_TICKERS)
    assert collect_rows(read_watchlist_file(spark, str(path), ["X", "Y"])) == [
        (1, "X"),
        (2, "Y"),
    ]
    path.touch()
    assert read_watchlist_file(spark, str(path)).isEmpty()


def test_csv_import_uses_per_file_headers(spark, tmp_path):
    # Synthetic files, most of them deliberately malformed.
    files = {
        "A B.T.csv": b"\xef\xbb\xbf\r\nclose,memo,date,close\r\n0,,2024-01-01\r\n"
        b'5,"a, b",2024-01-01,6\r\n7,,2024-01-01\r\nclose,memo,date\r\n"8",,2024-01-02',
        "7.csv": b"date,close,volume\n2024-01-01, 1.005 ,100.9\n2024-01-02\n",
        "wide.csv": b"date,close\n2024-01-01,1\n2024-01-02,1,2\n",
        "binary.csv": b"date,close\n2024-01-01,1\xff\n",
        "page.csv": b"<p>try again</p>",
        "empty.csv": b"",
        "_hidden.csv": b"",
        "old.csv.bak": b"date,close\n2024-01-01,1\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    files_df = read_csv_folder(spark, str(tmp_path))
    bars = stored_bars(parse_lines(files_df, find_unreadable_files(files_df)))
    assert collect_rows(bars, "ticker", "date", "close", "volume", "open") == [
        ("7", day(0), 1.005, 100, None),
        ("A B.T", day(0), 5, None, None),
        ("A B.T", day(1), 8, None, None),
    ]
    assert collect_rows(find_unreadable_files(files_df), "ticker", "reason") == [
        ("binary", "no_text"),
        ("empty", "no_text"),
        ("page", "no_date_column"),
        ("wide", "too_many_fields"),
    ]


def test_parses_ticker_from_partition_path_and_reports_conflicting_files(
    spark, tmp_path
):
    for name in ("ticker=a%2Fb+/part-0.csv", "ticker=B/part-0.csv", "B.csv", "5%+.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("date,close\n2024-01-01,1\n")
    files_df = read_csv_folder(spark, str(tmp_path))
    assert (
        collect_rows(find_unreadable_files(files_df), "ticker", "reason")
        == [("B", "several_files")] * 2
    )
    assert collect_rows(
        parse_lines(files_df, find_unreadable_files(files_df)), "ticker"
    ) == [("5%+",), ("a/b+",)]


def test_upsert_replaces_all_rows_for_matching_keys_and_writes_only_changes(
    spark, rows, output
):
    table = VersionedTable(spark, output, SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    initial_snapshot = table.replace(rows(("A", 1), ("A", 2), ("B", 3)))
    assert collect_rows(table.upsert(rows(("A", 4), ("C", 5)))) == [("A", 4), ("C", 5)]
    table.insert_new(rows(("A", 6), ("D", 7)))
    assert collect_rows(spark.read.parquet(str(max(Path(output).iterdir())))) == [
        ("D", 7)
    ]
    assert collect_rows(table.read(KeyFilter(rows(("A", 0)).select("ticker")))) == [
        ("A", 4)
    ]
    assert collect_rows(table.read()) == [("A", 4), ("B", 3), ("C", 5), ("D", 7)]
    assert collect_rows(read_table(spark, output)) == collect_rows(table.read())
    assert collect_rows(initial_snapshot) == [("A", 1), ("A", 2), ("B", 3)]


def test_failed_write_leaves_previous_version_readable(spark, rows, output):
    table = VersionedTable(spark, output, SCHEMA)
    table.replace(rows(("A", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(table.read().withColumn("n", F.raise_error("stopped")))
    assert collect_rows(table.read()) == [("A", 1)]
    table.replace(table.read().withColumn("n", F.col("n") + 1))
    assert collect_rows(table.read()) == [("A", 2)]


def test_compaction_merges_small_versions_without_deleting_them(spark, rows, output):
    table = VersionedTable(spark, output, SCHEMA)
    for n, ticker in enumerate("ABAC"):
        table.upsert(rows((ticker, n)))
        if n == 2:
            assert compact_table(spark, output) and not compact_table(spark, output)
    assert collect_rows(table.read()) == [("A", 2), ("B", 1), ("C", 3)]
    obsolete_paths = [Path(path) for path in table.obsolete_versions()]
    assert [int(path.name.split("-")[0]) for path in obsolete_paths] == [1, 2, 3]
    assert all(path.exists() for path in obsolete_paths)


def test_compaction_preserves_concurrent_write(spark, rows, output, monkeypatch):
    table = VersionedTable(spark, output, SCHEMA)
    original_write = versioned.write_parquet
    for n, ticker in enumerate("AB"):
        table.upsert(rows((ticker, n)))

    def write_with_concurrent_upsert(compacted_df, path, **options):
        monkeypatch.undo()
        table.upsert(rows(("A", 9)))
        original_write(compacted_df, path, **options)

    monkeypatch.setattr(versioned, "write_parquet", write_with_concurrent_upsert)
    assert compact_table(spark, output)
    assert collect_rows(table.read()) == [("A", 9), ("B", 1)]


def test_distributed_listing_finds_nested_and_empty_files_and_reads_in_batches(
    spark, tmp_path, monkeypatch
):
    files = {"a": b"1", "empty": b"", "x/b c": b"22", "x/y/%41": b"333", "z/d": b"4"}
    for name, content in (files | {"_staging/e": b"5", "x/.e": b"6"}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr(listing, "_BYTES_PER_BATCH", 2)
    assert collect_rows(listing.list_files(spark, str(tmp_path))) == [
        ("a", 1),
        ("empty", 0),
    ]
    files_df = listing.with_content(
        listing.list_files(spark, str(tmp_path), True), str(tmp_path)
    )
    assert dict(collect_rows(files_df, "path", "content")) == files
    with pytest.raises(FileNotFoundError):
        listing.list_files(spark, str(tmp_path / "missing"))
