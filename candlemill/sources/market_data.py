"""Readers for the pipeline's input tables."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.operators.daily import merge_feed, stored_series
from candlemill.operators.intraday import clean_intraday_feed
from candlemill.operators.joins import KeyFilter
from candlemill.operators.watchlist import extract_watchlist_entries
from candlemill.sources.csv_import import read_csv_folder
from candlemill.sources.parquet import read_parquet, require_columns
from candlemill.sources.text import DEFAULT_TICKERS, read_watchlist_file
from candlemill.sources.versioned import VersionedTable


def history_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned daily history table under the ``output`` folder."""
    return VersionedTable(spark, f"{output}/history", schemas.HISTORY_TABLE)


def snapshot_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned 15-minute snapshot table under the ``output`` folder."""
    return VersionedTable(spark, f"{output}/intraday_snapshot", schemas.SNAPSHOT_TABLE)


@dataclass(frozen=True)
class MarketData:
    """Reader for a folder with one ``<table>.parquet`` per input, each with an explicit schema.

    Set ``watchlist_file`` or ``csv_folder`` to read the watchlist or the manually maintained CSV store
    from plain files instead. ``new_store`` treats stored tables as empty for an initial load;
    otherwise a missing table is an error, so that a wrong path is not mistaken for an empty history.
    """

    spark: SparkSession
    folder: str
    watchlist_file: str | None = None
    default_tickers: Sequence[str] = DEFAULT_TICKERS
    csv_folder: str | None = None
    new_store: bool = False

    def watchlist_lines(self) -> DataFrame:
        """Read the watchlist text, one row per line."""
        if self.watchlist_file:
            return read_watchlist_file(
                self.spark, self.watchlist_file, self.default_tickers
            )
        return self._read("watchlist_lines", schemas.WATCHLIST_LINES)

    def watchlist_tickers(self) -> DataFrame:
        """Extract the ticker from each watchlist line that contains one."""
        if self.watchlist_file:
            path = self.watchlist_file
            default_tickers = self.default_tickers
            lines = read_watchlist_file(
                self.spark, path, default_tickers, numbered=False
            )
        else:
            lines = self.watchlist_lines()
        return extract_watchlist_entries(lines).select("ticker")

    def listed_tickers(self) -> KeyFilter:
        """Return a key filter for the watchlist tickers."""
        return KeyFilter(self.watchlist_tickers())

    def ticker_sectors(self) -> DataFrame:
        """Read the ticker-to-sector lookup table."""
        return self._read("ticker_sectors", schemas.TICKER_SECTORS)

    def daily_history(self) -> DataFrame:
        """Read the raw daily history, including invalid and duplicate rows.

        If this folder is also the pipeline's output folder, read its versioned history table.
        """
        table = history_table(self.spark, self.folder)
        if table.exists():
            return table.read()
        return self._read_stored("daily_history", schemas.DAILY_HISTORY)

    def seed_history(self) -> DataFrame:
        """Read the seed history that predates the first run.

        Fail if required columns are missing, since every row would otherwise be treated as invalid.
        """
        if not self.new_store:
            require_columns(
                self.spark, self._path("daily_history"), ["ticker", "date", "close"]
            )
        return self._read_stored("daily_history", schemas.DAILY_HISTORY)

    def current_history(self, output: str) -> DataFrame:
        """Read the history table under ``output``, or the seed history if it does not exist yet."""
        table = history_table(self.spark, output)
        return table.read() if table.exists() else self.seed_history()

    def daily_series(self) -> DataFrame:
        """Return the valid stored bars, deduplicated by ticker and date."""
        return stored_series(self.daily_history())

    def history_files(self) -> DataFrame:
        """Read the manually maintained CSV store, one row per file."""
        if self.csv_folder:
            return read_csv_folder(self.spark, self.csv_folder)
        return self._read_stored("history_files", schemas.HISTORY_FILES)

    def feed(self, name: str) -> DataFrame:
        """Read all landed downloads of ``daily_feed`` or ``intraday_feed``."""
        return self._read(name, schemas.FEED_SCHEMAS[name])

    def daily_feed(self) -> DataFrame:
        """Read all landed downloads of daily bars."""
        return self.feed("daily_feed")

    def merged_bars(
        self, as_of: dt.date, ticker_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Merge new dates from the daily feed into the stored series, optionally filtered by ticker."""
        return merge_feed(self.daily_history(), self.daily_feed(), as_of, ticker_filter)

    def intraday_feed(self) -> DataFrame:
        """Read all landed downloads of 15-minute bars."""
        return self.feed("intraday_feed")

    def intraday_bars(self) -> DataFrame:
        """Return the latest valid revision of each 15-minute bar in the feed."""
        return clean_intraday_feed(self.intraday_feed())

    def intraday_snapshot(self) -> DataFrame:
        """Read the stored 15-minute bars."""
        return self._read_stored("intraday_snapshot", schemas.INTRADAY_BAR)

    def _read_stored(self, table: str, schema: str) -> DataFrame:
        return (
            schemas.empty_dataframe(self.spark, schema)
            if self.new_store
            else self._read(table, schema)
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_parquet(self.spark, schema, self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
