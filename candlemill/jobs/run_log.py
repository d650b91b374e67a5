"""Backfill of missed daily runs."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.run_effects import compute_status_per_run
from candlemill.functions.clock import exchange_date
from candlemill.sources.market_data import MarketData
from candlemill.sources.upkeep import fold_small_versions
from candlemill.sources.versioned import VersionedTable

RUN_LOG_SCHEMA = (
    "run_date date, ticker string, row_count bigint, rows_added bigint, last_date date, "
    "close double, ma200 double, rsi14 double, week52_high double"
)
RUNS_PER_WRITE = 20


def replay_runs(
    data: MarketData, output: str, as_of: dt.date, runs_per_write: int = RUNS_PER_WRITE
) -> DataFrame:
    """Log the state of each listed ticker's history as of each fetch date.

    Runs already in the log are skipped. The rest are appended in date order, with one pass and one
    atomic write per batch, so a restart neither misses nor duplicates a run. Each state is rebuilt
    from the seed and the feed, since the history table may already contain later downloads.
    """
    run_log = VersionedTable(data.spark, f"{output}/run_log", RUN_LOG_SCHEMA)
    history = data.seed_history()
    feed = data.daily_feed()
    listed_tickers = data.listed_tickers()
    fetch_dates = feed.select(exchange_date(F.col("fetched_at")).alias("run_date"))
    pending_dates = sorted(
        _collect_run_dates(fetch_dates) - _collect_run_dates(run_log.read())
    )
    for start in range(0, len(pending_dates), runs_per_write):
        batch_dates = pending_dates[start : start + runs_per_write]
        run_log.append(
            compute_status_per_run(history, feed, listed_tickers, as_of, batch_dates)
        )
    fold_small_versions(run_log)
    return run_log.read()


def _collect_run_dates(df: DataFrame) -> set[dt.date]:
    """Collect the distinct run dates to the driver, at most one per calendar day."""
    return {row.run_date for row in df.select("run_date").distinct().collect()}
