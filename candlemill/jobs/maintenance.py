"""Compaction and cleanup of the tables written by the other jobs."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import day_start, exchange_date
from candlemill.jobs.history import extend_history
from candlemill.jobs.intraday import replace_changed_snapshots, seed_snapshot
from candlemill.operators import daily, intraday
from candlemill.operators.indicators import enrich_for_store
from candlemill.operators.joins import build_key_filter
from candlemill.session import materialize
from candlemill.sources.filesystem import list_names
from candlemill.sources.market_data import MarketData, history_table, snapshot_table
from candlemill.sources.upkeep import fold_small_versions, keep_up
from candlemill.sources.versioned import VersionedTable, compact_table, open_table

STORE_AUDIT_SCHEMA = (
    "store string, run_date date, tickers bigint, live_rows bigint, close_sum double, "
    "rows_on_disk bigint, bytes_on_disk bigint"
)

_log = logging.getLogger(__name__)


def compact_tables(data: MarketData, output: str) -> list[str]:
    """Compact each table into a single version. Safe to run while a stream is writing."""
    table_names = sorted(list_names(data.spark, output))
    compacted = [
        name for name in table_names if compact_table(data.spark, f"{output}/{name}")
    ]
    _log.info("compacted %s", ", ".join(compacted) or "nothing")
    return compacted


def list_obsolete(data: MarketData, output: str) -> list[str]:
    """List version folders left by earlier processes that no table references any longer."""
    table_names = sorted(list_names(data.spark, output))
    tables = filter(
        None, (open_table(data.spark, f"{output}/{name}") for name in table_names)
    )
    paths = [path for table in tables for path in table.obsolete_versions()]
    _log.info(
        "%d obsolete versions%s", len(paths), "".join(f"\n{path}" for path in paths)
    )
    return paths


def run_with_upkeep(data: MarketData, output: str, as_of: dt.date) -> DataFrame:
    """Apply each day's downloads to both stores, reclaiming disk space after every run.

    The ``store_account`` audit table gets one row per store and run, with live data statistics and
    disk usage, which is at most twice the live data. Runs already recorded there are skipped, and
    repeating a run after an interruption writes nothing. Obsolete files from earlier processes are
    counted but not deleted; see :func:`list_obsolete`.
    """
    audit_table = VersionedTable(
        data.spark, f"{output}/store_account", STORE_AUDIT_SCHEMA, ["store"]
    )
    _apply_history_runs(data, history_table(data.spark, output), audit_table, as_of)
    _apply_snapshot_runs(data, snapshot_table(data.spark, output), audit_table)
    return audit_table.read()


def _apply_history_runs(
    data: MarketData, table: VersionedTable, audit_table: VersionedTable, as_of: dt.date
) -> None:
    if not table.exists():
        table.replace(enrich_for_store(daily.stored_bars(data.seed_history())))
    feed = data.daily_feed()
    listed_tickers = data.listed_tickers()
    for run_date in _get_pending_run_dates(feed, audit_table, "history"):
        updates = _filter_fetched_on(feed, run_date)
        extend_history(
            table,
            build_key_filter(updates, among=listed_tickers),
            updates,
            as_of,
            is_share=True,
        )
        _finalize_run(table, audit_table, "history", run_date)


def _apply_snapshot_runs(
    data: MarketData, table: VersionedTable, audit_table: VersionedTable
) -> None:
    seed_snapshot(data, table)
    feed = data.intraday_feed()
    listed_tickers = data.listed_tickers()
    for run_date in _get_pending_run_dates(feed, audit_table, "snapshot"):
        affected_tickers = build_key_filter(
            _filter_fetched_on(feed, run_date), among=listed_tickers
        )
        feed_to_date = _filter_fetched_through(feed, run_date)
        deliveries = materialize(
            affected_tickers.keep(feed_to_date, intraday.newest_deliveries)
        )
        bars = materialize(intraday.snapshot_bars(feed_to_date, deliveries))
        replace_changed_snapshots(table, bars, affected_tickers)
        _finalize_run(table, audit_table, "snapshot", run_date)


def _finalize_run(
    table: VersionedTable,
    audit_table: VersionedTable,
    store_name: str,
    run_date: dt.date,
) -> None:
    keep_up(table)
    rows_on_disk, bytes_on_disk = table.disk_usage()
    run_metadata = {
        "store": store_name,
        "run_date": run_date,
        "rows_on_disk": rows_on_disk,
        "bytes_on_disk": bytes_on_disk,
    }
    live_stats = table.read().agg(
        F.count_distinct("ticker").alias("tickers"),
        F.count("*").alias("live_rows"),
        F.coalesce(F.sum("close"), F.lit(0.0)).alias("close_sum"),
    )
    audit_table.append(
        live_stats.withColumns(
            {name: F.lit(value) for name, value in run_metadata.items()}
        )
    )
    fold_small_versions(audit_table)
    audit_table.reclaim()


def _get_pending_run_dates(
    feed: DataFrame, audit_table: VersionedTable, store_name: str
) -> list[dt.date]:
    """Return the fetch dates not yet in the audit table, at most one per calendar day."""
    completed_dates = (
        audit_table.read().filter(F.col("store") == store_name).select("run_date")
    )
    fetch_dates = feed.select(exchange_date(F.col("fetched_at"))).distinct()
    return sorted(
        {day for (day,) in fetch_dates.collect()}
        - {day for (day,) in completed_dates.collect()}
    )


def _filter_fetched_through(feed: DataFrame, run_date: dt.date) -> DataFrame:
    return feed.filter(F.col("fetched_at") < day_start(F.date_add(F.lit(run_date), 1)))


def _filter_fetched_on(feed: DataFrame, run_date: dt.date) -> DataFrame:
    return _filter_fetched_through(feed, run_date).filter(
        F.col("fetched_at") >= day_start(F.lit(run_date))
    )
