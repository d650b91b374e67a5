"""Scheduled jobs and exports. Each query returns the data it wrote."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.clock import day_start
from candlemill.jobs import (
    data_folder,
    exports,
    history,
    intraday,
    maintenance,
    run_log,
)
from candlemill.plans.defaults import AS_OF
from candlemill.sources.filesystem import scratch_folder
from candlemill.sources.market_data import MarketData


def daily_refresh(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Run the daily refresh and return the watchlist tickers' history with all indicators."""
    data = MarketData(spark, folder)
    output_path = scratch_folder(spark)
    return history.refresh_history(data, output_path, as_of, summary_table=True)


def daily_summary_publish(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Publish the summary file with each watchlist ticker's last three sessions."""
    return history.publish_summary(
        MarketData(spark, folder), scratch_folder(spark), as_of
    )


def history_backfill(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Backfill dates missing from the per-ticker CSV files over the last two years."""
    data = MarketData(spark, folder)
    output_path = scratch_folder(spark)
    return history.backfill_history(data, output_path, as_of, summary_table=True)


def history_merge(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Run an insert-only merge for all tickers, marking each bar as stored, healed or added."""
    return history.merge_history(
        MarketData(spark, folder), scratch_folder(spark), as_of
    )


def history_restate_upsert(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Upsert the latest downloaded bars into the stored history for all tickers."""
    return history.restate_history(
        MarketData(spark, folder), scratch_folder(spark), as_of
    )


def history_rebase(spark: SparkSession, folder: str) -> DataFrame:
    """Rebase each ticker's full enriched history to the adjustment basis of its latest download."""
    return history.rebase_history(MarketData(spark, folder), scratch_folder(spark))


def store_upkeep(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Report both stores' contents and on-disk state after each daily run and its maintenance."""
    return maintenance.run_with_upkeep(
        MarketData(spark, folder), scratch_folder(spark), as_of
    )


def daily_feed_quarantine(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Quarantine the daily feed rows that fail validation, with the rejection reason."""
    rejected_df = history.quarantine_feed(
        MarketData(spark, folder), scratch_folder(spark), as_of
    )
    return rejected_df.select(
        "seq", "ticker", "delivery_id", "date", "reason", "copies", "covered"
    )


def daily_run_replay(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Replay each day's downloads and log the resulting history status per watchlist ticker."""
    return run_log.replay_runs(MarketData(spark, folder), scratch_folder(spark), as_of)


def history_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the per-ticker CSV files into one typed table."""
    return history.import_history(MarketData(spark, folder), scratch_folder(spark))


def history_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export one enriched CSV file per ticker and return the manifest."""
    return exports.export_history(MarketData(spark, folder), scratch_folder(spark))


def csv_store_refresh(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Refresh the CSV store in two batches: downloads before ``as_of``, then on or after it."""
    data = MarketData(spark, folder)
    store_path = f"{scratch_folder(spark)}/store"
    data_folder.unpack_files(data.history_files(), store_path)
    tickers_df = data.listed_tickers()
    feed_df = data.daily_feed()
    is_before_as_of = F.col("fetched_at") < day_start(F.lit(as_of))
    for batch_df in (feed_df.filter(is_before_as_of), feed_df.filter(~is_before_as_of)):
        data_folder.refresh_store(
            store_path, tickers_df, batch_df, as_of, summary_table=True
        )
    return data_folder.read_store(spark, store_path)


def data_folder_publish(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Publish the daily files, 15-minute files and summary, and return every line written."""
    return data_folder.publish_folder(
        MarketData(spark, folder), scratch_folder(spark), as_of
    )


def recent_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each watchlist ticker's last 30 sessions."""
    return exports.export_recent(MarketData(spark, folder), scratch_folder(spark))


def intraday_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the 15-minute snapshot, marking each bar as fetched or kept."""
    return intraday.refresh_snapshot(MarketData(spark, folder), scratch_folder(spark))


def intraday_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the 15-minute snapshot, export one CSV file per ticker and read the files back."""
    data = MarketData(spark, folder)
    output_path = scratch_folder(spark)
    intraday.refresh_snapshot(data, output_path)
    return exports.export_snapshot(data, output_path)


def intraday_feed_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the latest valid revision of each 15-minute bar, in Tokyo time."""
    return intraday.archive_bars(MarketData(spark, folder), scratch_folder(spark))


def intraday_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every version of each 15-minute bar with its validity interval."""
    return intraday.archive_versions(MarketData(spark, folder), scratch_folder(spark))
