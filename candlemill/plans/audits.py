"""Read-only queries on the inputs: profiling, data quality checks and dry runs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.analytics import bars, quality, run_effects, sketches
from candlemill.jobs.intraday import preview_coverage
from candlemill.operators import daily
from candlemill.operators.watchlist import parse_watchlist
from candlemill.plans.defaults import AS_OF
from candlemill.sources.csv_import import find_unreadable_files
from candlemill.sources.market_data import MarketData


def watchlist_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watchlist tickers, numbered in order of first appearance."""
    return parse_watchlist(MarketData(spark, folder).watchlist_lines())


def daily_feed_clean(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return one valid, rounded feed bar per ticker and trading day for the last two years."""
    return daily.clean_daily_feed(MarketData(spark, folder).daily_feed(), as_of)


def feed_restatements(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Find stored values that the source has since restated. The daily run ignores restatements."""
    data = MarketData(spark, folder)
    stored_df = daily.stored_bars(data.daily_history())
    return daily.diff_restated_values(
        stored_df, daily.normalize_daily_feed(data.daily_feed(), as_of)
    )


def price_basis_report(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Report the price basis of each ticker's indicators before and after the merge."""
    return quality.summarize_price_basis_changes(
        MarketData(spark, folder).merged_bars(as_of)
    )


def refresh_change_feed(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the enriched rows that the daily run would insert or update."""
    data = MarketData(spark, folder)
    return run_effects.find_changed_rows(data.merged_bars(as_of, data.listed_tickers()))


def adjustment_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect splits and dividends in each ticker's latest download."""
    return bars.detect_corporate_actions(MarketData(spark, folder).daily_feed())


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing trading days in each ticker's history."""
    return quality.find_gaps(MarketData(spark, folder).daily_history())


def history_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows with each type of data quality issue, per ticker."""
    return quality.count_quality_issues(MarketData(spark, folder).daily_history())


def history_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """List the per-ticker CSV files that cannot be imported, with the rejection reason."""
    return find_unreadable_files(MarketData(spark, folder).history_files()).drop(
        "csv_text"
    )


def ingest_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which watchlist tickers the intraday run would refresh, with bar counts."""
    return preview_coverage(MarketData(spark, folder))


def approx_feed_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct ticker and bar counts in the daily feed, per day and overall."""
    return sketches.estimate_distinct_counts(MarketData(spark, folder).daily_feed())


def approx_heavy_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickers that account for at least 1% of a feed's rows."""
    data = MarketData(spark, folder)

    def find_feed_heavy_hitters(feed_name: str, feed: DataFrame) -> DataFrame:
        return sketches.find_heavy_hitters(feed).select(
            F.lit(feed_name).alias("feed"), "*"
        )

    return find_feed_heavy_hitters("daily", data.daily_feed()).union(
        find_feed_heavy_hitters("intraday", data.intraday_feed())
    )
