"""Feed cleaning, revision deduplication and per-ticker snapshot selection for 15-minute bars."""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.clock import exchange_date, exchange_time, whole_seconds
from candlemill.functions.numeric import is_positive, round_price, whole_number
from candlemill.operators.dedupe import first_per_key
from candlemill.operators.joins import broadcast_if_small
from candlemill.schemas import OHLC, OHLCV

BAR_KEY = ["ticker", "datetime"]
SNAPSHOT_SESSIONS = 5

# The smallest double that rounds up to one cent.
_MIN_CLOSE = 0.005


def session_date() -> Column:
    """Return the Tokyo date of a feed row, or null if it has no timestamp."""
    return F.coalesce(exchange_date(F.col("ts")), F.col("ts_local").cast("date"))


def get_valid_revisions(feed: DataFrame) -> DataFrame:
    """Return the normalized feed rows that have a timestamp and a close of at least one cent."""
    return normalize_revisions(feed.filter(_has_valid_close()))


def normalize_revisions(feed: DataFrame) -> DataFrame:
    """Drop feed rows without a timestamp, convert to Tokyo time and round prices.

    Naive timestamps are assumed to be in Tokyo time already. Invalid prices become null.
    """
    has_timestamp = F.col("ts").isNotNull() | F.col("ts_local").isNotNull()
    return feed.filter(has_timestamp).select(
        "ticker", *_normalized_columns(), "seq", "delivery_id", "fetched_at"
    )


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Deduplicate by ticker and bar time, keeping the revision that arrived last."""
    return first_per_key(revisions_df, BAR_KEY, F.desc("seq"))


def clean_intraday_feed(feed: DataFrame) -> DataFrame:
    """Return each bar's latest valid revision across deliveries, with its ``date`` and ``seq``."""
    return get_latest_revisions(
        get_valid_revisions(feed).drop("delivery_id", "fetched_at")
    )


def newest_deliveries(feed: DataFrame, sessions: int = SNAPSHOT_SESSIONS) -> DataFrame:
    """Return each ticker's latest delivery that has a valid bar in its last ``sessions`` dates.

    ``first_date`` is the start date of the snapshot. Both it and ``delivery_id`` are null if no
    delivery qualifies. Only one row per delivery and date is shuffled.
    """
    days_df = feed.groupBy("ticker", "delivery_id", session_date().alias("date")).agg(
        F.bool_or(_has_valid_close()).alias("has_valid_bar")
    )
    recency_window = Window.partitionBy("ticker", "delivery_id").orderBy(
        F.desc_nulls_last("date")
    )
    is_eligible = F.col("has_valid_bar") & (
        F.row_number().over(recency_window) <= sessions
    )
    deliveries_df = (
        days_df.withColumn("date", F.when(is_eligible, F.col("date")))
        .groupBy("ticker", "delivery_id")
        .agg(F.min("date").alias("first_date"))
    )
    eligible_id = F.when(F.col("first_date").isNotNull(), F.col("delivery_id"))
    return deliveries_df.groupBy("ticker").agg(
        F.max(eligible_id).alias("delivery_id"),
        F.max_by("first_date", eligible_id).alias("first_date"),
    )


def snapshot_bars(feed: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return the cleaned bars of the selected deliveries, with their ``delivery_id``.

    ``deliveries_df`` is a materialized subset of the output of :func:`newest_deliveries`.
    """
    selected_df = get_valid_revisions(feed).join(
        broadcast_if_small(deliveries_df), ["ticker", "delivery_id"]
    )
    bars_df = get_latest_revisions(
        selected_df.filter(F.col("date") >= F.col("first_date"))
    )
    return bars_df.select(*BAR_KEY, *OHLCV, "delivery_id")


def coverage_report(
    listed_df: DataFrame, deliveries_df: DataFrame, saved_df: DataFrame
) -> DataFrame:
    """Report the number of bars saved for each listed ticker, or the reason none were saved."""
    counts_df = saved_df.groupBy("ticker").agg(F.count("*").alias("rows_saved"))
    outcome = (
        F.when(F.col("rows_saved") > 0, "saved")
        .when(F.col("has_feed"), "no_valid_rows")
        .otherwise("no_feed")
    )
    return (
        listed_df.select("ticker")
        .distinct()
        .join(deliveries_df.withColumn("has_feed", F.lit(True)), "ticker", "left")
        .join(counts_df, "ticker", "left")
        .fillna({"rows_saved": 0})
        .select("ticker", "delivery_id", "rows_saved", outcome.alias("outcome"))
    )


def summarize_coverage(report_df: DataFrame) -> dict[str, int]:
    """Count the saved and listed tickers in a coverage report."""
    saved_count = F.count_if(F.col("outcome") == "saved").alias("tickers_saved")
    return (
        report_df.agg(saved_count, F.count("*").alias("tickers_listed"))
        .first()
        .asDict()
    )


@functools.cache
def _normalized_columns() -> tuple[Column, ...]:
    bar_time = F.coalesce(exchange_time(F.col("ts")), whole_seconds(F.col("ts_local")))
    return (
        bar_time.alias("datetime"),
        session_date().alias("date"),
        *(
            F.when(is_positive(F.col(name)), round_price(F.col(name))).alias(name)
            for name in OHLC
        ),
        F.coalesce(whole_number(F.col("volume")), F.lit(0)).alias("volume"),
    )


def _has_valid_close() -> Column:
    return is_positive(F.col("close")) & (F.col("close") >= _MIN_CLOSE)
