"""Validation of stored and fetched daily bars, and merging of the feed into the history."""

import datetime as dt
import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import day_start, exchange_date
from candlemill.functions.numeric import (
    finite,
    is_finite,
    is_positive,
    positive,
    round_price,
    whole_number,
)
from candlemill.operators.dedupe import first_per_key, max_group_size
from candlemill.operators.joins import KeyFilter, broadcast_if_small
from candlemill.schemas import BAR_VALUES, DAILY_BAR, OHLC, conform_to_schema
from candlemill.session import materialize

BAR_KEY = ["ticker", "date"]
BAR_COLUMNS = [*BAR_KEY, *BAR_VALUES]
# Lookback window, ending on the as-of date, within which feed rows are trusted.
FEED_MONTHS = 24
# A ticker with more stored rows than this (about forty years of sessions) is treated as a hot key.
HOT_TICKER_ROWS = 10_000


def has_valid_close() -> Column:
    """Check whether a stored row has a valid close. Its other values may be missing."""
    return is_positive(F.col("close"))


def is_valid_or_from_feed() -> Column:
    """Check whether a stored row is valid or came from the feed, where its close may round to 0."""
    return has_valid_close() | F.col("seq").isNotNull()


def stored_bars(history: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the history by ticker and date, keeping the first row with a valid close."""
    deduplicated = first_per_key(history.filter(has_valid_close()), BAR_KEY, "row_id")
    return nullify_non_finite_prices(deduplicated).select(*BAR_COLUMNS, *carry)


def stored_series(history: DataFrame, hot_rows: int = HOT_TICKER_ROWS) -> DataFrame:
    """Return ``stored_bars`` partitioned by ticker for downstream window functions.

    Rows per ticker are counted first to detect skew. Normally one shuffle and one sort serve both
    the deduplication and the windows. If any ticker is a hot key, duplicates are removed first in a
    separate shuffle by ticker and date, so they do not all end up in one task.
    """
    if max_group_size(history, ["ticker"]) > hot_rows:
        return stored_bars(history).repartition("ticker")
    return stored_bars(history.repartition("ticker"))


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns(_finite_values())


def with_trading_date(feed: DataFrame) -> DataFrame:
    """Add ``date``, the Tokyo trading date of each feed row."""
    return feed.withColumn("date", exchange_date(F.col("ts")))


def is_dated_between(start_date: Column, end_date: Column) -> Column:
    """Check whether a feed row is within an inclusive date range.

    Filters on the timestamp to allow predicate pushdown.
    """
    end_exclusive = F.date_add(end_date, 1)
    return (F.col("ts") >= day_start(start_date)) & (
        F.col("ts") < day_start(end_exclusive)
    )


def is_in_range(as_of: dt.date) -> Column:
    """Check whether a feed row is dated within the 24 months ending on ``as_of``."""
    return is_dated_between(
        F.date_add(F.add_months(F.lit(as_of), -FEED_MONTHS), 1), F.lit(as_of)
    )


@functools.cache
def has_valid_prices() -> Column:
    """Check whether all OHLC prices are finite, with open and close positive before rounding."""
    return (
        is_positive(F.col("open"))
        & is_finite(F.col("high"))
        & is_finite(F.col("low"))
        & is_positive(F.col("close"))
    )


def normalize_daily_feed(
    feed: DataFrame, as_of: dt.date, carry: Sequence[str] = ()
) -> DataFrame:
    """Convert valid feed rows to rounded bars with their ``seq``, without deduplicating."""
    valid = with_trading_date(feed.filter(is_in_range(as_of) & has_valid_prices()))
    return valid.select(*BAR_KEY, *_rounded_values(), "seq", *carry)


def clean_daily_feed(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Normalize the feed and keep the first valid bar to arrive for each ticker and date."""
    return first_per_key(normalize_daily_feed(feed, as_of), BAR_KEY, "seq")


def get_latest_bars(fetched: DataFrame) -> DataFrame:
    """Return the last bar to arrive for each ticker and date, the source's latest revision."""
    return first_per_key(fetched, BAR_KEY, F.desc("seq"))


def get_rejected_rows(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Return the feed rows that fail validation, with their raw values.

    ``reason`` is the first failed rule, ``copies`` is the number of times the row occurs, and
    ``covered`` indicates whether the feed has a valid row for the same ticker and date.
    """
    has_missing_price = functools.reduce(
        operator.or_, (finite(F.col(name)).isNull() for name in OHLC)
    )
    reason = (
        F.when(~is_in_range(as_of), "out_of_range")
        .when(has_missing_price, "missing_price")
        .when(F.col("close") <= 0, "bad_close")
        .when(F.col("open") <= 0, "bad_open")
    )
    rejected = (
        with_trading_date(feed)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
    )
    deduplicated = materialize(
        rejected.groupBy(*rejected.columns).agg(F.count("*").alias("copies"))
    )
    valid_keys = normalize_daily_feed(feed, as_of).select(*BAR_KEY)
    covered_keys = KeyFilter(deduplicated.select(*BAR_KEY)).keep(
        valid_keys, DataFrame.distinct
    )
    return _flag_matching_dates(
        deduplicated, broadcast_if_small(materialize(covered_keys)), "covered"
    )


def union_merge_candidates(
    history: DataFrame, feed: DataFrame, as_of: dt.date, carry: Sequence[str] = ()
) -> DataFrame:
    """Union the valid stored rows and the valid fetched bars, flagging the latter with ``is_new``.

    ``seq`` identifies a bar's source feed row, from this run or an earlier one, or is null if none.
    """
    lineage_columns = [name for name in ("row_id", "seq") if name in history.columns]
    stored = nullify_non_finite_prices(
        history.filter(has_valid_close()).select(*BAR_COLUMNS, *lineage_columns)
    )
    fetched = normalize_daily_feed(feed, as_of, carry).withColumn(
        "row_id", F.lit(None).cast("bigint")
    )
    return stored.withColumn("is_new", F.lit(False)).unionByName(
        fetched.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def merge_feed(
    history: DataFrame,
    feed: DataFrame,
    as_of: dt.date,
    ticker_filter: KeyFilter | None = None,
) -> DataFrame:
    """Run an insert-only merge, keeping each key's entire stored row or else its first fetched bar.

    A single shuffle deduplicates both inputs. ``ticker_filter`` restricts which tickers are merged.
    """

    def deduplicate(bars: DataFrame) -> DataFrame:
        return first_per_key(bars, BAR_KEY, "is_new", "row_id", "seq").drop("row_id")

    bars = union_merge_candidates(history, feed, as_of)
    return ticker_filter.keep(bars, deduplicate) if ticker_filter else deduplicate(bars)


def with_origin(merged: DataFrame, history: DataFrame) -> DataFrame:
    """Label merged bars ``stored``, ``added``, or ``healed`` if they replace invalid rows."""
    invalid_keys = (
        history.filter(positive(F.col("close")).isNull()).select(*BAR_KEY).distinct()
    )
    flagged = _flag_matching_dates(merged, invalid_keys, "was_invalid")
    origin = F.when(~F.col("is_new"), "stored").when(F.col("was_invalid"), "healed")
    return flagged.withColumn("origin", origin.otherwise("added")).drop(
        "is_new", "was_invalid"
    )


def diff_restated_values(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return one row per stored value that differs from the latest fetched bar for its key."""
    comparisons = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"stored.{name}").cast("double").alias("stored_value"),
            F.col(f"fetched.{name}").cast("double").alias("fetched_value"),
            _column_matches(name).alias("agrees"),
        )
        for name in BAR_VALUES
    ]
    return (
        stored.alias("stored")
        .join(get_latest_bars(fetched).alias("fetched"), BAR_KEY)
        .filter(~_all_values_match())
        .select(*BAR_KEY, F.inline(F.array(*comparisons)), "seq")
        .filter(~F.col("agrees"))
        .drop("agrees")
    )


def upsert_bars(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert the latest fetched bar with a positive close for each ticker and date.

    ``outcome`` is ``inserted``, ``updated``, ``confirmed``, or ``kept`` if nothing was fetched.
    A stored bar keeps its ``seq``, if it has one, unless its values change.
    """
    latest = get_latest_bars(fetched.filter(F.col("close") > 0))
    stored = conform_to_schema(stored, f"{DAILY_BAR}, seq bigint")
    was_fetched = F.col("fetched.close").isNotNull()
    outcome = (
        F.when(F.col("stored.close").isNull(), "inserted")
        .when(~was_fetched, "kept")
        .when(_all_values_match(), "confirmed")
        .otherwise("updated")
    )
    values = (
        F.when(was_fetched, F.col(f"fetched.{name}"))
        .otherwise(F.col(f"stored.{name}"))
        .alias(name)
        for name in BAR_VALUES
    )
    joined = stored.alias("stored").join(latest.alias("fetched"), BAR_KEY, "full")
    seq = F.when(was_fetched & ~_all_values_match(), F.col("fetched.seq")).otherwise(
        F.col("stored.seq")
    )
    return joined.select(*BAR_KEY, *values, outcome.alias("outcome"), seq.alias("seq"))


@functools.cache
def _rounded_values() -> tuple[Column, ...]:
    adj_close = F.coalesce(positive(F.col("adj_close")), F.col("close"))
    return (
        *(round_price(F.col(name)).alias(name) for name in OHLC),
        F.coalesce(whole_number(F.col("volume")), F.lit(0)).alias("volume"),
        round_price(adj_close).alias("adj_close"),
    )


@functools.cache
def _finite_values() -> dict[str, Column]:
    return {name: finite(F.col(name)) for name in (*OHLC, "adj_close")}


def _flag_matching_dates(df: DataFrame, bar_keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``bar_keys``, which must be distinct."""
    joined = df.join(bar_keys.withColumn(name, F.lit(True)), BAR_KEY, "left")
    return joined.withColumn(name, F.col(name).isNotNull())


def _column_matches(name: str) -> Column:
    return F.col(f"stored.{name}").eqNullSafe(F.col(f"fetched.{name}"))


def _all_values_match() -> Column:
    return functools.reduce(operator.and_, map(_column_matches, BAR_VALUES))
