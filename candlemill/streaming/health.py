"""Hourly ingestion metrics for the daily and intraday feeds."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import hour_start
from candlemill.functions.numeric import is_positive
from candlemill.operators.joins import KeyFilter
from candlemill.session import materialize
from candlemill.sources.market_data import MarketData
from candlemill.sources.versioned import VersionedTable
from candlemill.streaming.job import StreamJob

_HOUR_KEY = ["feed", "hour_start"]
_DELIVERY_KEY = [*_HOUR_KEY, "ticker", "delivery_id"]
_BITMAP_SCHEMA = (
    "feed string, hour_start timestamp, ticker string, delivery_id bigint, "
    "word bigint, seen bigint, bad bigint"
)
_COUNTS_SCHEMA = (
    "feed string, hour_start timestamp, bars bigint, bad_bars bigint, "
    "deliveries bigint, failed_deliveries bigint"
)


class FeedHealthStream(StreamJob):
    """Maintains exact counts of bars, bad bars, deliveries and failed deliveries per feed and hour.

    Seen rows are tracked in a bitmap of 64-bit words, one bit per ``seq``. Setting a bit is
    idempotent, so duplicate rows and replayed batches count once, and map-side aggregation
    eliminates most rows before the shuffle.
    """

    name = "feed_health"
    feeds = ("daily_feed", "intraday_feed")
    arrival_order = "fetched_at"

    def __init__(self, data: MarketData, output: str):
        super().__init__(data, output)
        self._seen = VersionedTable(
            self.spark, f"{output}/feed_health_state", _BITMAP_SCHEMA, _HOUR_KEY
        )
        self._table = VersionedTable(
            self.spark, f"{output}/feed_health", _COUNTS_SCHEMA, _HOUR_KEY
        )

    def source(self, streams: dict[str, DataFrame]) -> DataFrame:
        bitmap_dfs = (
            _to_bitmaps(df, feed.removesuffix("_feed")) for feed, df in streams.items()
        )
        return functools.reduce(DataFrame.union, bitmap_dfs)

    def process(self, batch_df: DataFrame) -> None:
        incoming_df = materialize(_merge_bitmaps(batch_df))
        state_df = self._seen.read(KeyFilter(incoming_df.select(*_HOUR_KEY).distinct()))
        merged_df = materialize(_merge_bitmaps(state_df.unionByName(incoming_df)))
        changed_df = materialize(merged_df.subtract(_merge_bitmaps(state_df)))
        if not changed_df.isEmpty():
            # Write the state last so that a batch replayed after a crash is still seen as a change.
            self._table.upsert(_aggregate_hourly_counts(merged_df))
            self._seen.append(changed_df)

    def result(self) -> DataFrame:
        return self._table.read()


def _to_bitmaps(df: DataFrame, feed: str) -> DataFrame:
    bit_mask = F.expr("shiftleft(1L, int(seq & 63))")
    return df.select(
        F.lit(feed).alias("feed"),
        hour_start(F.col("fetched_at")).alias("hour_start"),
        "ticker",
        "delivery_id",
        F.shiftright("seq", 6).alias("word"),
        bit_mask.alias("seen"),
        F.when(is_positive(F.col("close")), 0).otherwise(bit_mask).alias("bad"),
    )


def _merge_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    agg_exprs = (F.bit_or(name).alias(name) for name in ("seen", "bad"))
    return bitmaps_df.groupBy(*_DELIVERY_KEY, "word").agg(*agg_exprs)


def _aggregate_hourly_counts(bitmaps_df: DataFrame) -> DataFrame:
    deliveries_df = bitmaps_df.groupBy(*_DELIVERY_KEY).agg(
        F.sum(F.bit_count("seen")).alias("bars"),
        F.sum(F.bit_count("bad")).alias("bad_bars"),
    )
    return deliveries_df.groupBy(*_HOUR_KEY).agg(
        F.sum("bars").alias("bars"),
        F.sum("bad_bars").alias("bad_bars"),
        F.count("*").alias("deliveries"),
        F.count_if(F.col("bad_bars") == F.col("bars")).alias("failed_deliveries"),
    )
