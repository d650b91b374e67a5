"""Approximate aggregates using mergeable sketches: one scan and a fixed-size shuffle per task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.clock import exchange_date
from candlemill.operators.indicators import with_returns

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_return_quantiles(series: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate quantiles of all tickers' daily returns by month, with rank error ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "daily_return", list(RETURN_QUANTILES.values()), accuracy
    )
    monthly_stats = (
        with_returns(series)
        .filter(F.col("daily_return").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month_start"))
        .agg(F.count("*").alias("return_count"), estimates.alias("estimates"))
    )
    quantiles = (
        F.col("estimates")[i].alias(name) for i, name in enumerate(RETURN_QUANTILES)
    )
    return monthly_stats.select("month_start", "return_count", *quantiles)


def estimate_distinct_counts(feed: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct tickers and bars per fetch date, with an ``all`` total.

    The HyperLogLog standard error is about ``2 ** (-precision / 2)``, under one percent by default.
    The total row merges the daily sketches instead of rescanning the feed.
    """
    bar_hash = F.xxhash64("ticker", exchange_date(F.col("ts")))
    daily_sketches = feed.groupBy(exchange_date(F.col("fetched_at")).alias("day")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("ticker"), precision).alias("tickers"),
        F.hll_sketch_agg(bar_hash, precision).alias("bars"),
    )
    totals = daily_sketches.rollup("day").agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("distinct_tickers"),
        F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("distinct_bars"),
    )
    fetch_day = F.coalesce(F.col("day").cast("string"), F.lit("all"))
    return totals.filter(F.col("row_count") > 0).select(
        fetch_day.alias("fetch_day"), "row_count", "distinct_tickers", "distinct_bars"
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find tickers that account for at least ``min_share`` of a feed's rows.

    Tickers below half of ``min_share`` are excluded. The frequent-items sketch is sized to keep the
    count error under a tenth of ``min_share``, and the threshold is midway between the two bounds.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    top_tickers = F.call_function(
        "approx_top_k", F.col("ticker"), F.lit(top_k), F.lit(max_items_tracked)
    )
    counts = feed.agg(top_tickers.alias("top"), F.count("*").alias("feed_rows"))
    return counts.select(
        F.inline("top").alias("ticker", "estimated_rows"), "feed_rows"
    ).filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("feed_rows"))
