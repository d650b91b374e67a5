"""Resampling of daily bars and price adjustment for splits and dividends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numeric import is_positive, positive, round_price
from candlemill.functions.readings import traded_volume
from candlemill.operators.daily import BAR_KEY, with_trading_date
from candlemill.operators.dedupe import first_per_key
from candlemill.operators.windows import DAILY
from candlemill.schemas import OHLC

# Ratios of consecutive adjustment factors: noise within the first range, splits outside the second.
NOISE_RATIO_BOUNDS = (0.999, 1.001)
SPLIT_RATIO_BOUNDS = (0.7, 1.4)


def resample_bars(
    series: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate positive daily prices and volumes into one bar per ticker and calendar period."""
    date = F.col("date")
    periods = (
        F.struct(
            F.lit(grain).alias("grain"), F.trunc(date, grain).alias("period_start")
        )
        for grain in grains
    )
    exploded_df = series.select("*", F.inline(F.array(*periods)))
    return exploded_df.groupBy("ticker", "grain", "period_start").agg(
        F.max(date).alias("last_date"),
        F.min_by("open", F.when(F.col("open") > 0, date)).alias("open"),
        F.max(positive(F.col("high"))).alias("high"),
        F.min(positive(F.col("low"))).alias("low"),
        F.max_by("close", date).alias("close"),
        F.try_sum(traded_volume()).alias("volume"),
        F.count("*").alias("sessions"),
    )


def adjust_prices(series: DataFrame) -> DataFrame:
    """Scale the OHLC prices by ``adj_close / close``.

    Rows without a valid adjusted close backfill the factor from the next valid row, or use 1.
    """
    adjusted_prices = ((F.col(name) * F.col("factor")).alias(name) for name in OHLC)
    return series.withColumn("factor", _row_adjustment_factor()).select(
        *BAR_KEY, "factor", *adjusted_prices, "volume"
    )


def get_adjustment_factors(feed: DataFrame) -> DataFrame:
    """Return the adjustment ``factor`` (``adj_close / close``) per ticker and date.

    Downloads differ in what they adjust for, so only each ticker's latest valid download is used.
    """
    close = F.col("close")
    adj_close = F.col("adj_close")
    is_valid = (
        is_positive(close)
        & is_positive(adj_close)
        & (close >= 0.01)
        & (adj_close >= 0.01)
    )
    factors_df = with_trading_date(feed.filter(is_valid)).withColumn(
        "factor", adj_close / close
    )
    return (
        first_per_key(factors_df, BAR_KEY, F.desc("delivery_id"), "seq")
        .withColumn("newest_id", F.max("delivery_id").over(DAILY.whole))
        .filter(F.col("delivery_id") == F.col("newest_id"))
        .select(*BAR_KEY, "factor")
    )


def rebase_adjusted_close(series: DataFrame, feed: DataFrame) -> DataFrame:
    """Rebase ``adj_close`` across the full history to each ticker's latest download.

    ``factor_source`` is ``quoted`` for dates in the download. Earlier rows are ``linked``: they
    preserve the ratio of their own factor to that of the next quoted row, which extends the
    adjustment backward without a discontinuity. Rows after the last quoted date keep their own
    factor and are marked ``kept``.
    """
    factors_df = get_adjustment_factors(feed).withColumnRenamed("factor", "quoted")
    row_factor = F.col("own")
    quoted_factor = F.col("quoted")
    link_ratio = F.col("link")
    source = (
        F.when(quoted_factor.isNotNull(), "quoted")
        .when(link_ratio.isNotNull(), "linked")
        .otherwise("kept")
    )
    return (
        series.join(factors_df, BAR_KEY, "left")
        .withColumn("own", _row_adjustment_factor())
        .withColumn("link", _backward_fill(F.try_divide(quoted_factor, row_factor)))
        .withColumns(
            {
                "factor": F.coalesce(
                    quoted_factor, row_factor * link_ratio, row_factor
                ),
                "factor_source": source,
            }
        )
        .withColumn("adj_close", round_price(F.col("close") * F.col("factor")))
        .select(*series.columns, "factor", "factor_source")
    )


def detect_corporate_actions(feed: DataFrame) -> DataFrame:
    """Detect splits and dividends from changes in the :func:`get_adjustment_factors` output."""
    ratios_df = get_adjustment_factors(feed).select(
        *BAR_KEY,
        DAILY.lag("date").alias("previous_date"),
        F.try_divide("factor", DAILY.lag("factor")).alias("ratio"),
    )
    ratio = F.col("ratio")
    action_type = (
        F.when(ratio >= SPLIT_RATIO_BOUNDS[1], "split")
        .when(ratio <= SPLIT_RATIO_BOUNDS[0], "reverse_split")
        .when(ratio > 1, "dividend")
        .otherwise("other")
    )
    return ratios_df.filter(~ratio.between(*NOISE_RATIO_BOUNDS)).withColumn(
        "kind", action_type
    )


def _row_adjustment_factor() -> Column:
    return F.coalesce(
        _backward_fill(positive(F.col("adj_close")) / F.col("close")), F.lit(1.0)
    )


def _backward_fill(value: Column) -> Column:
    """Fill nulls with the ticker's next non-null value in date order."""
    date_desc_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    current_and_later = date_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.last(value, ignorenulls=True).over(current_and_later)
