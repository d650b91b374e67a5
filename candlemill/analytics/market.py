"""Market-wide and sector-level statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions import readings
from candlemill.functions.numeric import finite, simple_return
from candlemill.operators.indicators import (
    PRICE,
    MovingAverages,
    PriorHigh,
    with_basis_price,
    with_indicators,
    with_returns,
)
from candlemill.operators.ranking import with_rank_counts
from candlemill.operators.watchlist import with_sector
from candlemill.operators.windows import DAILY, label_runs


def compute_market_breadth(series: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, trend counts, new highs and the advance-decline line."""
    lagged_df = series.withColumn("previous", DAILY.lag("close"))
    indicators_df = with_indicators(
        lagged_df, MovingAverages((25, 75, 200)), PriorHigh()
    )
    close = F.col("close")
    daily_df = indicators_df.groupBy("date").agg(
        F.count("*").alias("tickers"),
        F.count_if(close > F.col("previous")).alias("advancers"),
        F.count_if(close < F.col("previous")).alias("decliners"),
        F.count_if(readings.is_bullish()).alias("bullish"),
        F.count_if(readings.is_bearish()).alias("bearish"),
        F.count_if(close > F.col("ma200")).alias("above_ma200"),
        F.count_if(F.col("high") > F.col("prior_high")).alias("new_highs"),
    )
    # An unpartitioned window is safe here because the aggregation leaves one row per date.
    ad_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        Window.orderBy("date")
    )
    return daily_df.withColumn("advance_decline_line", ad_line)


def compute_weekly_sector_stats(series: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute each sector's weekly mean return, return rank, turnover and turnover share."""
    ticker_weekly_df = (
        with_returns(series)
        .groupBy("ticker", F.trunc("date", "week").alias("week_start"))
        .agg(
            F.sum("daily_return").alias("return_sum"),
            F.count("daily_return").alias("returns"),
            F.sum(F.col("close") * readings.traded_volume()).alias("turnover"),
        )
    )
    sector_weekly_df = (
        with_sector(ticker_weekly_df, sectors)
        .groupBy("week_start", "sector")
        .agg(
            F.count("*").alias("tickers"),
            F.try_divide(F.sum("return_sum"), F.sum("returns")).alias("mean_return"),
            F.sum("turnover").alias("turnover"),
        )
    )
    week_window = Window.partitionBy("week_start")
    sector_window = Window.partitionBy("sector").orderBy(F.unix_date("week_start"))
    previous_week = sector_window.rangeBetween(-7, -7)
    rank = F.rank().over(week_window.orderBy(F.desc_nulls_last("mean_return")))
    ranked_df = sector_weekly_df.withColumns(
        {
            "turnover_share": F.try_divide(
                "turnover", F.sum("turnover").over(week_window)
            ),
            "place": F.when(F.col("mean_return").isNotNull(), rank),
        }
    )
    previous_share = F.max("turnover_share").over(previous_week).alias("previous_share")
    return ranked_df.select(
        *sector_weekly_df.columns, "turnover_share", previous_share, "place"
    )


def compute_phase_transitions(series: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute trend phase durations and transition frequencies per sector."""
    averages_df = with_indicators(series, MovingAverages((25, 75)))
    phases_df = with_sector(label_runs(averages_df, readings.trend_status()), sectors)
    transitions_df = phases_df.groupBy(
        "sector",
        F.col("label").alias("from_status"),
        F.coalesce("next_label", F.lit("ongoing")).alias("to_status"),
    ).agg(
        F.count("*").alias("phases"),
        F.avg("sessions").alias("mean_sessions"),
        F.max("sessions").alias("max_sessions"),
    )
    from_status_total = F.sum("phases").over(
        Window.partitionBy("sector", "from_status")
    )
    return transitions_df.withColumn("phase_share", F.col("phases") / from_status_total)


def compute_relative_strength(
    series: DataFrame, sectors: DataFrame, sessions: int = 75
) -> DataFrame:
    """Rank trailing returns over ``sessions`` rows within each date's market and sector."""
    return_col = f"return{sessions}"
    returns_df = (
        with_basis_price(series)
        .withColumn("earlier", DAILY.lag(PRICE, sessions))
        .select(
            "ticker",
            "date",
            finite(simple_return(F.col("earlier"), F.col(PRICE))).alias(return_col),
        )
        .filter(F.col(return_col).isNotNull())
    )
    scopes = {"market": ["date"], "sector": ["date", "sector"]}
    return with_rank_counts(
        with_sector(returns_df, sectors), return_col, scopes, salt="ticker"
    ).select(
        "ticker",
        "date",
        "sector",
        return_col,
        (F.col("market_higher") + 1).alias("market_place"),
        (F.col("sector_higher") + 1).alias("sector_place"),
        (F.col("market_lower") / F.col("market_rows")).alias("share_beaten"),
    )
