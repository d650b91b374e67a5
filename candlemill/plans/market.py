"""Market-wide queries: breadth, sectors, relative strength and correlation."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics import correlation, market, sketches
from candlemill.analytics.correlation import build_return_vectors
from candlemill.sources.market_data import MarketData


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily advancers, decliners, trend counts, new highs and the advance-decline line."""
    return market.compute_market_breadth(MarketData(spark, folder).daily_series())


def sector_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly turnover and returns by sector to track sector rotation."""
    data = MarketData(spark, folder)
    return market.compute_weekly_sector_stats(
        data.daily_series(), data.ticker_sectors()
    )


def trend_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trend phase durations and transitions per sector."""
    data = MarketData(spark, folder)
    return market.compute_phase_transitions(data.daily_series(), data.ticker_sectors())


def relative_strength_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank 75-session returns for each day, across the market and within each sector."""
    data = MarketData(spark, folder)
    return market.compute_relative_strength(data.daily_series(), data.ticker_sectors())


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of all daily returns, per month."""
    return sketches.estimate_return_quantiles(MarketData(spark, folder).daily_series())


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each ticker's top five sector peers by correlation of recent returns."""
    data = MarketData(spark, folder)
    return correlation.find_top_correlated_peers(
        build_return_vectors(data.daily_series()), data.ticker_sectors()
    )


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of highly correlated tickers within each sector."""
    data = MarketData(spark, folder)
    return correlation.find_correlation_clusters(
        build_return_vectors(data.daily_series()), data.ticker_sectors()
    )


def approx_correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticker pairs with highly correlated recent returns, regardless of sector."""
    return correlation.find_correlated_pairs(
        build_return_vectors(MarketData(spark, folder).daily_series())
    )


def market_factor_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's loading on the common market factor."""
    return correlation.compute_market_factor_loadings(
        build_return_vectors(MarketData(spark, folder).daily_series())
    )
