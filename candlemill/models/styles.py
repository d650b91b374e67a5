"""K-means clustering of tickers into trading styles by volatility, trend and volume."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.readings import is_bullish, traded_volume
from candlemill.operators.indicators import (
    MovingAverages,
    with_indicators,
    with_returns,
)
from candlemill.session import materialize

STYLE_FEATURES = ("typical_move", "bullish_share", "log_volume")

_TICKERS_PER_TASK = 250_000
_SEEDS = range(5)


def ticker_traits(series: DataFrame, min_returns: int = 25) -> DataFrame:
    """Compute the median absolute return, share of bullish rows and mean log volume per ticker.

    Tickers with fewer than ``min_returns`` daily returns are excluded.
    """
    indicators = with_indicators(with_returns(series), MovingAverages((25, 75)))
    features = indicators.groupBy("ticker").agg(
        F.count("daily_return").alias("returns"),
        F.median(F.abs("daily_return")).alias("typical_move"),
        (F.count_if(is_bullish()) / F.count("*")).alias("bullish_share"),
        F.avg(F.log1p(traded_volume())).alias("log_volume"),
    )
    return features.filter(F.col("returns") >= min_returns).drop("returns")


def cluster_styles(features: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster the tickers and add ``cluster_no``, numbered from least to most volatile."""
    features = materialize(features)
    stat_exprs = (
        F.array(F.min(c), F.max(c), F.avg(c), F.stddev_pop(c)) for c in STYLE_FEATURES
    )
    num_tickers, *feature_stats = features.agg(F.count("*"), *stat_exprs).first()
    if not num_tickers:
        return features.withColumn("cluster_no", F.lit(0))
    standardized = (
        (F.col(name) - mean) / stddev if min_value < max_value else F.lit(0.0)
        for name, (min_value, max_value, mean, stddev) in zip(
            STYLE_FEATURES, feature_stats
        )
    )
    # Initial centroids are sampled by position, so partitioning and row order must be deterministic.
    points = materialize(
        features.withColumn("features", array_to_vector(F.array(*standardized)))
        .repartition(math.ceil(num_tickers / _TICKERS_PER_TASK), "ticker")
        .sortWithinPartitions("ticker")
    )
    model = _fit_kmeans(points, num_clusters)
    volatility_ranks = np.lexsort(np.array(model.clusterCenters()).T[::-1]).argsort()
    cluster_no = F.get(F.lit(volatility_ranks.tolist()), F.col("prediction"))
    return model.transform(points).select(
        *features.columns, cluster_no.alias("cluster_no")
    )


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if a cluster ends up empty."""
    expected_clusters = (
        points.select(*STYLE_FEATURES).distinct().limit(num_clusters).count()
    )
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=300, tol=1e-6
        ).fit(points)
        if np.count_nonzero(model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(
        f"every one of {len(_SEEDS)} starts left a style empty; ask for fewer"
    )
