"""Correlation analysis of recent daily returns across tickers."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numeric import is_finite
from candlemill.operators.components import connected_components
from candlemill.operators.indicators import with_returns
from candlemill.operators.joins import broadcast_if_small
from candlemill.operators.tiles import (
    BLOCK_TICKERS,
    Tile,
    as_matrix,
    map_tiles,
    normalize_rows,
)
from candlemill.operators.windows import DAILY
from candlemill.session import materialize

WINDOW_DATES = 60

_TIE_DECIMALS = 9
_MIN_BUCKETS = 16


def build_return_vectors(series: DataFrame, num_dates: int = WINDOW_DATES) -> DataFrame:
    """Build a ``returns`` vector for each ticker with a return on every date in the window.

    The window is the latest ``num_dates`` dates on which any ticker has a return. Tickers with
    constant returns are excluded. The window is a subset of the tickers' own latest dates, so the
    history is scanned once and truncated to those.
    """
    returns_df = with_returns(series).filter(is_finite(F.col("daily_return")))
    recent_returns_df = materialize(
        returns_df.withColumn("sessions_back", DAILY.length() - DAILY.position())
        .filter(F.col("sessions_back") < num_dates)
        .groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(F.struct("date", "daily_return"))).alias("tail")
        )
    )
    market_dates_df = recent_returns_df.select(
        F.explode("tail.date").alias("date")
    ).distinct()
    window_dates_df = market_dates_df.orderBy(F.desc("date")).limit(num_dates)
    window_length, first_date = window_dates_df.agg(F.count("*"), F.min("date")).first()
    is_complete = (F.size("tail") == window_length) & (
        F.col("tail")[0]["date"] == F.lit(first_date)
    )
    vectors = recent_returns_df.filter(is_complete).select(
        "ticker", F.col("tail.daily_return").alias("returns")
    )
    return vectors.filter(F.array_min("returns") < F.array_max("returns"))


def find_top_correlated_peers(
    vectors: DataFrame,
    sectors: DataFrame,
    top_k: int = 5,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Find each ticker's ``top_k`` most correlated peers in its sector, using exact search.

    Correlations that are equal to nine decimal places are ordered by peer name.
    """

    def select_tile_candidates(tile: Tile) -> pa.Table:
        left_to_right = _select_top_peers(
            tile.left, tile.right, tile.correlations, top_k
        )
        right_to_left = _select_top_peers(
            tile.right, tile.left, tile.correlations.T, top_k
        )
        return pa.concat_tables([left_to_right, right_to_left])

    schema = (
        "ticker string, peer string, sector string, correlation double, merit double"
    )
    # If a ticker's cone has over top_k members, its top peers lie within the cone's diameter.
    max_angle = F.when(F.col("members") > top_k, 2 * F.col("radius")).otherwise(math.pi)
    sector_vectors_df = _join_sectors(vectors, sectors)
    candidates_df = map_tiles(
        sector_vectors_df,
        ["sector"],
        max_angle,
        select_tile_candidates,
        schema,
        block_size,
    )
    rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("merit"), "peer")
    )
    top_peers_df = candidates_df.withColumn("place", rank).filter(
        F.col("place") <= top_k
    )
    return top_peers_df.select("ticker", "place", "peer", "sector", "correlation")


def find_correlation_clusters(
    vectors: DataFrame,
    sectors: DataFrame,
    threshold: float = 0.8,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Cluster tickers into the connected components of each sector's strong-correlation graph.

    Each tile emits only a ticker's degree and one ticker it is connected to, so a dense cluster of
    n tickers produces about n rows per tile instead of n squared.
    """
    edges_df = materialize(
        map_tiles(
            _join_sectors(vectors, sectors),
            ["sector"],
            F.lit(math.acos(threshold)),
            lambda tile: _tile_spanning_edges(tile, threshold),
            "ticker string, neighbor string, links bigint",
            block_size,
        )
    )
    components_df = connected_components(vectors, edges_df)
    clusters_df = components_df.groupBy("component").agg(
        F.min("ticker").alias("group_ticker"), F.count("*").alias("group_size")
    )
    return (
        components_df.join(broadcast_if_small(materialize(clusters_df)), "component")
        .join(
            edges_df.groupBy("ticker").agg(F.sum("links").alias("links")),
            "ticker",
            "left",
        )
        .fillna({"links": 0})
        .select("ticker", "group_ticker", "group_size", "links")
    )


def find_correlated_pairs(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 0.005,
    bucket_size: int = BLOCK_TICKERS,
    seed: int = 0,
) -> DataFrame:
    """Find ticker pairs across the whole market with a correlation of at least ``threshold``.

    Random-hyperplane locality-sensitive hashing (LSH) assigns tickers to buckets of up to about
    ``bucket_size``, regardless of market size. Exact correlations are computed only within a
    bucket. Enough hash tables are used that a pair at the threshold is missed with probability
    ``miss_rate``; more strongly correlated pairs are missed less often.
    """
    num_tickers, vector_length = vectors.agg(
        F.count("*"), F.max(F.size("returns"))
    ).first()
    num_bits = math.ceil(math.log2(max(num_tickers / bucket_size, _MIN_BUCKETS)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_tables = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (vector_length or 1, num_tables, num_bits)
    )

    @F.arrow_udf("array<bigint>")
    def hash_to_buckets(returns: pa.Array) -> pa.Array:
        sign_bits = np.tensordot(normalize_rows(returns), hyperplanes, axes=1) > 0
        return pa.array(
            list(sign_bits @ (1 << np.arange(num_bits))), pa.list_(pa.int64())
        )

    hashed_df = materialize(vectors.withColumn("buckets", hash_to_buckets("returns")))
    return map_tiles(
        hashed_df.select("*", F.posexplode("buckets").alias("table", "bucket")),
        ["table", "bucket"],
        F.lit(math.acos(threshold)),
        lambda tile: _deduplicated_tile_pairs(tile, threshold),
        "ticker_a string, ticker_b string, correlation double",
        bucket_size,
    )


def compute_market_factor_loadings(vectors: DataFrame) -> DataFrame:
    """Compute each ticker's loading on the first principal component of the correlation matrix.

    With the unit return vectors as the rows of Z, the ticker-by-ticker matrix ZZ' has the same
    leading eigenvalue as the date-by-date matrix Z'Z, so only the smaller Z'Z is computed.
    """
    partial_moments_df = vectors.mapInArrow(
        _compute_batch_moments, "cell bigint, value double"
    )
    cells = sorted(partial_moments_df.groupBy("cell").agg(F.sum("value")).collect())
    if not cells:
        null_double = F.lit(None).cast("double")
        return vectors.select(
            "ticker", null_double.alias("loading"), null_double.alias("explained_share")
        )
    moments = np.array([value for _, value in cells]).reshape(
        math.isqrt(len(cells)), -1
    )
    gram_matrix = moments[:-1, :-1]
    column_sums = moments[-1, :-1]
    num_tickers = moments[-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    factor = (
        eigenvectors[:, -1]
        if column_sums @ eigenvectors[:, -1] >= 0
        else -eigenvectors[:, -1]
    )

    @F.arrow_udf("double")
    def compute_loading(returns: pa.Array) -> pa.Array:
        return pa.array(normalize_rows(returns) @ factor)

    explained_share = F.lit(float(eigenvalues[-1] / num_tickers)).alias(
        "explained_share"
    )
    return vectors.select(
        "ticker", compute_loading("returns").alias("loading"), explained_share
    )


def _join_sectors(vectors: DataFrame, sectors: DataFrame) -> DataFrame:
    return vectors.join(sectors.filter(F.col("sector").isNotNull()), "ticker")


def _select_top_peers(
    tickers: pa.Table, peers: pa.Table, correlations: np.ndarray, top_k: int
) -> pa.Table:
    """Select each row's ``top_k`` highest correlations, breaking ties by column (name) order.

    The columns are split into chunks. The ``top_k``-th largest of a row's chunk maxima is a lower
    bound on its top values, so only the few cells that reach it need to be sorted.
    """
    chunks = np.array_split(correlations, 4 * top_k, axis=1)
    maxima = np.sort([chunk.max(axis=1, initial=-1.0) for chunk in chunks], axis=0)
    rows, columns = np.nonzero(
        correlations >= maxima[-top_k, :, None] - 2 * 10.0**-_TIE_DECIMALS
    )
    scores = correlations[rows, columns].round(_TIE_DECIMALS) + 0.0
    sort_order = np.lexsort((columns, -scores, rows))
    top_indices = sort_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < top_k]
    return pa.table(
        {
            "ticker": tickers["ticker"].take(rows[top_indices]),
            "peer": peers["ticker"].take(columns[top_indices]),
            "sector": tickers["sector"].take(rows[top_indices]),
            "correlation": correlations[rows[top_indices], columns[top_indices]],
            "merit": scores[top_indices],
        }
    )


def _tile_spanning_edges(tile: Tile, threshold: float) -> pa.Table:
    """Return each connected ticker in a tile with its degree and its component's root ticker."""
    tickers = pa.concat_tables([tile.left, tile.right])["ticker"]
    rows, columns = np.nonzero(tile.correlations >= threshold)
    edges = np.stack([rows, columns + tile.left.num_rows])
    degrees = np.bincount(edges.ravel(), minlength=len(tickers))
    root = np.arange(len(tickers))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    connected_indices = np.flatnonzero(degrees)
    return pa.table(
        {
            "ticker": tickers.take(connected_indices),
            "neighbor": tickers.take(root[connected_indices]),
            "links": degrees[connected_indices],
        }
    )


def _deduplicated_tile_pairs(tile: Tile, threshold: float) -> pa.Table:
    """Return a tile's correlated pairs, excluding those that collided in an earlier hash table."""
    is_new = tile.correlations >= threshold
    if is_new.any():
        left_buckets = as_matrix(tile.left["buckets"])
        right_buckets = as_matrix(tile.right["buckets"])
        for table_index in range(tile.left["table"][0].as_py()):
            is_new &= left_buckets[:, [table_index]] != right_buckets[:, table_index]
    rows, columns = np.nonzero(is_new)
    left_tickers = tile.left["ticker"].take(rows)
    right_tickers = tile.right["ticker"].take(columns)
    return pa.table(
        {
            "ticker_a": pc.min_element_wise(left_tickers, right_tickers),
            "ticker_b": pc.max_element_wise(left_tickers, right_tickers),
            "correlation": tile.correlations[rows, columns],
        }
    )


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Z'Z per batch. A column of ones adds the column sums and row count."""
    for batch in batches:
        augmented = np.column_stack(
            [normalize_rows(batch["returns"]), np.ones(batch.num_rows)]
        )
        cells = (augmented.T @ augmented).ravel()
        yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})
