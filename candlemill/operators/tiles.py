"""Compute pairwise correlations within ticker groups without materializing a row per pair.

Each group is split into blocks, and each pair of blocks forms a tile: one matrix multiplication
in one task. A tile emits only its selected results. Skewed groups simply produce more tiles.

Tickers in a block share the same nearest pivot, so each block lies in a cone around that pivot.
Angular distance satisfies the triangle inequality, so pairs of cones that are farther apart than
the search radius can be pruned.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.joins import broadcast_if_small
from candlemill.session import materialize

# At this block size, a tile's correlation matrix is about 32 MB.
BLOCK_TICKERS = 2048

# Number of tickers sampled for pivot selection. Pivots affect pruning, never the result.
_PIVOT_SAMPLE_SIZE = 4096
# Safety margin that exceeds the floating-point error in an angle.
_ANGLE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Tile:
    """Two blocks, each sorted by ticker, and the correlation matrix between their rows.

    When a block is paired with itself, only the upper triangle is populated and the rest is
    ``-inf``. Each ticker pair therefore appears at most once across a group's tiles.
    """

    left: pa.Table
    right: pa.Table
    correlations: np.ndarray


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def normalize_rows(returns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Center each vector and scale it to unit length, so that dot products are correlations."""
    matrix = as_matrix(returns)
    # Scale each row first so that squaring an extreme return cannot overflow.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    centered = matrix - matrix.mean(axis=1, keepdims=True)
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def assign_tiles(
    vectors: DataFrame,
    group_cols: Sequence[str],
    search_radius: Column,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Replicate each (``ticker``, ``returns``) row per tile (``left``, ``right``) of its ``block``.

    ``search_radius`` is the maximum angular distance to search around a ticker. It may reference
    the ``members`` count and ``radius`` of the ticker's cone.
    """
    cone_keys = [*group_cols, "cone"]
    assigned_df, pivots = _assign_to_pivots(vectors, group_cols, block_size)
    cones_df = materialize(
        assigned_df.groupBy(*cone_keys)
        .agg(F.count("*").alias("members"), F.max("angle").alias("radius"))
        .withColumns(
            {"reach": search_radius, "blocks": F.ceil(F.col("members") / block_size)}
        )
    )

    @F.arrow_udf("double")
    def angle_between(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            _to_angles((pivots[left.to_numpy()] * pivots[right.to_numpy()]).sum(axis=1))
        )

    min_distance = (
        angle_between("own.cone", "other.cone")
        - F.col("own.radius")
        - F.col("other.radius")
    )
    first_block_id = F.shiftleft("other.cone", 32)
    other_block_ids = F.explode(
        F.sequence(first_block_id, first_block_id + F.col("other.blocks") - 1)
    )
    candidate_blocks_df = materialize(
        cones_df.alias("own")
        .join(cones_df.alias("other"), list(group_cols))
        .filter(
            min_distance <= F.greatest("own.reach", "other.reach") + _ANGLE_TOLERANCE
        )
        .select(*group_cols, "own.cone", "own.blocks", other_block_ids.alias("partner"))
    )
    block_id = F.shiftleft("cone", 32) + F.pmod(F.xxhash64("ticker"), F.col("blocks"))
    tile_cols = {
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
    }
    return (
        assigned_df.join(broadcast_if_small(candidate_blocks_df), cone_keys)
        .withColumn("block", block_id)
        .withColumns(tile_cols)
        .select(*vectors.columns, "block", *tile_cols)
    )


def map_tiles(
    vectors: DataFrame,
    group_cols: Sequence[str],
    search_radius: Column,
    tile_func: Callable[[Tile], pa.Table],
    schema: str,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Apply ``tile_func`` to every tile produced by :func:`assign_tiles`."""
    tiled_df = assign_tiles(vectors, group_cols, search_radius, block_size)

    def process_tile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("ticker")
        left, right = (
            table.filter(pc.equal(table["block"], block_id)) for block_id in key[-2:]
        )
        correlations = np.empty((left.num_rows, right.num_rows))
        if correlations.size:
            np.matmul(
                normalize_rows(left["returns"]),
                normalize_rows(right["returns"]).T,
                out=correlations,
            )
            correlations.clip(-1, 1, out=correlations)
        if key[-2] == key[-1]:
            correlations[np.tri(left.num_rows, dtype=bool)] = -np.inf
        return tile_func(Tile(left, right, correlations))

    return tiled_df.groupBy(*group_cols, "left", "right").applyInArrow(
        process_tile, schema
    )


def _assign_to_pivots(
    vectors: DataFrame, group_cols: Sequence[str], block_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Add each ticker's nearest pivot (``cone``) and ``angle`` to it, using one pivot per block."""
    num_pivots = F.ceil(F.count("*") / block_size).alias("pivots")
    pivot_counts_df = materialize(vectors.groupBy(*group_cols).agg(num_pivots))
    sample = (
        vectors.orderBy(F.xxhash64("ticker"))
        .select("returns")
        .limit(_PIVOT_SAMPLE_SIZE)
        .toArrow()
    )
    pivots = _select_farthest_points(
        sample["returns"], pivot_counts_df.agg(F.max("pivots")).first()[0]
    )

    @F.arrow_udf("cone bigint, angle double")
    def find_nearest_pivot(returns: pa.Array, pivot_counts: pa.Array) -> pa.Array:
        matrix = normalize_rows(returns)
        pivot_counts = pivot_counts.to_numpy()
        cone = np.zeros(len(matrix), np.int64)
        max_corr = matrix @ pivots[0]
        for index, pivot in enumerate(pivots[: pivot_counts.max()]):
            corr = np.where(index < pivot_counts, matrix @ pivot, -np.inf)
            cone = np.where(corr > max_corr, index, cone)
            max_corr = np.maximum(corr, max_corr)
        return pa.StructArray.from_arrays(
            [cone, _to_angles(max_corr)], ["cone", "angle"]
        )

    joined_df = vectors.join(broadcast_if_small(pivot_counts_df), list(group_cols))
    assigned_df = joined_df.withColumn("place", find_nearest_pivot("returns", "pivots"))
    return materialize(assigned_df.select(*vectors.columns, "place.*")), pivots


def _select_farthest_points(
    returns: pa.ChunkedArray, num_points: int | None
) -> np.ndarray:
    """Select up to ``num_points`` vectors by farthest-point sampling."""
    if not num_points:
        return np.zeros((0, 1))
    matrix = normalize_rows(returns)
    selected_indices = []
    max_corr = np.full(len(matrix), -np.inf)
    for _ in range(min(num_points, len(matrix))):
        selected_indices.append(max_corr.argmin())
        max_corr = np.maximum(max_corr, matrix @ matrix[selected_indices[-1]])
    return matrix[selected_indices]


def _to_angles(correlations: np.ndarray) -> np.ndarray:
    return np.arccos(correlations.clip(-1, 1))
