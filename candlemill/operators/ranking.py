"""Distributed ranks and medians for groups that are too large for one task to sort."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numeric import is_finite
from candlemill.operators.dedupe import max_group_size
from candlemill.operators.joins import broadcast_if_small
from candlemill.session import materialize

# Maximum group size sorted by a single task. Larger groups are split into slices by value range.
ROWS_PER_TASK = 2_000_000

_MAX_SLICES = 4096
_HISTOGRAM_CELLS = 16384


def with_global_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``.

    Rows are sorted in parallel and numbered within their partitions. Only one summary row per
    partition is collected to convert the local numbers to global ones.
    """
    id_cols = {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.count("*"), F.min("_id")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    rows_before = 0
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = rows_before + 1 - first_id
        rows_before += row_count
    row_number = F.col("_id") + F.get(F.lit(offsets), F.col("_part"))
    return sorted_df.withColumn(output_col, row_number).drop(*id_cols)


def compute_quantile_boundaries(
    df: DataFrame, value_col: Column, num_slices: int
) -> list[float]:
    """Return ascending boundaries that split ``df`` into about ``num_slices`` equal parts."""
    num_slices = min(num_slices, _MAX_SLICES)
    if num_slices < 2:
        return []
    probabilities = [i / num_slices for i in range(1, num_slices)]
    values_df = df.select(value_col.cast("double").alias("value"))
    return sorted(
        set(values_df.approxQuantile("value", probabilities, 0.1 / num_slices))
    )


def compute_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> list[float]:
    """Return boundaries that split groups into task-sized slices, or ``[]`` if all groups fit."""
    num_tasks = math.ceil(max_group_size(df, keys) / rows_per_task)
    # Use finer slices because one group's values cover only part of the overall range.
    return (
        compute_quantile_boundaries(df, F.col(value_col), 4 * num_tasks)
        if num_tasks > 1
        else []
    )


def with_slice(df: DataFrame, value_col: str, boundaries: Sequence[float]) -> DataFrame:
    """Add ``_slice``, the ascending bucket index of ``value_col`` for the given boundaries."""
    if not boundaries:
        return df.withColumn("_slice", F.lit(0.0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=value_col,
        outputCol="_slice",
    )
    return bucketizer.transform(df)


def with_rank_counts(
    df: DataFrame,
    value_col: str,
    groupings: dict[str, Sequence[str]],
    salt: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """For each named grouping, add ``<name>_higher``, ``<name>_lower`` and ``<name>_rows``.

    These count the group's rows with a higher ``value_col``, with a lower one, and in total. Values
    must be finite, keys must not be null, and the coarsest grouping must come first.

    Groups larger than ``rows_per_task`` are split into value ranges that are ranked in parallel.
    Each boundary value gets its own range, so a heavily skewed value is distributed across tasks by
    the ``salt`` column instead of being sorted.
    """
    df = materialize(df)
    boundaries = compute_slice_boundaries(
        df, next(iter(groupings.values())), value_col, rows_per_task
    )
    if not boundaries:
        for name, keys in groupings.items():
            df = _rank_whole_groups(df, value_col, name, keys)
        return df

    splits = sorted(
        {*boundaries, *(math.nextafter(boundary, math.inf) for boundary in boundaries)}
    )
    salt_bucket = F.when(
        F.col(value_col).isin(boundaries), F.pmod(F.xxhash64(salt), F.lit(len(splits)))
    )
    sliced_df = with_slice(
        df.withColumn(value_col, F.col(value_col) + 0.0), value_col, splits
    )
    ranked_df = sliced_df.withColumn("_salt", salt_bucket)
    for name, keys in groupings.items():
        ranked_df = _rank_slices(
            ranked_df, _slice_offsets(sliced_df, keys), value_col, name, keys
        )
    return ranked_df.drop("_slice", "_salt")


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group's finite values. Keys must not be null.

    No group is sorted or collected. Each pass builds a histogram of the remaining values and keeps
    only the bin containing the median, until that bin has one distinct value or the two middle
    values fall into different bins. ``df`` is scanned three times, so it should be materialized.
    """
    candidates_df = df.select(*keys, F.col(value_col).alias("value")).filter(
        is_finite(F.col("value"))
    )
    brackets_df = materialize(
        candidates_df.groupBy(*keys).agg(
            ((F.count("*") + 1) / 2).alias("middle"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    medians_df = None
    candidates_df = _filter_to_brackets(candidates_df, brackets_df, keys)
    while True:
        narrowed_df = materialize(_narrow_brackets(candidates_df, keys))
        resolved_df = narrowed_df.filter(F.col("median").isNotNull()).select(
            *keys, "median"
        )
        medians_df = (
            resolved_df if medians_df is None else medians_df.unionByName(resolved_df)
        )
        brackets_df = narrowed_df.filter(F.col("median").isNull()).drop("median")
        if brackets_df.isEmpty():
            return medians_df
        candidates_df = materialize(
            _filter_to_brackets(candidates_df, brackets_df, keys)
        )


def _rank_whole_groups(
    df: DataFrame, value_col: str, prefix: str, keys: Sequence[str]
) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(value_col))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.count("*").over(full_window)
    return df.withColumns(
        {
            f"{prefix}_higher": (F.rank().over(rank_window) - 1).cast("bigint"),
            f"{prefix}_lower": row_count - F.count("*").over(rank_window),
            f"{prefix}_rows": row_count,
        }
    )


def _slice_offsets(sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each group and slice, count the rows in the slice, in higher slices and in the group."""
    group_window = Window.partitionBy(*keys)
    counts_df = sliced_df.groupBy(*keys, "_slice").agg(F.count("*").alias("_inside"))
    rows_above = F.sum("_inside").over(group_window.orderBy(F.desc("_slice"))) - F.col(
        "_inside"
    )
    return materialize(
        counts_df.withColumns(
            {"_above": rows_above, "_all": F.sum("_inside").over(group_window)}
        )
    )


def _rank_slices(
    sliced_df: DataFrame,
    offsets_df: DataFrame,
    value_col: str,
    prefix: str,
    keys: Sequence[str],
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice", "_salt").orderBy(
        F.desc(value_col)
    )
    rows_at_or_above = F.when(
        F.col("_salt").isNull(), F.count("*").over(slice_window)
    ).otherwise(F.col("_inside"))
    rank_cols = {
        f"{prefix}_higher": F.col("_above") + F.rank().over(slice_window) - 1,
        f"{prefix}_lower": F.col("_all") - F.col("_above") - rows_at_or_above,
        f"{prefix}_rows": F.col("_all"),
    }
    joined_df = sliced_df.join(broadcast_if_small(offsets_df), [*keys, "_slice"])
    return joined_df.withColumns(rank_cols).drop("_inside", "_above", "_all")


def _filter_to_brackets(
    candidates_df: DataFrame, brackets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined_df = candidates_df.select(*keys, "value").join(
        broadcast_if_small(brackets_df), list(keys)
    )
    return joined_df.filter(F.col("value").between(F.col("low"), F.col("high")))


def _narrow_brackets(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each bracket to the bins around its ``middle`` rank, or resolve its ``median``."""
    scaled = F.try_divide(F.col("value") - F.col("low"), F.col("high") - F.col("low"))
    bins_df = candidates_df.groupBy(
        *keys, "middle", F.rint(scaled * _HISTOGRAM_CELLS).alias("cell")
    ).agg(
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    last_rank = F.sum("rows").over(Window.partitionBy(*keys).orderBy("cell"))
    local_ranks_df = bins_df.withColumn(
        "middle", F.col("middle") - (last_rank - F.col("rows"))
    )
    median_bins_df = local_ranks_df.filter(
        F.col("middle").between(0.5, F.col("rows") + 0.5)
    )
    # With two bins, these are the middle values. With one, they match only if all its values match.
    lower, upper = F.min("high"), F.max("low")
    return median_bins_df.groupBy(*keys).agg(
        F.max("middle").alias("middle"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.when(lower <= upper, (lower + upper) / 2).alias("median"),
    )
