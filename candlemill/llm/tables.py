"""DataFrame helpers for intermediate results, lookups and bounded samples."""

import itertools
import json
from collections.abc import Callable, Iterable, Mapping
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.joins import broadcast_if_small
from candlemill.sources.filesystem import scratch_folder

T = TypeVar("T")


def persist_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, where it survives executor loss, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from a few config rows. Unlike ``createDataFrame``, it needs no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for n in itertools.count()
        if (name := f"_{base_name}{n}") not in existing_names
    )


def with_lookup(
    docs_df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``lookup_df`` and add the columns that ``derive_columns`` computes from each match.

    The first column of ``lookup_df`` is its join key and must be unique. ``derive_columns`` receives
    the matching row as a struct, which is null if there is no match.
    """
    key_col = unique_column_name(docs_df, "key")
    match_col = unique_column_name(docs_df, "found")
    keyed_lookup_df = lookup_df.select(
        F.col(lookup_df.columns[0]).alias(key_col), F.struct("*").alias(match_col)
    )
    joined_df = docs_df.withColumn(key_col, join_key).join(
        keyed_lookup_df, key_col, "left"
    )
    return joined_df.withColumns(derive_columns(F.col(match_col))).drop(
        key_col, match_col
    )


def balanced_sample(df: DataFrame, label_col: str, rows_per_label: int) -> DataFrame:
    """Sample about ``rows_per_label`` rows for each non-null label, using a hash of ``doc_id``.

    Labels with fewer rows are kept in full. The result never exceeds ``rows_per_label`` times the
    number of labels, and ``population`` holds each label's total row count. No label's rows are
    fully sorted or collected: the count scales the hash to an expected rank that filters the scan.
    """
    label_counts_df = persist_table(
        df.dropna(subset=label_col)
        .groupBy(label_col)
        .agg(F.count("*").alias("population"))
    )
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    return (
        df.join(broadcast_if_small(label_counts_df), label_col)
        .withColumn("expected_rank", hash_fraction * F.col("population"))
        .filter(F.col("expected_rank") < rows_per_label)
        .orderBy("expected_rank", *df.columns)
        .limit(rows_per_label * label_counts_df.count())
        .drop("expected_rank")
    )


class WorkerState(Generic[T]):
    """A value that each Python worker deserialises once and reuses across tasks, with its caches.

    Plain broadcasts are pickled by reference, which would require this package on the executors.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._shared = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        """The worker-local copy, deserialised on first access."""
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]
