"""Deduplication by key and measurement of key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row according to ``order_by``.

    Spark applies the limit in every map task before the shuffle, so a key with millions of
    duplicates shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the largest row count of any key. Reads only key columns and combines map-side."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
