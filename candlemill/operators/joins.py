"""Joins against tables that are usually small but grow with the number of tickers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.session import materialize

BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 48


def fits_in_bytes(df: DataFrame, limit: int) -> bool:
    """Check whether a flat DataFrame's estimated size is within ``limit`` bytes. Triggers a job."""
    return df.agg(_total_bytes(df)).first()[0] <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a flat DataFrame if its estimated size is within ``limit`` bytes.

    Larger tables use a shuffle join, where adaptive execution handles skewed keys. Estimating the
    size executes the plan, so pass a DataFrame that is materialized or cheap to compute.
    """
    return F.broadcast(df) if fits_in_bytes(df, limit) else df


class KeyFilter:
    """A reusable filter on a set of keys, such as the listed tickers, whose size is computed once.

    A short list becomes a pushdown predicate that lets the scan skip files and pages. A set within
    ``limit`` bytes is broadcast, and a larger one uses a shuffle join. Keys must not be null.
    """

    def __init__(
        self, keys: DataFrame, limit: int = BROADCAST_BYTES, short_list: int = 256
    ):
        self.keys = keys
        range_cols = [
            name
            for name, dtype in keys.dtypes
            if dtype in ("date", "timestamp", "bigint")
        ]
        bounds = (F.array(F.min(name), F.max(name)) for name in range_cols)
        stats = keys.agg(F.count("*"), _total_bytes(keys), *bounds).toArrow()
        row_count, size_bytes, *bounds = (column[0].as_py() for column in stats.columns)
        self._spans = dict(zip(range_cols, bounds))
        self.is_empty = row_count == 0
        self._is_small = size_bytes <= limit
        self._condition: Column | None = None
        if self._is_small and row_count <= short_list and len(keys.columns) == 1:
            self._condition = F.col(keys.columns[0]).isin(
                [key for (key,) in keys.collect()]
            )

    def keep(
        self, df: DataFrame, dedupe: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the rows of ``dedupe(df)`` whose key is in the set.

        A small set is applied first, so that other keys are never shuffled. A large set is joined
        last, after ``dedupe`` has removed any key skew.
        """
        if self._condition is not None:
            return dedupe(df.filter(self._condition))
        # Min/max bounds on time and sequence columns let the scan skip older files.
        for name, (min_value, max_value) in self._spans.items():
            df = df.filter(F.col(name).between(min_value, max_value))
        if self._is_small:
            return dedupe(self._join(df, F.broadcast(self.keys), "left_semi"))
        # Use an inner join because Spark may push a semi-join below the deduplication.
        return self._join(dedupe(df), self.keys.distinct(), "inner")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if self._condition is not None:
            return df.filter(~self._condition)
        return self._join(df, self.broadcast_if_small(self.keys), "left_anti")

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set."""
        if self._condition is not None:
            return df.withColumn(output_col, self._condition)
        lookup_df = self.broadcast_if_small(
            self.keys.distinct().withColumn(output_col, F.lit(True))
        )
        return df.join(lookup_df, self.keys.columns, "left").fillna(False, output_col)

    def broadcast_if_small(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if the key set is small. It must be narrow, with at most one row per key."""
        return F.broadcast(df) if self._is_small else df

    def _join(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return df.join(keys, self.keys.columns, how).select(*df.columns)


def build_key_filter(df: DataFrame, among: KeyFilter | None = None) -> KeyFilter:
    """Build a filter from the distinct tickers in ``df``, optionally restricted to ``among``."""
    tickers_df = df.select("ticker")
    distinct_df = (
        among.keep(tickers_df, DataFrame.distinct) if among else tickers_df.distinct()
    )
    return KeyFilter(materialize(distinct_df))


def asof_join(dates_df: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Match each ticker and date in ``dates_df`` to the latest earlier row in ``levels_df``.

    Returns ``ticker``, ``date``, ``level_date`` and the other columns of ``levels_df``, which are
    null if there is no earlier row. Both sides are unioned and ordered by date per ticker, which
    takes one sort and avoids a range join on dates.
    """
    value_cols = [name for name in levels_df.columns if name not in ("ticker", "date")]
    level = F.struct(F.col("date").alias("level_date"), *value_cols)
    lookup_df = levels_df.select(
        "ticker", "date", level.alias("level"), F.lit(False).alias("asked")
    )
    query_df = (
        dates_df.select("ticker", "date").distinct().withColumn("asked", F.lit(True))
    )
    asof_window = (
        Window.partitionBy("ticker")
        .orderBy("date", F.desc("asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lookup_df.unionByName(query_df, allowMissingColumns=True)
        .withColumn("level", F.last("level", ignorenulls=True).over(asof_window))
        .filter("asked")
        .select("ticker", "date", "level.*")
    )


def _total_bytes(df: DataFrame) -> Column:
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))
