"""Helpers for inspecting Spark results and query plans, and comparing results against DuckDB."""

import contextlib
import io

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.tables import SCHEMAS

# Unrounded floats depend on summation order and get a tolerance; other columns must match exactly.
UNROUNDED_COLUMNS = {
    "avg_gain",
    "avg_loss",
    "benchmark_return",
    "benchmark_value",
    "correlation",
    "ema12",
    "ema26",
    "mean_return",
    "mean_sessions",
    "median_return",
    "previous_share",
    "relative_volume",
    "share_of_peak",
    "std20",
    "strategy_return",
    "strategy_value",
    "turnover",
    "turnover_share",
    "usual_volume",
    "volume_ratio",
    "vwap",
}


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    result: DataFrame | pa.Table, expected: pa.Table, unrounded=UNROUNDED_COLUMNS
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values, expected_values = (
            actual[name].to_pylist(),
            expected[name].to_pylist(),
        )
        mismatches = np.array(
            [a != b for a, b in zip(actual_values, expected_values)], dtype=bool
        )
        if name in unrounded:
            actual_values, expected_values = np.array(
                actual_values, dtype=float
            ), np.array(expected_values, dtype=float)
            mismatches &= ~np.isclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-12
            )
        example_indices = np.flatnonzero(mismatches)[:2]
        assert not mismatches.any(), (
            f"{name} differs on {mismatches.sum()} rows:\n"
            f"{actual.take(example_indices).to_pylist()}\n{expected.take(example_indices).to_pylist()}"
        )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list, sorted by ``order_by`` (ticker and date by default)."""
    return [
        row[column] for row in df.orderBy(*(order_by or ("ticker", "date"))).collect()
    ]


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and sum its scans' output rows. The plan must be built with AQE disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextlib.contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
