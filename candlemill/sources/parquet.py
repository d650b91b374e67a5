"""Parquet I/O with explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import column_names

# Fail on corrupt or missing files regardless of session config; skipping them would lose data.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read Parquet by column name, ignoring extra columns and filling missing ones with nulls."""
    df = spark.read.schema(schema).options(**_STRICT_READ_OPTIONS).parquet(*paths)
    return df.selectExpr(*column_names(schema))


def require_columns(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> None:
    """Raise ``ValueError`` on missing required columns, which would make every row look invalid."""
    existing_columns = {
        name.lower()
        for name in spark.read.options(**_STRICT_READ_OPTIONS).parquet(path).columns
    }
    if missing := [name for name in required_columns if name not in existing_columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")


def clustered(rows: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition and sort by ``sort_columns`` to enable data skipping on the written files."""
    return rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), marked: bool = True
) -> None:
    """Write Parquet files to a new folder, adding a ``_SUCCESS`` marker if ``marked`` is true."""
    # Prices have high cardinality, so attempting dictionary encoding only adds overhead.
    options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype in ("double", "bigint")
    }
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = str(marked).lower()
    rows.write.partitionBy(*partition_by).options(**options).parquet(path)
