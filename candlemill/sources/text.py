"""Readers for text files where line order matters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.ranking import with_global_row_number
from candlemill.schemas import WATCHLIST_LINES
from candlemill.sources import filesystem

# Tickers to track when the watchlist file is missing.
DEFAULT_TICKERS = (
    "8058.T",
    "8306.T",
    "8766.T",
    "9432.T",
    "9434.T",
    "4502.T",
    "8593.T",
    "3861.T",
    "1605.T",
    "9984.T",
)


def with_file_position(df: DataFrame, output_column: str) -> DataFrame:
    """Add 1-based row numbers in file order to a single-file scan, even if split across tasks."""
    sort_keys = {
        "_block": F.col("_metadata.file_block_start"),
        "_row": F.monotonically_increasing_id(),
    }
    return with_global_row_number(
        df.withColumns(sort_keys), output_column, *sort_keys
    ).drop(*sort_keys)


def read_watchlist_file(
    spark: SparkSession,
    path: str,
    default_tickers: Sequence[str] = DEFAULT_TICKERS,
    numbered: bool = True,
) -> DataFrame:
    """Read the lines of a UTF-8 watchlist, falling back to ``default_tickers`` if it is missing."""
    if not filesystem.exists(spark, path):
        return spark.createDataFrame(
            list(enumerate(default_tickers, start=1)), WATCHLIST_LINES
        )
    lines = spark.read.text(path)
    line_text = F.col("value").alias("line_text")
    if not numbered:
        return lines.select(line_text)
    return with_file_position(lines, "line_no").select("line_no", line_text)
