"""Parse the watchlist of tickers to process, and look up their sectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.ranking import with_global_row_number

UNKNOWN_SECTOR = "unknown"

# Matches a line's first word, unless it is commented out. (?U) enables Unicode whitespace matching.
_FIRST_WORD_PATTERN = r"(?U)^\s*([^\s#]+)"


def extract_watchlist_entries(lines: DataFrame) -> DataFrame:
    """Extract the ``ticker`` from each line that has one, preserving ``line_no`` if present."""
    parsed_df = lines.withColumn(
        "ticker", F.regexp_extract("line_text", _FIRST_WORD_PATTERN, 1)
    )
    return parsed_df.filter(F.col("ticker") != "").drop("line_text")


def parse_watchlist(lines: DataFrame) -> DataFrame:
    """Return one row per ticker with its first line number, occurrence count and list position."""
    entries_df = extract_watchlist_entries(lines)
    tickers_df = entries_df.groupBy("ticker").agg(
        F.min("line_no").alias("first_line_no"), F.count("*").alias("times_listed")
    )
    return with_global_row_number(tickers_df, "list_no", "first_line_no")


def with_sector(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add each ticker's ``sector``, defaulting to ``unknown``."""
    joined_df = df.join(sectors, "ticker", "left")
    return joined_df.withColumn("sector", F.coalesce("sector", F.lit(UNKNOWN_SECTOR)))
