"""Import a manually maintained store with one CSV file per ticker.

Spark's CSV reader applies a schema by position, so it would silently misread files with a different
column order. This module resolves columns by name from each file's header.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.csv_text import (
    CSV_SUFFIX,
    csv_fields,
    split_lines,
    first_line,
    exceeds_field_count,
    parse_count,
    parse_date,
    parse_number,
    decode_file_stem,
    strip_csv_suffix,
)
from candlemill.operators.joins import KeyFilter, broadcast_if_small
from candlemill.schemas import BAR_VALUES
from candlemill.session import materialize
from candlemill.sources.listing import list_files, with_content

# Parse lines in chunks to distribute a very large file across tasks.
_LINES_PER_CHUNK = 1000
_PARSERS = {
    "date": parse_date,
    **dict.fromkeys(BAR_VALUES, parse_number),
    "volume": parse_count,
}


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read CSV files into rows of ``file_name`` (``<ticker>.csv``) and ``csv_text``.

    A ``ticker=X`` partition folder takes precedence over the file name. ``is_disputed`` flags files
    that resolve to the same ticker. ``csv_text`` is null if the content is not valid UTF-8.
    """
    files = _list_csv_files(spark, folder, recursive=True)
    partition_value = F.nullif(
        F.regexp_extract("path", "(?:^|/)ticker=([^/]+)/[^/]*$", 1), F.lit("")
    )
    partition_ticker = F.try_url_decode(
        F.replace(partition_value, F.lit("+"), F.lit("%2B"))
    )
    file_ticker = decode_file_stem(strip_csv_suffix(F.substring_index("path", "/", -1)))
    named_files = files.withColumn(
        "file_name",
        F.concat(F.coalesce(partition_ticker, file_ticker), F.lit(CSV_SUFFIX)),
    )
    duplicate_names = materialize(
        named_files.groupBy("file_name").count().filter(F.col("count") > 1)
    )
    loaded_files = with_content(named_files, folder)
    return loaded_files.join(
        broadcast_if_small(duplicate_names), "file_name", "left"
    ).select(
        "file_name",
        F.try_validate_utf8(F.col("content").cast("string")).alias("csv_text"),
        F.col("count").isNotNull().alias("is_disputed"),
    )


def read_flat_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read top-level CSV files into rows of ``ticker``, ``file_name``, ``csv_text`` and ``content``.

    ``csv_text`` is null if the content is not valid UTF-8.
    """
    files = with_content(_list_csv_files(spark, folder), folder)
    ticker = decode_file_stem(strip_csv_suffix(F.col("path")))
    return files.withColumn("ticker", ticker).select(
        "ticker",
        F.concat("ticker", F.lit(CSV_SUFFIX)).alias("file_name"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("csv_text"),
        "content",
    )


def find_unreadable_files(
    files: DataFrame, payload_column: str = "csv_text"
) -> DataFrame:
    """Return the CSV files that fail validation, with their ``reason`` and ``payload_column``."""
    has_duplicate_ticker = (
        F.col("is_disputed") if "is_disputed" in files.columns else F.lit(False)
    )
    reason = F.when(has_duplicate_ticker, "several_files").otherwise(
        _unreadable_reason()
    )
    unreadable_files = (
        _with_header(files).withColumn("reason", reason).dropna(subset="reason")
    )
    return unreadable_files.select("file_name", "ticker", "reason", payload_column)


def parse_lines(
    files: DataFrame,
    unreadable_files: DataFrame,
    extra_parsers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Parse readable files into typed bars, keeping lines with a valid date and a positive close.

    ``row_id`` is the line number, used downstream to keep the first row when deduplicating dates.
    ``extra_parsers`` maps additional column names to their parsers.
    """
    parsers = {**_PARSERS, **(extra_parsers or {})}
    column_positions = (
        F.array_position("header", name).cast("int").alias(name) for name in parsers
    )
    numbered_lines = F.posexplode(split_lines(F.col("csv_text"))).alias(
        "row_id", "line"
    )
    lines = (
        _with_header(KeyFilter(unreadable_files.select("file_name")).drop(files))
        .select("ticker", *column_positions, "csv_text")
        .select("ticker", *parsers, numbered_lines)
        .repartition("ticker", F.floor(F.col("row_id") / _LINES_PER_CHUNK))
        .withColumn("fields", csv_fields(F.col("line")))
    )
    # A missing column has position 0, and an out-of-bounds index returns null. Headers and empty
    # lines need no special handling because they have no valid date.
    parsed_columns = (
        parse(F.get("fields", F.col(name) - 1)).alias(name)
        for name, parse in parsers.items()
    )
    # The inline generator blocks predicate pushdown, which would parse each line twice.
    # Keep the parsers outside the generator, or each number would be reparsed for every check.
    parsed_rows = lines.select("ticker", "row_id", *parsed_columns)
    bars = parsed_rows.select("ticker", "row_id", F.inline(F.array(F.struct(*parsers))))
    return bars.filter(F.col("date").isNotNull() & (F.col("close") > 0))


def _list_csv_files(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    return list_files(spark, folder, recursive).filter(
        F.col("path").endswith(CSV_SUFFIX)
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Filter to CSV files and add ``ticker`` and ``header`` columns."""
    return (
        files.filter(F.col("file_name").endswith(CSV_SUFFIX))
        .withColumn("ticker", strip_csv_suffix(F.col("file_name")))
        .withColumn("header", csv_fields(first_line(F.col("csv_text"))))
    )


def _unreadable_reason() -> Column:
    return (
        F.when(F.coalesce(first_line(F.col("csv_text")), F.lit("")) == "", "no_text")
        .when(~F.array_contains("header", "date"), "no_date_column")
        .when(~F.array_contains("header", "close"), "no_close_column")
        .when(
            exceeds_field_count(F.col("csv_text"), F.size("header")), "too_many_fields"
        )
    )
