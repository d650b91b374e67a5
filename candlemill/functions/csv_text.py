"""Parsing, formatting and file naming for per-ticker CSV files with varying schemas."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.numeric import is_finite, whole_number

CSV_SUFFIX = ".csv"

# Quoting escapes commas only if the field starts with a quote, and never spans lines.
_FIELD_PATTERN = r'(?:"(?:[^"\n]++|"")*+"?+)?+[^,\n]*+'
_QUOTED_PATTERN = r'(?s)^"(.*)"$'
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$"
_INTEGER_PART_PATTERN = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}$"
# Enough decimal places for the smallest double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 330


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def first_line(text: Column) -> Column:
    """Return the first non-empty line without a byte-order mark, or an empty string if none."""
    return F.regexp_extract(text, r"^\x{FEFF}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip their enclosing quotes."""
    raw = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    unquoted = F.transform(
        raw, lambda field: F.regexp_replace(field, _QUOTED_PATTERN, "$1")
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def exceeds_field_count(text: Column, max_fields: Column) -> Column:
    """Check whether any line after the first has more than ``max_fields`` fields."""
    return F.regexp_like(
        text, F.format_string(rf"\n(?:{_FIELD_PATTERN},){{%d}}", max_fields)
    )


def parse_number(field: Column) -> Column:
    """Parse a finite decimal number, returning null if invalid.

    A plain cast would also accept ``12f`` or ``0x1p3``.
    """
    number = F.when(field.rlike(_NUMBER_PATTERN), field).try_cast("double")
    # Unlike a comparison, nullif does not re-evaluate the cast. The pattern already rejects NaN.
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_count(field: Column) -> Column:
    """Parse a number truncated toward zero; exact up to 64 bits and null on overflow."""
    integer_part = F.regexp_extract(field, _INTEGER_PART_PATTERN, 1)
    return F.when(integer_part != "", integer_part.try_cast("bigint")).otherwise(
        whole_number(parse_number(field))
    )


def parse_date(field: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(field.rlike(_ISO_DATE_PATTERN), field).try_cast("date")


def parse_label(field: Column) -> Column:
    """Return the string unchanged, or null if it is empty."""
    return F.nullif(field, F.lit(""))


def format_plain_decimal(value: Column) -> Column:
    """Format a double at full precision without an exponent: 12345678.5, not 1.23456785E7."""
    # Adding zero turns -0.0 into 0.0.
    value = value + 0.0
    formatted = F.call_function("format_number", value, F.lit(_FULL_PRECISION_FORMAT))
    has_exponent = (F.abs(value) >= 1e7) | ((F.abs(value) < 1e-3) & (value != 0))
    return F.when(has_exponent & is_finite(value), formatted).otherwise(
        value.cast("string")
    )


def strip_csv_suffix(file_name: Column) -> Column:
    """Remove the extension from a CSV file name."""
    return F.left(file_name, F.length(file_name) - len(CSV_SUFFIX))


def encode_file_stem(ticker: Column) -> Column:
    """Percent-encode a ticker as a portable, non-hidden file stem. Typical tickers are unchanged."""
    stem = F.url_encode(ticker)
    escapes = {r"\+": "%20", r"\*": "%2A", r"^\.": "%2E", "^_": "%5F", "^$": "%"}
    for pattern, escape in escapes.items():
        stem = F.regexp_replace(stem, pattern, escape)
    return stem


def escape_file_name(file_name: Column) -> Column:
    """Escape a file name with :func:`encode_file_stem`, preserving any ``.csv`` extension."""
    escaped = F.concat(encode_file_stem(strip_csv_suffix(file_name)), F.lit(CSV_SUFFIX))
    return F.when(file_name.endswith(CSV_SUFFIX), escaped).otherwise(
        encode_file_stem(file_name)
    )


def decode_file_stem(stem: Column) -> Column:
    """Decode a stem from :func:`encode_file_stem` to its ticker; return other stems unchanged."""
    decoded = F.when(stem == "%", "").otherwise(F.try_url_decode(stem))
    return F.when(
        stem.contains("%") & (encode_file_stem(decoded) == stem), decoded
    ).otherwise(stem)
