"""Schemas for the input tables and the main output tables."""

from pyspark.sql import DataFrame, SparkSession


def column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into an ordered mapping of column name to data type."""
    return dict(field.split() for field in schema.split(","))


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema, in order."""
    return tuple(column_types(schema))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in column_types(schema).items()
        )
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).limit(0), schema)


_PRICE_FIELDS = "open double, high double, low double, close double"
_DELIVERY_FIELDS = (
    "seq bigint, ticker string, delivery_id bigint, fetched_at timestamp, ts timestamp"
)
_MOVING_AVERAGE_FIELDS = "ma5 double, ma25 double, ma75 double, ma200 double"
_MOMENTUM_FIELDS = "rsi14 double, macd double, macd_signal double, macd_hist double"
_VOLATILITY_FIELDS = "bb_upper double, bb_mid double, bb_lower double, atr14 double"
_YEAR_HIGH_FIELDS = "week52_high double, week52_high_confidence string"
_INDICATOR_FIELDS = f"{_MOVING_AVERAGE_FIELDS}, {_MOMENTUM_FIELDS}, {_VOLATILITY_FIELDS}, {_YEAR_HIGH_FIELDS}"

DAILY_BAR = (
    f"ticker string, date date, {_PRICE_FIELDS}, volume bigint, adj_close double"
)
INTRADAY_BAR = f"ticker string, datetime timestamp_ntz, {_PRICE_FIELDS}, volume bigint"
ENRICHED_BAR = f"{DAILY_BAR}, {_INDICATOR_FIELDS}"
SUMMARY = (
    "ticker string, date date, close double, change double, change_pct double, volume bigint, "
    f"{_MOVING_AVERAGE_FIELDS}, ma25_div_pct double, {_MOMENTUM_FIELDS}, {_VOLATILITY_FIELDS}, trend_status string, "
    f"{_YEAR_HIGH_FIELDS}"
)

WATCHLIST_LINES = "line_no bigint, line_text string"
TICKER_SECTORS = "ticker string, sector string"
HISTORY_FILES = "file_name string, csv_text string"
DAILY_HISTORY = f"row_id bigint, {DAILY_BAR}"
DAILY_FEED = f"{_DELIVERY_FIELDS}, {_PRICE_FIELDS}, adj_close double, volume double"
INTRADAY_FEED = (
    f"{_DELIVERY_FIELDS}, ts_local timestamp_ntz, {_PRICE_FIELDS}, volume double"
)
FEED_SCHEMAS = {"daily_feed": DAILY_FEED, "intraday_feed": INTRADAY_FEED}

# row_id orders the raw rows of tickers that no run has processed yet. seq identifies a bar's source
# feed row. A bar is provisional if a stream may still receive an earlier row for its date.
_LINEAGE_FIELDS = "row_id bigint, seq bigint, is_provisional boolean"
# session_no is the row's position in its series; sessions_back counts the later rows at write time.
# The last row at write time stores the unrounded state of the recursive indicators in smoothing.
_INCREMENTAL_STATE_FIELDS = "session_no int, sessions_back int, smoothing array<double>"
HISTORY_TABLE = f"{ENRICHED_BAR}, {_LINEAGE_FIELDS}, {_INCREMENTAL_STATE_FIELDS}"
# delivery_id identifies the source download of a ticker's bars; it is null on seeded rows.
SNAPSHOT_TABLE = f"{INTRADAY_BAR}, delivery_id bigint"

OHLC = column_names(_PRICE_FIELDS)
OHLCV = (*OHLC, "volume")
BAR_VALUES = (*OHLCV, "adj_close")
INDICATOR_COLUMNS = column_names(_INDICATOR_FIELDS)
