"""Helpers for building small input tables. All tickers and prices are synthetic."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.sources.market_data import MarketData

SCHEMAS = {
    "watchlist_lines": schemas.WATCHLIST_LINES,
    "ticker_sectors": schemas.TICKER_SECTORS,
    "daily_history": schemas.DAILY_HISTORY,
    "history_files": schemas.HISTORY_FILES,
    "intraday_snapshot": schemas.INTRADAY_BAR,
    **schemas.FEED_SCHEMAS,
}
TOKYO = dt.timezone(dt.timedelta(hours=9))
AS_OF = dt.date(2025, 6, 27)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_offset: int) -> dt.date:
    """Return a date offset from 2024-01-01, which is well within the feed's two-year window."""
    return dt.date(2024, 1, 1) + dt.timedelta(days=day_offset)


def datetime_at(day_offset: int, time: str = "00:00") -> dt.datetime:
    """Return a naive datetime for the given day offset and time of day."""
    return dt.datetime.combine(day(day_offset), dt.time.fromisoformat(time))


def make_bar(close, **values) -> dict:
    """Build an OHLCV bar with default prices derived from `close`."""
    base_price = close if close and close > 0 else 100
    defaults = {
        "open": base_price,
        "high": base_price + 1,
        "low": base_price - 1,
        "close": close,
        "volume": 100,
    }
    return {"ticker": "A", **defaults, "adj_close": close, **values}


def history_row(row_id: int, day_offset: int, close, **values) -> dict:
    """Build a daily history row."""
    return make_bar(close, row_id=row_id, date=day(day_offset), **values)


def feed_row(seq: int, day_or_time: int | dt.datetime, close, **values) -> dict:
    """Build a feed row for a day offset or a naive datetime in Tokyo time."""
    event_time = (
        datetime_at(day_or_time) if isinstance(day_or_time, int) else day_or_time
    )
    fetched_at = dt.datetime.combine(AS_OF, dt.time(16), TOKYO)
    delivery = {
        "delivery_id": 1,
        "fetched_at": fetched_at,
        "ts": event_time.replace(tzinfo=TOKYO),
    }
    return make_bar(close, seq=seq, **(delivery | values))


def watchlist_rows(*lines: str) -> list[dict]:
    """Build watchlist rows with 1-based line numbers."""
    return [
        {"line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from dicts. Missing fields become null and extra keys are ignored."""
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in schemas.column_types(schema).items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_input_df(spark: SparkSession, table: str, rows) -> DataFrame:
    """Create an in-memory DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS[table]), SCHEMAS[table])


def make_series_df(spark: SparkSession, closes, **columns) -> DataFrame:
    """Create consecutive daily bars for one ticker. Each keyword supplies a column's values."""
    rows = (
        history_row(
            n, n, close, **{name: values[n] for name, values in columns.items()}
        )
        for n, close in enumerate(closes)
    )
    return make_input_df(spark, "daily_history", rows).drop("row_id")


def write_table(path: Path, table: str, rows) -> None:
    """Write rows to a single Parquet file with the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), path)


def make_market_data(spark: SparkSession, folder: Path, **tables) -> MarketData:
    """Write all input tables to `folder` and return its MarketData. Omitted tables are empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return MarketData(spark, str(folder))
