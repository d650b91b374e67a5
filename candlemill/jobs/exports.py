"""CSV exports of the daily history and the 15-minute intraday snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.jobs.intraday import current_snapshot
from candlemill.operators.daily import stored_series
from candlemill.operators.indicators import enrich, enrich_for_files
from candlemill.schemas import ENRICHED_BAR, INTRADAY_BAR
from candlemill.sources.csv_export import (
    describe_ticker_files,
    read_ticker_files,
    write_csv_edition,
    write_series_files,
    write_ticker_files,
)
from candlemill.sources.market_data import MarketData
from candlemill.sources.versioned import publish_table

RECENT_SESSIONS = 30


def export_history(data: MarketData, output: str) -> DataFrame:
    """Export each ticker's history with indicators and publish a manifest built from the files.

    The manifest lists only this export's files. Any others in the folder are from earlier exports.
    """
    export_dir = f"{output}/daily_csv"
    series = stored_series(data.current_history(output))
    written_files = write_series_files(enrich_for_files(series), export_dir)
    return publish_table(
        describe_ticker_files(written_files, export_dir, ENRICHED_BAR),
        f"{export_dir}_manifest",
    )


def export_recent(
    data: MarketData, output: str, sessions: int = RECENT_SESSIONS
) -> DataFrame:
    """Export each listed ticker's latest sessions, with indicators computed on its full history."""
    series = data.listed_tickers().keep(data.current_history(output), stored_series)
    recent_bars = enrich(series).filter(F.col("sessions_back") < sessions)
    return write_csv_edition(recent_bars, f"{output}/recent_csv")


def export_snapshot(data: MarketData, output: str) -> DataFrame:
    """Export each ticker's current 15-minute snapshot."""
    export_dir = f"{output}/intraday_csv"
    bars = current_snapshot(data, output).drop("delivery_id")
    write_ticker_files(bars, export_dir, "datetime")
    return read_ticker_files(data.spark, export_dir, INTRADAY_BAR)
