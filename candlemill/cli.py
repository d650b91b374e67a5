"""Command line: run a batch job, follow a feed, or evaluate a named query."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from candlemill.functions.clock import exchange_today
from candlemill.jobs import (
    data_folder,
    exports,
    forecasts,
    history,
    intraday,
    maintenance,
    run_log,
)
from candlemill.operators.assembly import RESERVES
from candlemill.plans.catalog import named_queries
from candlemill.plans.defaults import TRAINING_CUTOFF
from candlemill.session import build_session, tune_shuffle_partitions
from candlemill.sources.filesystem import total_bytes
from candlemill.sources.market_data import MarketData
from candlemill.sources.parquet import write_parquet
from candlemill.sources.text import DEFAULT_TICKERS
from candlemill.sources.upkeep import GRACE_SECONDS
from candlemill.streaming.daily import HistoryStream, LateBarStream
from candlemill.streaming.health import FeedHealthStream
from candlemill.streaming.intraday import (
    BarIndicatorStream,
    BreakoutAlertStream,
    SessionBarStream,
    SnapshotStream,
)
from candlemill.streaming.job import PUBLISH_SECONDS
from candlemill.streaming.market import MarketStream

JOBS = {
    "daily": history.refresh_history,
    "summary": history.publish_summary,
    "backfill": history.backfill_history,
    "import-csv": history.import_history,
    "merge": history.merge_history,
    "restate": history.restate_history,
    "rebase": history.rebase_history,
    "quarantine": history.quarantine_feed,
    "catch-up": run_log.replay_runs,
    "intraday": intraday.refresh_snapshot,
    "archive": intraday.archive_bars,
    "versions": intraday.archive_versions,
    "export-history": exports.export_history,
    "export-recent": exports.export_recent,
    "export-intraday": exports.export_snapshot,
    "publish": data_folder.publish_folder,
    "daily-files": data_folder.refresh_daily_files,
    "forecast-direction": forecasts.forecast_direction,
    "forecast-range": forecasts.forecast_range,
    "upkeep": maintenance.run_with_upkeep,
    "compact": maintenance.compact_tables,
    "obsolete": maintenance.list_obsolete,
}
STREAMS = {
    "daily": HistoryStream,
    "market": MarketStream,
    "late-bars": LateBarStream,
    "intraday": SnapshotStream,
    "session-bars": SessionBarStream,
    "bar-indicators": BarIndicatorStream,
    "breakout-alerts": BreakoutAlertStream,
    "feed-health": FeedHealthStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    tune_shuffle_partitions(spark, total_bytes(spark, args.data))
    data = MarketData(
        spark,
        args.data,
        watchlist_file=args.watchlist,
        default_tickers=args.default_tickers,
        csv_folder=args.csv_folder,
        new_store=args.new_store,
    )
    args.command(data, args)


def _run_job(data: MarketData, args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    job(data, args.output, **_date_kwargs(job, args), **_option_kwargs(job, args))


def _run_stream(data: MarketData, args: argparse.Namespace) -> None:
    stream_cls = STREAMS[args.name]
    # A long-running stream must not be pinned to its start date.
    date_kwargs = _date_kwargs(stream_cls, args) if args.as_of else {}
    job = stream_cls(
        data, args.output, **date_kwargs, **_option_kwargs(stream_cls, args)
    )
    job.grace_seconds = args.grace_seconds
    if args.landing:
        job.follow(args.landing, args.every, args.publish_seconds, args.batch_bytes)
    else:
        job.replay()


def _run_query(data: MarketData, args: argparse.Namespace) -> None:
    query = named_queries()[args.name]
    result = query(data.spark, data.folder, **_date_kwargs(query, args))
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=False)


def _date_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, dt.date]:
    """Return the date options that ``target`` accepts, as keyword arguments."""
    dates = {"as_of": args.as_of or exchange_today(), "cutoff": args.cutoff}
    return {
        name: dates[name]
        for name in inspect.signature(target).parameters
        if name in dates
    }


def _option_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, bool | int]:
    """Return the non-date options that ``target`` accepts, as keyword arguments."""
    params = inspect.signature(target).parameters
    return {
        name: getattr(args, name)
        for name in ("summary_table", "reserves")
        if name in params
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    parser.set_defaults(
        watchlist=None, default_tickers=(), csv_folder=None, new_store=False
    )
    subparsers = parser.add_subparsers(required=True)

    run = _add_command(subparsers, "run", "run a batch job", JOBS, _run_job)
    _add_store_options(run)

    stream = _add_command(
        subparsers, "stream", "keep tables current", STREAMS, _run_stream
    )
    _add_store_options(stream)
    stream.add_argument(
        "--landing", help="folder with a subfolder per feed; else replay --data"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    stream.add_argument(
        "--publish-seconds",
        type=int,
        default=PUBLISH_SECONDS,
        help="how often a running stream rewrites its summary file",
    )
    stream.add_argument(
        "--grace-seconds",
        type=float,
        default=GRACE_SECONDS,
        help="how long readers may use the stream's superseded files before it removes them",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="cut a backlog into batches of this size, which may end within a download",
    )
    stream.add_argument(
        "--reserves",
        type=int,
        default=RESERVES,
        help="intraday, market: how many downloads of one ticker may be unfinished at a time",
    )

    for command in (run, stream):
        command.add_argument(
            "--summary-table",
            action="store_true",
            help="daily, backfill, daily-files: write the summary as a table, not as one file",
        )

    query = _add_command(
        subparsers, "query", "evaluate a named query", named_queries(), _run_query
    )
    query.add_argument(
        "--output", help="new folder for the result as Parquet; else print it"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to print")
    return parser


def _add_command(
    subparsers,
    name: str,
    help_text: str,
    choices: Mapping[str, Callable],
    handler: Callable,
) -> argparse.ArgumentParser:
    choice_lines = (
        f"  {key:28}{inspect.getdoc(target).splitlines()[0]}"
        for key, target in choices.items()
    )
    command = subparsers.add_parser(
        name,
        help=help_text,
        epilog="\n".join(["names:", *choice_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(command=handler)
    command.add_argument(
        "name", choices=choices, metavar="NAME", help="one of the names below"
    )
    command.add_argument("--data", required=True, help="folder of the input tables")
    command.add_argument(
        "--as-of", type=dt.date.fromisoformat, help="default: today in Tokyo"
    )
    command.add_argument(
        "--cutoff",
        type=dt.date.fromisoformat,
        default=TRAINING_CUTOFF,
        help="models learn only from days before this date",
    )
    command.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    command.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting that overrides the library's own default",
    )
    return command


def _add_store_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", required=True, help="folder of the maintained tables"
    )
    command.add_argument(
        "--watchlist", help="watch-list text file, instead of the table"
    )
    command.add_argument(
        "--default-tickers",
        nargs="*",
        default=DEFAULT_TICKERS,
        help="tickers to use if that file is missing",
    )
    command.add_argument(
        "--csv-folder", help="per-ticker CSV files, instead of the table"
    )
    command.add_argument(
        "--new-store", action="store_true", help="start without stored bars"
    )
