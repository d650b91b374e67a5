"""Synthetic market data with deliberate corruption and edge cases.

It violates patterns in real data that the jobs must not rely on: tickers contain special
characters, prices have up to four decimals, and sequence numbers, delivery ids and arrival times
are ordered independently.
"""

import datetime as dt
import math
import random

from tests.tables import AS_OF, TOKYO, watchlist_rows

TICKERS = [
    "A.T",
    "a.t",
    "007",
    "7",
    "B,C",
    'Q"T',
    "x/y=z%41",
    "Ｚ.T",
    "𠮷.T",
    "é",
    "NULL",
    "*",
    " pad ",
]
_EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -3.5,
    0.004,
    0.005,
    2.675,
    0.125,
]
_PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
_UNREADABLE_CSV_FILES = {
    "*.csv": "date,close\n2025-01-06,1\n2025-01-07,1,2\n",
    "null.csv": None,
    "blank.csv": "\ufeff\r\n",
    "upper.csv": "DATE,CLOSE\n2025-01-06,1\n",
    "opens.csv": "date,open\n2025-01-06,1\n",
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables."""
    rng = random.Random(seed)
    calendar = [
        AS_OF - dt.timedelta(days=days_ago)
        for days_ago in range(420, -3, -1)
        if days_ago % 7 != 5
    ]
    market_returns = [rng.gauss(0, 0.02) for _ in calendar]
    bars = {
        ticker: _generate_random_walk(rng, ticker, calendar, market_returns)
        for ticker in TICKERS
    }
    lines = [
        rng.choice(["{}", "　{} # x", "{}\xa0extra", "\t{}#y"]).format(t)
        for t in TICKERS
    ]
    snapshot = (
        {"ticker": ticker, "datetime": time, "high": 6.125, "close": 5.0, "volume": 1}
        for ticker in [*TICKERS[::2], "delisted"]
        for time in (dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 6, 9, 9))
    )
    return {
        "watchlist_lines": watchlist_rows(
            "# list", "", *rng.sample(lines, 11), lines[0], "unknown", "#7"
        ),
        "ticker_sectors": [
            {
                "ticker": ticker,
                "sector": rng.choice(["steel"] * 6 + ["Steel", "unknown", None]),
            }
            for ticker in TICKERS[1:]
        ],
        "daily_history": _generate_history(rng, bars),
        "history_files": [
            _generate_csv_file(rng, ticker, bars[ticker]) for ticker in TICKERS[:-2]
        ]
        + [
            {"file_name": name, "csv_text": text}
            for name, text in _UNREADABLE_CSV_FILES.items()
        ],
        "daily_feed": _build_feed_rows(rng, _generate_daily_downloads(rng, bars)),
        "intraday_feed": _build_feed_rows(rng, _generate_intraday_downloads(rng, bars)),
        "intraday_snapshot": list(snapshot),
    }


def _generate_random_walk(rng, ticker, calendar, market_returns) -> list[dict]:
    price, decimals = rng.choice([0.8, 30, 2500, 4e6]), rng.choice([0, 2, 2, 3, 4])
    ticker_volatility = rng.choice([0.003, 0.012, 0.03])
    rows = []
    for day_index, (date, market_return) in enumerate(zip(calendar, market_returns)):
        if not 100 < day_index < 130:
            price *= math.exp(market_return + rng.gauss(0, ticker_volatility))
        spread = rng.expovariate(80)
        factors = (
            1 + spread / 3,
            1 + spread,
            1 - spread,
            1,
            0.5 if day_index < 60 else 1,
        )
        prices = {
            name: round(price * factor, decimals)
            for name, factor in zip(_PRICE_COLUMNS, factors)
        }
        rows.append(
            {
                "ticker": ticker,
                "date": date,
                "volume": int(rng.paretovariate(1)),
                **prices,
            }
        )
    return rows


def _inject_faults(rng, row: dict, fault_rate: float) -> dict:
    faults = {
        name: rng.choice(_EDGE_CASE_VALUES)
        for name in _PRICE_COLUMNS
        if rng.random() < fault_rate
    }
    if rng.random() < fault_rate:
        faults["volume"] = rng.choice([None, -7, 0, 2**40])
    return row | faults


def _generate_history(rng, bars) -> list[dict]:
    rows = []
    for ticker_index, ticker in enumerate(rng.sample(TICKERS, len(TICKERS) - 1)):
        ticker_bars = bars[ticker][rng.choice([0, 0, 200]) : -12][
            : {0: 1, 1: 14, 2: 90}.get(ticker_index)
        ]
        num_unadjusted = rng.choice([0, 0, 30, len(ticker_bars)])
        for row_index, row in enumerate(ticker_bars):
            # Leave recent rows intact so that enough tickers have returns on all the latest dates.
            is_old = row_index < len(ticker_bars) - 65
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2]) if is_old else 1):
                corrupted = _inject_faults(
                    rng, row, 0.03 if is_old and ticker_index % 3 else 0
                )
                rows.append(
                    corrupted
                    | ({"adj_close": None} if row_index < num_unadjusted else {})
                )
    row_ids = rng.sample(range(-(10**6), 10**6), len(rows))
    return [row | {"row_id": row_id} for row, row_id in zip(rows, row_ids)]


def _generate_csv_file(rng, ticker, bars) -> dict:
    header = rng.sample(
        ["date", "close", "volume", "memo", *_PRICE_COLUMNS], rng.choice([8, 9, 9, 9])
    )
    dirty_values = [
        "N/A",
        "",
        " 12.5 ",
        '"13"',
        "1e2",
        "12f",
        "2025-02-30",
        "2025-1-6",
        '5" disk',
        "1e999",
    ]
    lines = [",".join(header)]
    for row in rng.choices(bars, k=60):
        row = _inject_faults(rng, row, 0.05) | {"memo": '"a ""b"", c"'}
        fields = [
            rng.choice(dirty_values) if rng.random() < 0.05 else str(row[name])
            for name in header
        ]
        lines.append(",".join(fields[: rng.choice([0, 3] + [9] * 20)]))
    if rng.random() < 0.15:
        lines.append("," * len(header))
    text = rng.choice(["", "\ufeff", "\n"]) + rng.choice(["\n", "\r\n"]).join(lines)
    suffix = rng.choice([".csv"] * 9 + [".csv.bak"])
    return {
        "file_name": ticker + suffix,
        "csv_text": rng.choice([text] * 12 + [None, ""]),
    }


def _generate_daily_downloads(rng, bars):
    for ticker in rng.choices(TICKERS[1:], k=24):
        start = rng.choice([0, 250, 330, 330])
        rows = rng.choices(bars[ticker][start:], k=40)
        boundary_dates = (
            [dt.date(2023, 6, 27), dt.date(2023, 6, 28)] if start == 0 else []
        )
        rows += [rows[0] | {"date": date} for date in boundary_dates]
        times = [dt.time(0), dt.time(0), dt.time(23, 59, 59, 999999)]
        timestamps = (
            dt.datetime.combine(row["date"], rng.choice(times), TOKYO) for row in rows
        )
        yield [row | {"ts": timestamp} for row, timestamp in zip(rows, timestamps)]


def _generate_intraday_downloads(rng, bars):
    times = "09:00 09:00:00.75 09:15 11:15 11:19:59 11:20 12:00 12:30 15:15".split()
    for ticker in rng.choices(TICKERS[1:], k=40):
        sessions = bars[ticker][-rng.choice([8, 16]) :][:8]
        has_timezone = rng.random() < 0.7
        scale, rows = rng.choice([1, 1, 1.7]), []
        for row in rng.choices(sessions, k=rng.choice([1, 50, 50])):
            time = dt.datetime.combine(
                row["date"], dt.time.fromisoformat(rng.choice(times))
            )
            ts_field = (
                {"ts": time.replace(tzinfo=TOKYO)}
                if has_timezone
                else {"ts_local": time}
            )
            scaled = row | {"close": row["close"] * scale}
            rows.append(scaled | ts_field if rng.random() < 0.95 else scaled)
        yield rows


def _build_feed_rows(rng, downloads) -> list[dict]:
    rows = []
    for download in downloads:
        delivery_id = rng.randrange(-5, 25)
        fault_rate = rng.choice([0, 0.05, 0.05, 1])
        for row in download:
            fetched_at = dt.datetime(2025, 6, 24, tzinfo=TOKYO) + dt.timedelta(
                hours=delivery_id * 7 % 72, minutes=rng.choice([0, 0, 59, 60])
            )
            overrides = {"delivery_id": delivery_id, "fetched_at": fetched_at}
            if rng.random() < 0.1:
                overrides["volume"] = rng.choice([math.nan, 12.9, -0.5, 1e19])
            rows.append(_inject_faults(rng, row, fault_rate) | overrides)
    sequence_numbers = rng.sample(range(-999, 9999), len(rows))
    sequenced_rows = [row | {"seq": seq} for row, seq in zip(rows, sequence_numbers)]
    return sequenced_rows + rng.choices(sequenced_rows, k=len(sequenced_rows) // 5)
