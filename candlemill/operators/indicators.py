"""Technical indicators over time series of bars.

Each indicator defines its window expressions, an optional recurrence, and its output columns.
:func:`with_indicators` computes any combination with one shuffle, one sort and at most one Python
UDF pass. Windows count rows, not calendar days, and values are rounded last.
"""

import functools
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numeric import (
    MICROS_PER_CENT,
    MICROS_PER_UNIT,
    SUBUNITS_PER_CENT,
    exact_mean,
    simple_return,
    round_indicator,
    rounded_mean,
    split_cents,
    to_micros,
)
from candlemill.operators import trailing
from candlemill.operators.recurrence import Recurrence, run_recurrences
from candlemill.operators.windows import DAILY, Axis, LastFrame, Rolling
from candlemill.schemas import INDICATOR_COLUMNS

PRICE = "basis_price"
YEAR_SESSIONS = 252

_MICROS = "_micros"
_CENTS = "_cents"
_SPECKS = "_specks"
# Error bound for Spark's standard deviation, relative to the mean of the input values.
_STDDEV_TOLERANCE = 2.0**-50


class Indicator(ABC):
    """Base class for a group of related indicator columns.

    Columns prefixed with an underscore are intermediate. Instances must be immutable and hashable.
    """

    def windows(self, rolling: Rolling) -> dict[str, Column]:
        """Return the window expressions that the indicator needs."""
        return {}

    def digests(self) -> dict[str, Column]:
        """Return columns that combine window results before rows are buffered for the UDF.

        This also halves the size of the generated method for the output columns. The JVM does not
        JIT-compile methods larger than 8,000 bytes.
        """
        return {}

    def recurrence(self) -> Recurrence | None:
        """Return the computation that depends on its own previous value, if there is one."""
        return None

    def sweep(self) -> Recurrence | None:
        """Return a Python UDF step equivalent to :meth:`windows` and :meth:`digests`, if any.

        Large window frames are much cheaper in the UDF, but Spark cannot prune unused ones there.
        """
        return None

    @abstractmethod
    def results(self) -> dict[str, Column]:
        """Return the output columns, derived from the window and recurrence results."""


@dataclass(frozen=True)
class MovingAverages(Indicator):
    """``ma<n>``: the exact mean price of the last n rows, with partial windows at the start."""

    widths: tuple[int, ...] = (5, 25, 75, 200)

    def windows(self, rolling: Rolling) -> dict[str, Column]:
        return dict(
            item
            for size in self.widths
            for item in _window_sum_columns(rolling, size).items()
        )

    def digests(self) -> dict[str, Column]:
        return {
            f"_ma{size}": exact_mean(*map(F.col, _sum_column_names(size)))
            for size in self.widths
        }

    def sweep(self) -> Recurrence:
        sizes = self.widths

        def compute(block, *price_parts):
            return [
                trailing.exact_mean(*_compute_block_sums(block, *price_parts, size))
                for size in sizes
            ]

        return Recurrence(
            (_CENTS, _SPECKS), tuple(f"_ma{size}" for size in sizes), compute
        )

    def results(self) -> dict[str, Column]:
        return {f"ma{size}": F.col(f"_ma{size}") for size in self.widths}


@dataclass(frozen=True)
class BollingerBands(Indicator):
    """Moving average with bands ``deviations`` population standard deviations above and below."""

    rows: int = 20
    deviations: float = 2

    def windows(self, rolling: Rolling) -> dict[str, Column]:
        stddev = rolling.deviation(_MICROS, self.rows)
        return _window_sum_columns(rolling, self.rows) | {"_band_std": stddev}

    def digests(self) -> dict[str, Column]:
        cents, subunits, count = map(F.col, _sum_column_names(self.rows))
        total = _to_micros(cents, subunits)
        mean = exact_mean(cents, subunits, count)
        return {"_band_total": total, "_band_count": count, "_band_middle": mean}

    def sweep(self) -> Recurrence:
        size = self.rows
        outputs = ("_band_total", "_band_count", "_band_middle", "_band_std")

        def compute(block, micros, *price_parts):
            cents, subunits, count = _compute_block_sums(block, *price_parts, size)
            mean = trailing.exact_mean(cents, subunits, count)
            return (
                _to_micros(cents, subunits),
                count,
                mean,
                trailing.deviation(block, micros, size),
            )

        return Recurrence((_MICROS, _CENTS, _SPECKS), outputs, compute)

    def results(self) -> dict[str, Column]:
        total = F.col("_band_total")
        count = F.col("_band_count")
        stddev = F.col("_band_std")
        mean = F.col("_band_middle")
        scaled_stddev = count * stddev
        tolerance = (F.abs(total) + scaled_stddev) * (
            max(self.deviations, 1) * _STDDEV_TOLERANCE
        )

        def compute_band(num_stddevs: float) -> Column:
            # A band can fall on a half cent only if count * band is an integer in micros, whatever
            # the price precision. Snapping to that integer resolves such rounding ties exactly.
            micros = total + num_stddevs * scaled_stddev
            rounded = F.rint(micros)
            snapped = F.when(F.abs(micros - rounded) <= tolerance, rounded).otherwise(
                micros
            )
            return F.when(stddev == 0, mean).otherwise(rounded_mean(snapped, count))

        return {
            f"std{self.rows}": stddev / MICROS_PER_UNIT,
            "bb_upper": compute_band(self.deviations),
            "bb_mid": mean,
            "bb_lower": compute_band(-self.deviations),
        }


@dataclass(frozen=True)
class YearHigh(Indicator):
    """The unadjusted 52-week high, and whether a full window of non-null highs was available."""

    rows: int = YEAR_SESSIONS

    def windows(self, rolling: Rolling) -> dict[str, Column]:
        return {
            "_year_high": rolling.max("high", self.rows),
            "_year_is_full": rolling.count("high", self.rows) == self.rows,
        }

    def sweep(self) -> Recurrence:
        size = self.rows

        def compute(block, high):
            return (
                trailing.rolling_max(block, high, size),
                trailing.count(block, high, size) == size,
            )

        return Recurrence(("high",), ("_year_high", "_year_is_full"), compute)

    def results(self) -> dict[str, Column]:
        return {
            "week52_high": round_indicator(F.col("_year_high")),
            "week52_high_confidence": _confidence_label(
                F.col("_year_is_full").cast("boolean")
            ),
        }


@dataclass(frozen=True)
class PriorHigh(Indicator):
    """The breakout level: the unrounded 52-week high, excluding the current row."""

    rows: int = YEAR_SESSIONS

    def windows(self, rolling: Rolling) -> dict[str, Column]:
        return {
            "_prior_high": rolling.max("high", self.rows, skip=1),
            "_prior_is_full": rolling.count("high", self.rows, skip=1) == self.rows,
        }

    def results(self) -> dict[str, Column]:
        return {
            "prior_high": F.col("_prior_high"),
            "prior_high_confidence": _confidence_label(F.col("_prior_is_full")),
        }


@dataclass(frozen=True)
class ExponentialAverages(Indicator):
    """``ema<span>``: the unrounded exponential moving average of the price over the full series."""

    spans: tuple[int, ...] = (12, 26)

    def recurrence(self) -> Recurrence:
        alphas = [_span_to_alpha(span) for span in self.spans]

        def compute(block, price):
            return [block.smooth(price, alpha) for alpha in alphas]

        return Recurrence(
            (PRICE,), tuple(f"_ema{span}" for span in self.spans), compute
        )

    def results(self) -> dict[str, Column]:
        return {f"ema{span}": F.col(f"_ema{span}") for span in self.spans}


@dataclass(frozen=True)
class Macd(Indicator):
    """The MACD line (fast EMA minus slow EMA), its signal line and histogram."""

    fast: int = 12
    slow: int = 26
    signal: int = 9

    def recurrence(self) -> Recurrence:
        fast_alpha, slow_alpha, signal_alpha = map(
            _span_to_alpha, (self.fast, self.slow, self.signal)
        )

        def compute(block, price):
            macd = block.smooth(price, fast_alpha) - block.smooth(price, slow_alpha)
            return macd, block.smooth(macd, signal_alpha)

        return Recurrence((PRICE,), ("_macd", "_macd_signal"), compute)

    def results(self) -> dict[str, Column]:
        macd = F.col("_macd")
        signal = F.col("_macd_signal")
        return {
            "macd": round_indicator(macd),
            "macd_signal": round_indicator(signal),
            "macd_hist": round_indicator(macd - signal),
        }


@dataclass(frozen=True)
class Rsi(Indicator):
    """The relative strength index with its smoothed gains and losses.

    Defaults to a neutral 50 where undefined: during warm-up and while the average loss is zero.
    """

    period: int = 14

    def windows(self, rolling: Rolling) -> dict[str, Column]:
        return {"_move": F.col(PRICE) - rolling.lag(PRICE)}

    def recurrence(self) -> Recurrence:
        period = self.period

        def compute(block, delta):
            return [
                block.smooth(x.clip(0) + 0.0, 1 / period, period)
                for x in (delta, -delta)
            ]

        return Recurrence(("_move",), ("_avg_gain", "_avg_loss"), compute)

    def results(self) -> dict[str, Column]:
        gain = F.col("_avg_gain")
        loss = F.col("_avg_loss")
        rsi = round_indicator(100 - 100 / (1 + F.try_divide(gain, loss)))
        return {
            "avg_gain": gain,
            "avg_loss": loss,
            f"rsi{self.period}": F.coalesce(rsi, F.lit(50.0)),
        }


@dataclass(frozen=True)
class TrueRange(Indicator):
    """The high-low range, extended to include the previous price. High and low are unadjusted."""

    def windows(self, rolling: Rolling) -> dict[str, Column]:
        high = F.col("high")
        low = F.col("low")
        prev_price = rolling.lag(PRICE)
        return {
            "_true_range": F.greatest(
                high - low, F.abs(high - prev_price), F.abs(low - prev_price)
            )
        }

    def results(self) -> dict[str, Column]:
        return {"true_range": F.col("_true_range")}


@dataclass(frozen=True)
class Atr(Indicator):
    """The average true range; null until ``period`` true ranges have been observed."""

    period: int = 14

    def windows(self, rolling: Rolling) -> dict[str, Column]:
        return TrueRange().windows(rolling)

    def recurrence(self) -> Recurrence:
        period = self.period

        def compute(block, true_range):
            return [block.smooth(true_range, 1 / period, period)]

        return Recurrence(("_true_range",), ("_atr",), compute)

    def results(self) -> dict[str, Column]:
        return {f"atr{self.period}": round_indicator(F.col("_atr"))}


@dataclass(frozen=True)
class PreviousClose(Indicator):
    """The previous row's unadjusted close, falling back to the current close if there is none."""

    def windows(self, rolling: Rolling) -> dict[str, Column]:
        return {"_previous_close": rolling.lag("close")}

    def results(self) -> dict[str, Column]:
        return {"previous_close": F.coalesce("_previous_close", "close")}


@dataclass(frozen=True)
class SeriesExtent(Indicator):
    """The ``row_count`` of the series, and ``sessions_back``, which is 0 on its last row."""

    def windows(self, rolling: Rolling) -> dict[str, Column]:
        return {"_length": rolling.axis.length()}

    def results(self) -> dict[str, Column]:
        length = F.col("_length")
        return {
            "row_count": length,
            "sessions_back": (length - F.col("_position")).cast("int"),
        }


STANDARD_INDICATORS = (
    MovingAverages(),
    Rsi(),
    Macd(),
    BollingerBands(),
    Atr(),
    YearHigh(),
)


def with_basis_price(series: DataFrame, axis: Axis = DAILY) -> DataFrame:
    """Add ``basis_price``, the price that indicators are computed from.

    Uses ``adj_close`` for the whole series if any row has one, and ``close`` otherwise. A per-row
    fallback would mix adjusted and unadjusted prices and show a false drop at every stock split.
    """
    is_adjusted = F.count("adj_close").over(axis.whole) > 0
    price = F.when(is_adjusted, F.col("adj_close")).otherwise(F.col("close"))
    return series.withColumn(PRICE, price)


def with_returns(series: DataFrame) -> DataFrame:
    """Add ``basis_price`` and ``daily_return``, its simple return since the previous row."""
    prices_df = with_basis_price(series).withColumn("_previous", DAILY.lag(PRICE))
    daily_return = simple_return(F.col("_previous"), F.col(PRICE))
    return prices_df.withColumn("daily_return", daily_return).drop("_previous")


def with_indicators(
    series: DataFrame, *indicators: Indicator, axis: Axis = DAILY
) -> DataFrame:
    """Add the indicators' columns, and ``basis_price`` unless the series already has one.

    Spark prunes the columns that are not selected downstream.
    """
    return _compute_indicators(series, indicators, axis)


def latest_indicators(
    series: DataFrame, *indicators: Indicator, axis: Axis = DAILY
) -> DataFrame:
    """Return each series' latest row, regardless of age, with its indicators and ``row_count``."""
    enriched_df = _compute_indicators(
        series, [*indicators, SeriesExtent()], axis, LastFrame
    )
    return enriched_df.filter(F.col("sessions_back") == 0)


def enrich(series: DataFrame) -> DataFrame:
    """Add the 14 standard indicator columns and ``sessions_back`` to daily bars."""
    enriched_df = with_indicators(series, *STANDARD_INDICATORS, SeriesExtent())
    return enriched_df.select(*series.columns, *INDICATOR_COLUMNS, "sessions_back")


def enrich_for_files(series: DataFrame) -> DataFrame:
    """Add the same columns as :func:`enrich`, at a lower cost if all of them are used.

    Each series is output contiguously by a single task, in date order.
    """
    enriched_df = _compute_indicators(
        series, [*STANDARD_INDICATORS, SeriesExtent()], DAILY, swept=True
    )
    return enriched_df.select(*series.columns, *INDICATOR_COLUMNS, "sessions_back")


def enrich_for_store(
    bars: DataFrame, settle: Callable[[DataFrame], DataFrame] = lambda series: series
) -> DataFrame:
    """Like :func:`enrich`, adding ``session_no`` and ``smoothing`` state for incremental updates.

    The result is range-partitioned and sorted by ticker, so the windows need no further shuffle. If
    an input bar has ``smoothing`` state, the recurrences are valid only for the rows after it.
    ``settle`` transforms the repartitioned bars into series and reuses the same shuffle.
    """
    bars = settle(bars.repartitionByRange("ticker"))
    if "smoothing" not in bars.columns:
        bars = bars.withColumn("smoothing", F.lit(None).cast("array<double>"))
    indicators = [*STANDARD_INDICATORS, SeriesExtent()]
    enriched_df = _compute_indicators(
        bars, indicators, DAILY, state="smoothing", swept=True
    )
    session_no = (
        (F.col("row_count") - F.col("sessions_back")).cast("int").alias("session_no")
    )
    return enriched_df.select(
        *bars.columns, *INDICATOR_COLUMNS, "sessions_back", session_no
    )


class _IndicatorExpressions(NamedTuple):
    rolling: Rolling
    price_parts: dict[str, Column]
    windows: dict[str, Column]
    digests: dict[str, Column]
    recurrences: list[Recurrence]
    results: dict[str, Column]


@functools.lru_cache(maxsize=64)
def _build_expressions(
    indicators: tuple[Indicator, ...], frames: type[Rolling], axis: Axis, swept: bool
):
    """Build the indicator expressions. Cached to avoid thousands of JVM calls per micro-batch."""
    if len(set(map(type, indicators))) < len(indicators):
        raise ValueError(
            "two indicators of one kind share column names; add them one at a time"
        )
    cents, subunits = split_cents(F.col(PRICE))
    price_parts = {_MICROS: to_micros(F.col(PRICE)), _CENTS: cents, _SPECKS: subunits}
    exprs = _IndicatorExpressions(
        frames(axis), price_parts, {"_position": axis.position()}, {}, [], {}
    )
    for indicator in indicators:
        if swept and (udf_step := indicator.sweep()):
            exprs.recurrences.append(udf_step)
        else:
            exprs.windows.update(indicator.windows(exprs.rolling))
            exprs.digests.update(indicator.digests())
        if recurrence := indicator.recurrence():
            exprs.recurrences.append(recurrence)
        exprs.results.update(indicator.results())
    return exprs


def _compute_indicators(
    series: DataFrame,
    indicators: Sequence[Indicator],
    axis: Axis,
    frames: type[Rolling] = Rolling,
    state: str | None = None,
    swept: bool = False,
) -> DataFrame:
    exprs = _build_expressions(tuple(indicators), frames, axis, swept)
    rolling, price_parts, window_cols, derived_cols, recurrences, output_cols = exprs
    if PRICE not in series.columns:
        series = with_basis_price(series, axis)
    df = rolling.add_columns(series.withColumns(price_parts), window_cols).withColumns(
        derived_cols
    )
    if recurrences:
        recurrence_struct = run_recurrences(
            recurrences, F.col("_position"), state=state
        )
        df = df.withColumn("_recurred", recurrence_struct)
        df = (df.drop(state) if state else df).select("*", "_recurred.*")
    return df.withColumns(output_cols).select(
        *dict.fromkeys([*series.columns, *output_cols])
    )


def _sum_column_names(size: int) -> list[str]:
    return [f"_{part}_of_{size}" for part in ("cents", "specks", "prices")]


def _window_sum_columns(rolling: Rolling, size: int) -> dict[str, Column]:
    """Return the sums and count needed for the exact mean price of the last ``size`` rows."""
    sums = rolling.sum(_CENTS, size), rolling.integer_sum(_SPECKS, size)
    return dict(zip(_sum_column_names(size), (*sums, rolling.count(_CENTS, size))))


def _compute_block_sums(block, cents, subunits, size: int) -> tuple:
    """Compute the sums and count of :func:`_window_sum_columns` for a block of series."""
    sums = trailing.total(block, cents, size), trailing.integer_sum(
        block, subunits, size
    )
    return *sums, trailing.count(block, cents, size)


def _to_micros(cents, subunits):
    return cents * MICROS_PER_CENT + subunits / (SUBUNITS_PER_CENT / MICROS_PER_CENT)


def _span_to_alpha(span: int) -> float:
    return 2 / (span + 1)


def _confidence_label(is_full: Column) -> Column:
    return F.when(is_full, "full").otherwise("partial")
