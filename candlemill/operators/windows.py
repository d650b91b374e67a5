"""Window functions over time series of bars.

A series has one row per ticker and timestamp, so partition size is bounded by the calendar
(a century is 25,000 daily bars), regardless of how often a feed repeats the ticker.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BLOCK_WIDTHS = (20, 5, 1)


@dataclass(frozen=True)
class Axis:
    """The partition keys and ordering column of a time series.

    All windows on the same axis share a single shuffle and a single sort.
    """

    keys: tuple[str, ...]
    time: str

    @property
    def ordered(self) -> WindowSpec:
        """The series in time order, for ``lag``, ``lead`` and ``row_number``."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    @property
    def whole(self) -> WindowSpec:
        """The unbounded window over the entire series."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def so_far(self) -> WindowSpec:
        """The cumulative window, up to and including the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def trailing(self, window_size: int) -> WindowSpec:
        """Return a window over the last ``window_size`` rows, including the current row."""
        return self.ordered.rowsBetween(1 - window_size, Window.currentRow)

    def preceding(self, window_size: int) -> WindowSpec:
        """Return a window over the ``window_size`` rows before the current row."""
        return self.ordered.rowsBetween(-window_size, -1)

    def lag(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row."""
        return F.lag(column, offset).over(self.ordered)

    def lead(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows after the current row."""
        return F.lead(column, offset).over(self.ordered)

    def position(self) -> Column:
        """Return the 1-based row number within the series."""
        return F.row_number().over(self.ordered)

    def length(self) -> Column:
        """Return the number of rows in the series."""
        return F.count("*").over(self.whole)


DAILY = Axis(("ticker",), "date")


class Rolling:
    """Builds rolling aggregates over large windows from partial aggregates.

    Spark recomputes a sliding frame for every row, so a 200-row frame costs 200 steps per row.
    Instead, a first pass aggregates small blocks, shared by all window sizes, and a second pass
    combines lagged blocks. Unlike with a difference of running sums, an outlier stops affecting
    the result once it leaves the frame.

    A frame spans ``window_size`` rows and ends ``skip`` rows before the current row. The returned
    columns are valid only inside :meth:`add_columns`.
    """

    def __init__(self, axis: Axis):
        self.axis = axis
        self._ordered = axis.ordered
        self._partials: dict[str, Column] = {}

    def sum(self, column: str, window_size: int, skip: int = 0) -> Column:
        """Sum the non-null values in the frame, returning 0 if there are none."""
        width = largest_block_width(window_size)
        block_sum = F.coalesce(
            self.lag(self._block(F.sum, column, width), skip), F.lit(0)
        )
        return (
            block_sum
            if width == window_size
            else block_sum + self.sum(column, window_size - width, skip + width)
        )

    def max(self, column: str, window_size: int, skip: int = 0) -> Column:
        """Compute the maximum value in the frame from possibly overlapping blocks."""
        width = largest_block_width(window_size)
        block_col = self._block(F.max, column, width)
        offsets = sorted({*range(0, window_size - width, width), window_size - width})
        block_maxima = [self.lag(block_col, skip + offset) for offset in offsets]
        return F.greatest(*block_maxima) if len(block_maxima) > 1 else block_maxima[0]

    def deviation(self, column: str, window_size: int) -> Column:
        """Compute the rolling population standard deviation entirely in the first pass."""
        return F.col(self._block(F.stddev_pop, column, window_size))

    def count(self, column: str, window_size: int, skip: int = 0) -> Column:
        """Count the non-null values in the frame."""
        return self._running_difference(F.count, column, window_size, skip)

    def integer_sum(self, column: str, window_size: int) -> Column:
        """Sum a non-null integer column using running sums, which are exact for integers."""
        return self._running_difference(F.sum, column, window_size)

    def lag(self, column: str, offset: int = 1, default: int | None = None) -> Column:
        """Return the value ``offset`` rows before the current row."""
        return (
            F.lag(column, offset, default).over(self._ordered)
            if offset
            else F.col(column)
        )

    def add_columns(self, df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add ``columns``, which may use this object's aggregates and any window on its axis."""
        return df.withColumns(self._partials).withColumns(columns).drop(*self._partials)

    def _running_difference(
        self,
        agg_func: Callable[[str], Column],
        column: str,
        window_size: int,
        skip: int = 0,
    ) -> Column:
        name = f"_running_{agg_func.__name__}_{column}"
        if name not in self._partials:
            self._partials[name] = agg_func(column).over(self.axis.so_far)
        return self.lag(name, skip, default=0) - self.lag(
            name, skip + window_size, default=0
        )

    def _block(self, agg_func: Callable[[str], Column], column: str, width: int) -> str:
        name = f"_{agg_func.__name__}{width}_{column}"
        if name not in self._partials:
            self._partials[name] = agg_func(column).over(self.axis.trailing(width))
        return name


class LastFrame(Rolling):
    """Rolling aggregates computed in linear time, valid only on the last row of each series."""

    def __init__(self, axis: Axis):
        super().__init__(axis)
        self._whole = axis.whole
        self._partials["_rows_back"] = axis.length() - axis.position()

    def sum(self, column: str, window_size: int, skip: int = 0) -> Column:
        return F.coalesce(self._last(F.sum, column, window_size, skip), F.lit(0))

    def integer_sum(self, column: str, window_size: int) -> Column:
        return self.sum(column, window_size)

    def max(self, column: str, window_size: int, skip: int = 0) -> Column:
        return self._last(F.max, column, window_size, skip)

    def deviation(self, column: str, window_size: int) -> Column:
        return self._last(F.stddev_pop, column, window_size)

    def count(self, column: str, window_size: int, skip: int = 0) -> Column:
        return self._last(F.count, column, window_size, skip)

    def _last(
        self,
        agg_func: Callable[[Column], Column],
        column: str,
        window_size: int,
        skip: int = 0,
    ) -> Column:
        in_frame = F.col("_rows_back").between(skip, skip + window_size - 1)
        return agg_func(F.when(in_frame, F.col(column))).over(self._whole)


def label_runs(series: DataFrame, label: Column) -> DataFrame:
    """Split each daily series into maximal runs of consecutive rows sharing a non-null ``label``.

    Returns one row per run with ``ticker``, ``label``, ``start_date``, ``end_date``, ``sessions``
    and ``next_label``, which is null for a ticker's last run.
    """
    labeled_df = series.select("ticker", "date", label.alias("label")).withColumns(
        {
            "position": DAILY.position(),
            "first_date": F.first("date").over(DAILY.so_far),
            "next_label": DAILY.lead("label"),
            "next_date": DAILY.lead("date"),
        }
    )
    run_ends_df = labeled_df.filter(~F.col("label").eqNullSafe(F.col("next_label")))
    run_length = F.col("position") - F.coalesce(DAILY.lag("position"), F.lit(0))
    return run_ends_df.select(
        "ticker",
        "label",
        F.coalesce(DAILY.lag("next_date"), "first_date").alias("start_date"),
        F.col("date").alias("end_date"),
        run_length.cast("bigint").alias("sessions"),
        "next_label",
    )


def largest_block_width(window_size: int) -> int:
    if window_size < 1:
        raise ValueError(f"a window needs at least one row, not {window_size}")
    return next(width for width in _BLOCK_WIDTHS if width <= window_size)
