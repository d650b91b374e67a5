"""Data quality checks for the stored daily history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numeric import finite, positive
from candlemill.operators.daily import BAR_KEY, has_valid_close, stored_series
from candlemill.operators.joins import broadcast_if_small
from candlemill.operators.windows import DAILY
from candlemill.schemas import OHLC
from candlemill.session import materialize


def count_quality_issues(history: DataFrame) -> DataFrame:
    """Count the raw rows that fail each quality check, per ticker. A row can fail several."""
    checks = _row_quality_checks()
    counts_df = history.groupBy("ticker").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    return counts_df.join(_count_date_issues(history), "ticker").select(
        "ticker",
        "row_count",
        (F.col("row_count") - F.col("dates")).alias("repeated_dates"),
        *checks,
        "out_of_order",
    )


def find_gaps(history: DataFrame) -> DataFrame:
    """Find ranges of missing market dates after each ticker's first bar, including trailing gaps.

    A market date is one on which any ticker has a valid bar. Each gap is derived from its adjacent
    bars, which avoids a cross join of tickers with the calendar.
    """
    indexed_df = stored_series(history).join(
        F.broadcast(_build_market_calendar(history)), "date"
    )
    missing_count = F.coalesce(DAILY.lead("day_no"), "end_no") - F.col("day_no") - 1
    gaps_df = indexed_df.select(
        "ticker",
        F.col("day_after").alias("gap_start"),
        F.coalesce(DAILY.lead("day_before"), "last_day").alias("gap_end"),
        missing_count.alias("sessions_missing"),
        DAILY.lead("day_no").isNull().alias("is_stale_end"),
    )
    return gaps_df.filter(F.col("sessions_missing") > 0)


def summarize_price_basis_changes(merged: DataFrame) -> DataFrame:
    """Report each ticker's price basis before and after a merge, and its rows without a price."""
    was_stored = ~F.col("is_new")
    is_adjusted = F.col("adj_close").isNotNull()
    uses_adjusted = F.bool_or(is_adjusted)
    first_adjusted_date = F.min(F.when(is_adjusted, F.col("date")))

    def basis_label(has_adjusted: Column) -> Column:
        return F.when(has_adjusted, "adj_close").when(~has_adjusted, "close")

    return merged.groupBy("ticker").agg(
        basis_label(F.bool_or(F.when(was_stored, is_adjusted))).alias("basis_before"),
        basis_label(uses_adjusted).alias("basis_after"),
        F.count("*").alias("row_count"),
        F.when(uses_adjusted, F.count_if(~is_adjusted))
        .otherwise(0)
        .alias("rows_without_price"),
        F.coalesce(first_adjusted_date, F.min("date")).alias("first_price_date"),
    )


def _build_market_calendar(history: DataFrame) -> DataFrame:
    """Return each market date with its sequence number and the previous and next market dates.

    A century has only 36,525 dates, so an unpartitioned window and a broadcast are safe at any
    data size.
    """
    date_window = Window.orderBy("date")
    all_rows = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dates_df = history.filter(has_valid_close()).select("date").distinct()
    return dates_df.select(
        "date",
        F.row_number().over(date_window).alias("day_no"),
        F.lag("date").over(date_window).alias("day_before"),
        F.lead("date").over(date_window).alias("day_after"),
        (F.count("*").over(all_rows) + 1).alias("end_no"),
        F.max("date").over(all_rows).alias("last_day"),
    )


def _row_quality_checks() -> dict[str, Column]:
    open_, high, low, close = (finite(F.col(name)) for name in OHLC)
    return {
        "bad_close": positive(F.col("close")).isNull(),
        "missing_price": open_.isNull() | high.isNull() | low.isNull(),
        "broken_range": (F.greatest(open_, close, low) > high)
        | (F.least(open_, close) < low),
        "bad_volume": F.col("volume").isNull() | (F.col("volume") < 0),
        "bad_adj_close": positive(F.col("adj_close")).isNull(),
    }


def _count_date_issues(history: DataFrame) -> DataFrame:
    """Count each ticker's distinct dates and out-of-order rows.

    A row is out of order if it was stored after a row with a later date, meaning its ``row_id``
    exceeds the minimum ``row_id`` of all later dates. That bound is computed on one row per date,
    which avoids sorting all of a ticker's raw rows.
    """
    id_ranges_df = history.groupBy(*BAR_KEY).agg(
        F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id")
    )
    date_desc_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    later_dates = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    bounds_df = id_ranges_df.withColumns(
        {
            "bound": F.min("first_id").over(later_dates),
            "dates": F.row_number().over(date_desc_window),
            "is_oldest": F.lead("date").over(date_desc_window).isNull(),
        }
    )
    has_out_of_order = F.col("last_id") > F.col("bound")
    flagged_df = materialize(bounds_df.filter(has_out_of_order | F.col("is_oldest")))
    out_of_order_df = (
        history.join(broadcast_if_small(flagged_df.filter(has_out_of_order)), BAR_KEY)
        .groupBy("ticker")
        .agg(F.count_if(F.col("row_id") > F.col("bound")).alias("out_of_order"))
    )
    date_counts_df = flagged_df.filter("is_oldest").select("ticker", "dates")
    return date_counts_df.join(out_of_order_df, "ticker", "left").fillna(
        {"out_of_order": 0}
    )
