"""Analysis of how daily runs change the stored history.

Multiple snapshots of a ticker's history are computed together as separate series. They stay in the
ticker's partition, so the extra snapshots require no additional shuffle.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.clock import exchange_date
from candlemill.operators import daily
from candlemill.operators.dedupe import first_per_key
from candlemill.operators.indicators import STANDARD_INDICATORS, with_indicators
from candlemill.operators.joins import KeyFilter
from candlemill.operators.summary import STATUS_FIGURES, STATUS_INDICATORS
from candlemill.operators.windows import DAILY, Axis
from candlemill.schemas import INDICATOR_COLUMNS

_REWRITE_AXIS = Axis(("ticker", "rewritten_on"), "date")
_STATE_AXIS = Axis(("ticker", "is_after"), "date")
# A replay task buffers its rows in several sorts at once, using about 700 bytes per row in total.
_ROWS_PER_TASK = 200_000


def compute_status_per_run(
    history: DataFrame,
    feed: DataFrame,
    ticker_filter: KeyFilter,
    as_of: dt.date,
    run_dates: Sequence[dt.date],
) -> DataFrame:
    """Compute each listed ticker's status after each run, using downloads up to its Tokyo date.

    ``rows_added`` counts the dates first received on the run date. ``run_dates`` must be ascending.
    A run with no new data for a ticker repeats its previous status, and an append-only run reuses
    the previous run's series.
    """
    candidates_df = ticker_filter.keep(
        daily.union_merge_candidates(history, feed, as_of, ["fetched_at"]),
        _daily_candidate_bars,
    )
    candidates_df = candidates_df.repartition(
        _replay_partition_count(history, feed), "ticker"
    )
    bars = _resolve_effective_bars(candidates_df).filter(
        F.col("landed_on") <= F.lit(run_dates[-1])
    )
    run_date = F.col("run_date")
    seen_since = F.col("seen_since")
    run_window = Window.partitionBy(*_REWRITE_AXIS.keys, seen_since)
    counted_df = _build_series_per_rewrite(bars, run_dates[0]).withColumn(
        "rows_added", F.count_if(seen_since == F.col("known_on")).over(run_window)
    )
    series = counted_df.withColumns(
        {
            "row_count": _REWRITE_AXIS.position().cast("bigint"),
            "last_until": F.coalesce(_REWRITE_AXIS.lead(seen_since), "next_rewrite"),
        }
    )
    return (
        with_indicators(series, *STATUS_INDICATORS, axis=_REWRITE_AXIS)
        .filter(~seen_since.eqNullSafe(F.col("last_until")))
        .withColumn("run_date", F.explode(F.lit(list(run_dates))))
        .filter(_is_within(run_date, seen_since, F.col("last_until")))
        .withColumn(
            "rows_added",
            F.when(run_date == seen_since, F.col("rows_added")).otherwise(0),
        )
        .withColumnRenamed("date", "last_date")
        .select(
            "ticker",
            "run_date",
            "row_count",
            "rows_added",
            "last_date",
            *STATUS_FIGURES,
        )
    )


def find_changed_rows(merged: DataFrame) -> DataFrame:
    """Find the enriched rows that a merge inserts or updates, with the changed indicator columns.

    Indicators are backward-looking, so a stored row can change only if a new bar precedes it or
    the new bars switch the price basis. Only those rows are compared with their pre-merge state.
    """
    is_new = F.col("is_new")
    was_adjusted = (
        F.count_if(~is_new & F.col("adj_close").isNotNull()).over(DAILY.whole) > 0
    )
    first_new_date = F.min(F.when(is_new, F.col("date"))).over(DAILY.whole)
    flagged_df = merged.withColumns(
        {"was_adjusted": was_adjusted, "first_new": first_new_date}
    )
    may_change = ~is_new & (
        ~F.col("was_adjusted") | (F.col("date") > F.col("first_new"))
    )
    snapshots_df = (
        flagged_df.filter(F.col("first_new").isNotNull())
        .withColumn("at_risk", may_change)
        .withColumn("is_affected", F.bool_or("at_risk").over(DAILY.whole))
        .filter(F.col("is_affected") | is_new)
        .withColumn("is_after", F.explode(F.lit([False, True])))
        .filter(F.col("is_after") | ~is_new)
    )
    enriched_df = with_indicators(snapshots_df, *STANDARD_INDICATORS, axis=_STATE_AXIS)
    snapshot_window = Window.partitionBy(*daily.BAR_KEY).orderBy("is_after")
    changed_columns = (
        F.when(
            ~is_new & ~F.col(name).eqNullSafe(F.lag(name).over(snapshot_window)), name
        )
        for name in sorted(INDICATOR_COLUMNS)
    )
    change_kind = F.when(is_new, "added").otherwise("recomputed")
    return (
        enriched_df.filter(F.col("at_risk") | is_new)
        .withColumn("changed_columns", F.array_compact(F.array(*changed_columns)))
        .filter(F.col("is_after") & (is_new | (F.size("changed_columns") > 0)))
        .select(*daily.BAR_KEY, change_kind.alias("change_kind"), "changed_columns")
    )


def _replay_partition_count(history: DataFrame, feed: DataFrame) -> int:
    """Scale the partition count with the row count, since AQE never splits a window's tasks."""
    parallelism = feed.sparkSession.sparkContext.defaultParallelism
    return max((history.count() + feed.count()) // _ROWS_PER_TASK + 1, parallelism)


def _daily_candidate_bars(bars: DataFrame) -> DataFrame:
    """Keep the stored bar (always available) and each day's first fetch, per ticker and date."""
    landed_on = F.coalesce(
        exchange_date(F.col("fetched_at")), F.lit("0001-01-01").cast("date")
    )
    candidates_df = bars.withColumn("landed_on", landed_on)
    return first_per_key(candidates_df, [*daily.BAR_KEY, "landed_on"], "row_id", "seq")


def _resolve_effective_bars(candidates: DataFrame) -> DataFrame:
    """Keep candidates that are in effect from ``landed_on`` until superseded on ``beaten_on``."""
    priority_window = Window.partitionBy(*daily.BAR_KEY).orderBy(
        F.asc_nulls_first("seq")
    )
    higher_priority = priority_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals_df = candidates.withColumns(
        {
            "beaten_on": F.min("landed_on").over(higher_priority),
            "known_on": F.min("landed_on").over(all_rows),
        }
    )
    return intervals_df.filter(
        F.col("beaten_on").isNull() | (F.col("landed_on") < F.col("beaten_on"))
    )


def _build_series_per_rewrite(bars: DataFrame, first_run_date: dt.date) -> DataFrame:
    """Build one series per run that rewrites a ticker's history, including days appended later.

    A run rewrites history if it delivers a bar dated on or before the latest existing one, or the
    first adjusted close. ``seen_since`` is the first run that includes a bar in that series, and is
    non-decreasing along the series.
    """
    run_date = F.greatest("landed_on", F.lit(first_run_date))
    ticker_window = Window.partitionBy("ticker").orderBy("run_day")
    earlier_runs = ticker_window.rangeBetween(Window.unboundedPreceding, -1)
    all_rows = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preserves_basis = F.col("adj_close").isNull() | (
        F.count("adj_close").over(earlier_runs) > 0
    )
    is_append = (F.col("date") > F.max("date").over(earlier_runs)) & preserves_basis
    return (
        bars.withColumn("run_day", F.unix_date(run_date))
        .withColumn("rewrite", F.when(is_append, None).otherwise(run_date))
        .withColumn("rewrites", F.sort_array(F.collect_set("rewrite").over(all_rows)))
        .select("*", F.posexplode("rewrites").alias("number", "rewritten_on"))
        .withColumn("next_rewrite", F.get("rewrites", F.col("number") + 1))
        .withColumn("seen_since", F.greatest(run_date, "rewritten_on"))
        .filter(
            _is_within(
                F.col("seen_since"), run_date, F.least("beaten_on", "next_rewrite")
            )
        )
        .drop("run_day", "rewrite", "rewrites", "number")
    )


def _is_within(date: Column, start: Column, end: Column) -> Column:
    """Check whether ``date`` is in ``[start, end)``. A null ``end`` means no upper bound."""
    return (date >= start) & (end.isNull() | (date < end))
