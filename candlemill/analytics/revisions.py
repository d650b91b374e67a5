"""Version history (SCD Type 2) of 15-minute bars that are revised across downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.intraday import BAR_KEY, get_valid_revisions
from candlemill.operators.ranking import ROWS_PER_TASK
from candlemill.operators.windows import Axis
from candlemill.schemas import OHLCV
from candlemill.session import materialize

_BAR_AXIS = Axis(tuple(BAR_KEY), "seq")
_SLICE_AXIS = Axis((*BAR_KEY, "slice"), "seq")
_VERSION_COLUMNS = [
    *BAR_KEY,
    "version_no",
    *OHLCV,
    "valid_from",
    "valid_to",
    "times_seen",
]


def build_bar_versions(
    feed: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return every version of each bar with its values, validity interval and observation count.

    A continuously polled ticker can revise a bar any number of times. To avoid skew, rows are
    partitioned into ``seq`` ranges (slices) that are numbered in parallel. Only the first and last
    run of equal values in each slice are shuffled to one task, which merges runs across slice
    boundaries and determines the version offset for the interior runs.
    """
    revisions_df = (
        get_valid_revisions(feed)
        .select(*BAR_KEY, *OHLCV, "seq", "fetched_at")
        .distinct()
    )
    runs_df = materialize(
        _collapse_unchanged_rows(
            revisions_df.withColumn("slice", F.expr(f"seq div {rows_per_task:d}"))
        )
    )
    is_first = F.col("run_no") == 1
    is_boundary = is_first | F.col("valid_to").isNull()
    boundary_df = _number_boundary_versions(runs_df.filter(is_boundary))
    merged_df = boundary_df.groupBy(*BAR_KEY, "version_no", *OHLCV).agg(
        F.min_by("valid_from", "seq").alias("valid_from"),
        F.max_by("valid_to", "seq").alias("valid_to"),
        F.sum("times_seen").alias("times_seen"),
    )
    offsets_df = boundary_df.filter(is_first).select(
        *_SLICE_AXIS.keys, (F.col("version_no") - 1).alias("offset")
    )
    interior_df = (
        runs_df.filter(~is_boundary)
        .join(offsets_df, list(_SLICE_AXIS.keys))
        .withColumn("version_no", F.col("offset") + F.col("run_no"))
    )
    return merged_df.select(*_VERSION_COLUMNS).union(
        interior_df.select(*_VERSION_COLUMNS)
    )


def _collapse_unchanged_rows(revisions: DataFrame) -> DataFrame:
    """Keep the first row of each run of equal values per slice. The last has null ``valid_to``."""
    values = F.struct(*OHLCV)
    run_starts_df = revisions.withColumns(
        {
            "is_start": ~values.eqNullSafe(_SLICE_AXIS.lag(values)),
            "position": _SLICE_AXIS.position(),
            "end": _SLICE_AXIS.length() + 1,
        }
    ).filter("is_start")
    return run_starts_df.select(
        *_SLICE_AXIS.keys,
        *OHLCV,
        "seq",
        _SLICE_AXIS.position().alias("run_no"),
        F.col("fetched_at").alias("valid_from"),
        _SLICE_AXIS.lead("fetched_at").alias("valid_to"),
        (F.coalesce(_SLICE_AXIS.lead("position"), "end") - F.col("position")).alias(
            "times_seen"
        ),
    )


def _number_boundary_versions(boundary_runs: DataFrame) -> DataFrame:
    """Assign ``version_no``. A slice's first run continues the previous version if values match."""
    values, run_no = F.struct(*OHLCV), F.col("run_no")
    has_changed = ~values.eqNullSafe(_BAR_AXIS.lag(values))
    increment = F.when(run_no == 1, has_changed.cast("int")).otherwise(run_no - 1)
    increments_df = boundary_runs.withColumns(
        {
            "step": increment,
            "valid_to": F.coalesce("valid_to", _BAR_AXIS.lead("valid_from")),
        }
    )
    return increments_df.withColumn("version_no", F.sum("step").over(_BAR_AXIS.so_far))
