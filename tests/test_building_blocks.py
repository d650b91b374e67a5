"""Tests for large-group operators, with low thresholds so small inputs exercise those paths."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from candlemill.operators.components import connected_components
from candlemill.operators.joins import KeyFilter, broadcast_if_small, asof_join
from candlemill.operators.ranking import (
    exact_medians,
    with_global_row_number,
    with_rank_counts,
)
from tests.comparison import get_physical_plan, collect_rows, settings
from tests.tables import day


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    unsorted_df = spark.range(1000).withColumn("key", F.col("id") * 37 % 1000)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_global_row_number(unsorted_df, "place", F.desc("key"))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df, "place", "key") == [
        (n + 1, 999 - n) for n in range(1000)
    ]


@pytest.mark.parametrize("rows_per_task", [40, 10_000])
def test_rank_counts_match_python_reference(spark, rows_per_task):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice("aab"),
            rng.choice("xy"),
            rng.choice([0.0, -0.0, round(rng.gauss(), 1)]),
        )
        for n in range(400)
    ] + [(n, "a", "x", rng.gauss()) for n in range(400, 600)]
    df = spark.createDataFrame(rows, "id int, day string, sector string, value double")
    scopes = {"day": ["day"], "both": ["day", "sector"]}
    ranked_df = with_rank_counts(
        df, "value", scopes, salt="id", rows_per_task=rows_per_task
    )

    def compute_rank_counts(row, key_slice):
        group = [other[3] for other in rows if other[key_slice] == row[key_slice]]
        return (
            sum(v > row[3] for v in group),
            sum(v < row[3] for v in group),
            len(group),
        )

    columns = [
        f"{scope}_{suffix}"
        for scope in scopes
        for suffix in ("higher", "lower", "rows")
    ]
    expected = [
        (
            row[0],
            *compute_rank_counts(row, slice(1, 2)),
            *compute_rank_counts(row, slice(1, 3)),
        )
        for row in rows
    ]
    assert collect_rows(ranked_df, "id", *columns) == expected


def test_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "one": [3.0],
        "two": [1.0, 2.0],
        "odd": [rng.gauss() for _ in range(2001)],
        "even": [rng.gauss() for _ in range(2000)],
        "tied": [0.0] * 900 + [rng.gauss() for _ in range(100)],
        "crowded": [1 + n * 2.0**-52 for n in range(99)] + [1e30],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name string, x double").coalesce(2)
    medians_df = exact_medians(df, ["name"], "x")
    assert dict(medians_df.collect()) == {
        name: statistics.median(v) for name, v in groups.items()
    }


def test_connected_components_handles_long_chains_and_isolated_vertices(spark):
    tickers = [f"T{n:03d}" for n in range(70)]
    edges = [
        *zip(tickers[:59], tickers[1:60]),
        *((tickers[68], neighbor) for neighbor in tickers[60:69]),
    ]
    labels_df = connected_components(
        spark.createDataFrame([(ticker,) for ticker in tickers], "ticker string"),
        spark.createDataFrame(edges, "ticker string, neighbor string"),
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("ticker")))
        .collect()
    )
    assert sorted(members for _, members in components) == [
        tickers[:60],
        tickers[60:69],
        tickers[69:],
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, False), (10_000, True)])
def test_join_keys_are_broadcast_only_within_threshold(spark, limit, is_broadcast):
    keys_df = spark.createDataFrame([("A",), ("A",), ("C",)], "ticker string")
    df = spark.createDataFrame(list(enumerate("ABCCD")), "n int, ticker string")
    key_filter = KeyFilter(keys_df, limit, short_list=2)
    assert collect_rows(key_filter.keep(df)) == [(0, "A"), (2, "C"), (3, "C")]
    assert collect_rows(key_filter.drop(df)) == [(1, "B"), (4, "D")]
    joined_df = df.join(broadcast_if_small(keys_df, limit), "ticker")
    joins = [key_filter.keep(df), key_filter.drop(df), joined_df]
    assert ["Broadcast" in get_physical_plan(join) for join in joins] == [
        is_broadcast
    ] * 3


def test_asof_join_matches_latest_strictly_earlier_row_even_with_null_value(spark):
    right_rows = [("A", day(1), 10), ("A", day(3), None), ("B", day(0), 99)]
    left_rows = [("A", day(n)) for n in (1, 3, 3, 500)] + [("C", day(2))]
    joined_df = asof_join(
        spark.createDataFrame(left_rows, "ticker string, date date"),
        spark.createDataFrame(right_rows, "ticker string, date date, high int"),
    )
    assert collect_rows(joined_df) == [
        ("A", day(1), None, None),
        ("A", day(3), day(1), 10),
        ("A", day(500), day(3), None),
        ("C", day(2), None, None),
    ]
