"""Tests that seeding a table reads the keys of the initial batch only once."""

from candlemill.operators.joins import KeyFilter
from candlemill.sources import versioned
from tests.comparison import get_physical_plan, collect_rows


def test_seed_is_filtered_without_rescanning_written_rows(spark, output, monkeypatch):
    plans = []
    monkeypatch.setattr(
        versioned,
        "KeyFilter",
        lambda keys: plans.append(get_physical_plan(keys)) or KeyFilter(keys),
    )
    seed, updates = (
        spark.range(n).selectExpr("id AS ticker", f"{n} AS close") for n in (3, 2)
    )
    table = versioned.VersionedTable(spark, output, "ticker bigint, close bigint")
    table.start_from(seed, updates)
    assert len(plans) == 1 and "FileScan" not in plans[0]
    assert collect_rows(table.read()) == [(0, 2), (1, 2), (2, 3)]
