"""Tests that replay parallelism scales with input size, regardless of spark.sql.shuffle.partitions."""

import re

from candlemill.analytics.run_effects import compute_status_per_run
from tests.comparison import get_physical_plan
from tests.tables import AS_OF, feed_row, watchlist_rows, make_market_data, history_row


def test_replay_partition_count_scales_with_row_count(spark, tmp_path):
    tables = {
        "daily_history": [history_row(1, 0, 5)],
        "daily_feed": [feed_row(1, 1, 6)],
    }
    data = make_market_data(
        spark, tmp_path, watchlist_lines=watchlist_rows("A"), **tables
    )
    for num_rows in (30_000_000, 90_000_000):
        feed = spark.range(num_rows).crossJoin(data.daily_feed()).drop("id")
        log = compute_status_per_run(
            data.daily_history(), feed, data.listed_tickers(), AS_OF, [AS_OF]
        )
        (num_partitions,) = re.findall(
            r"hashpartitioning\(ticker#\d+, (\d+)\)", get_physical_plan(log)
        )
        assert num_rows / int(num_partitions) <= 200_000
