"""Tests that imported CSV fields are parsed where Spark applies subexpression elimination."""

from candlemill.session import materialize
from candlemill.sources.csv_import import parse_lines, find_unreadable_files
from tests.comparison import get_physical_plan, collect_rows
from tests.tables import make_input_df


def test_numbers_are_not_parsed_in_generate_nodes(spark):
    # The invalid numeric values are synthetic test data.
    text = "date,open,close\n2024-01-01,12f,1.5\n2024-01-02,1e999,2\n2024-01-03,3,NaN\n"
    files_df = make_input_df(
        spark, "history_files", [{"file_name": "A.csv", "csv_text": text}]
    )
    bars_df = parse_lines(files_df, materialize(find_unreadable_files(files_df)))
    generate_nodes = [
        node for node in get_physical_plan(bars_df).splitlines() if "Generate" in node
    ]
    assert generate_nodes and not any("RLIKE" in node for node in generate_nodes)
    assert collect_rows(bars_df, "close", "open") == [(1.5, None), (2, None)]
