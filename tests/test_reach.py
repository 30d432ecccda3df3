"""Tests for attributing recommendation history to senders."""

from datetime import date

from canvass.reports.reach import sender_history_rollup
from canvass.statements import load_statement
from tests.compare import assert_matches_sql
from tests.samples import at, sheet


def test_rollup_does_not_replicate_history_per_grouping_level(
    cluster, make_tables, shuffled
):
    history = [
        (f"J{i % 7}", date(2024, i % 3 + 1, 5), f"U{i % 5_000}") for i in range(6_000)
    ]
    exports = [(1, "sheet", at("2024-02-01"), sheet(["J1", " Ann "], ["J2", "bo"]))]
    input_dir = make_tables(rec_history=history, sheet_exports=exports)
    with shuffled() as shuffle_counts:
        result_df = sender_history_rollup(cluster, input_dir)
        assert_matches_sql(result_df, load_statement(sender_history_rollup), input_dir)
    assert max(shuffle_counts.values()) <= len(history)
