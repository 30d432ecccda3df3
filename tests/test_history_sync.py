"""Tests for diffing and syncing two history tables."""

import random
from collections import Counter
from datetime import date

import pytest

from canvass.operators.digests import diff_tables, get_mismatched_range_rows
from canvass.operators.skew import replicate_rows
from canvass.plans.history import sync_history_copy
from canvass.sources.history import History
from canvass.sources.tables import Location
from tests.cluster import track_rows_read, get_physical_plan, count_rows_per_task
from tests.compare import to_sorted_tuples
from tests.samples import write_rows

RUN_DATE = date(2024, 7, 1)


@pytest.mark.parametrize("roots", [[], ["a"]])
def test_diff_tables_matches_multiset_diff(cluster, roots):
    rng = random.Random(2)
    values = [None, "", *"abcdefgh"]
    left = [
        (rng.choice(values), rng.choice(values), rng.randint(0, 20))
        for _ in range(3_000)
    ]
    right = [
        *left[20:],
        *left[-9:],
        *[left[50]] * 2,
        (None, "x", 1),
        *[("y", "y", 1)] * 2,
    ]
    left += [("x", None, 1)]
    counts = Counter(left), Counter(right)
    dfs = (
        cluster.createDataFrame(rows, "a string, b string, c int")
        for rows in (left, right)
    )
    actual = to_sorted_tuples(diff_tables(*dfs, roots, leaf_size=4, level_bits=4))
    assert Counter(actual) == Counter(
        (*row, counts[0][row], counts[1][row])
        for row in {*left, *right}
        if counts[0][row] != counts[1][row]
    )


def test_catch_up_does_not_rescan_replica_only_dates(spark, tmp_path):
    shared_rows = [("J", date(2024, 6, 30), f"U{i}") for i in range(1_000)]
    replica_only_rows = [("J", RUN_DATE, f"V{i}") for i in range(2_000)]
    write_rows(tmp_path / "whole" / "first.parquet", "rec_history", shared_rows)
    write_rows(
        tmp_path / "copy" / "first.parquet",
        "rec_history",
        shared_rows + replica_only_rows,
    )
    source, replica = (
        History(spark, Location(str(tmp_path / name))) for name in ("whole", "copy")
    )
    with track_rows_read(spark, tmp_path) as rows_read:
        replica.catch_up(source.read())
    assert rows_read.total() == 1_000 + 3_000
    assert to_sorted_tuples(replica.read()) == sorted(shared_rows + replica_only_rows)


def test_catch_up_merges_null_and_duplicate_rows_into_replica(spark, tmp_path):
    edge_cases = [
        ("J", RUN_DATE, None),
        (None, RUN_DATE, "U"),
        ("J", None, "U"),
        ("", date(2024, 6, 30), ""),
    ]
    rows = {
        "whole": [*edge_cases, *edge_cases, ("J", RUN_DATE, "V7")],
        "copy": [
            *edge_cases[:2],
            *[("J", RUN_DATE, f"V{i % 400}") for i in range(500)],
        ],
    }
    for name in rows:
        write_rows(tmp_path / name / "first.parquet", "rec_history", rows[name])
    source, replica = (History(spark, Location(str(tmp_path / name))) for name in rows)
    replica.catch_up(source.read())
    assert Counter(to_sorted_tuples(replica.read())) == Counter(
        rows["whole"]
    ) | Counter(rows["copy"])


def test_only_mismatched_ranges_are_shuffled(spark):
    left_df = spark.range(500_000).selectExpr("id % 7 AS day", "id")
    right_df = left_df.filter("id % 10000 != 1")
    mismatched_df = get_mismatched_range_rows(
        left_df, right_df, ["day"], leaf_size=32, level_bits=10
    )
    assert 50 <= mismatched_df.count() <= 50 * 2 * 32
    assert "hashpartitioning(day" not in get_physical_plan(mismatched_df)
    assert get_mismatched_range_rows(
        left_df, left_df, ["day"], leaf_size=32, level_bits=10
    ).isEmpty()


def test_replicate_rows_distributes_large_counts_across_tasks(cluster):
    rows_per_task = count_rows_per_task(
        replicate_rows(cluster.sql("VALUES (1000001), (0), (-4) AS rows(n)"), "n")
    )
    assert sum(rows_per_task) == 1_000_001 and len(rows_per_task) > 2


@pytest.fixture
def sides(spark, tmp_path):
    shared_rows = [("J", RUN_DATE, "both")]
    rows = {
        "warehouse": [
            *shared_rows,
            ("J", RUN_DATE, None),
            ("J", RUN_DATE, None),
            ("J", RUN_DATE, "U"),
        ],
        "copy": [*shared_rows, ("J", RUN_DATE, ""), *[("J", RUN_DATE, "U")] * 3],
    }
    for name in rows:
        write_rows(tmp_path / name / "first.parquet", "rec_history", rows[name])
    return [History(spark, Location(str(tmp_path / name))) for name in rows]


def test_sync_is_append_only_and_idempotent(sides, tmp_path):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.glob("*/*.parquet")}

    before = get_file_mtimes()
    assert to_sorted_tuples(sync_history_copy(*sides)) == [
        ("J", RUN_DATE, None, 2, 0, "copy", 2),
        ("J", RUN_DATE, "", 0, 1, "warehouse", 1),
        ("J", RUN_DATE, "U", 1, 3, "warehouse", 3),
    ]
    after = get_file_mtimes()
    assert before.items() < after.items()
    assert to_sorted_tuples(sides[0].read()) == to_sorted_tuples(sides[1].read())
    assert sync_history_copy(*sides).isEmpty() and get_file_mtimes() == after


def test_sync_recovers_from_partial_failure(sides, monkeypatch):
    def failing_append(df):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch:
        patch.setattr(sides[1], "append", failing_append)
        with pytest.raises(OSError):
            sync_history_copy(*sides)
    assert to_sorted_tuples(sync_history_copy(*sides)) == [
        ("J", RUN_DATE, None, 2, 0, "copy", 2)
    ]
    assert [history.read().count() for history in sides] == [7, 7]
