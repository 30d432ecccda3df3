"""Tests that skew-aware operators return correct results and split hot keys across tasks."""

import random
import re
from itertools import groupby

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from canvass.operators.cooldown import compute_allowed_times
from canvass.operators.exclusions import build_staff_pairs
from canvass.operators.ordered import add_running_aggregates, top_k
from canvass.operators.skew import bloom_semi_join, salted_anti_join, skew_join
from canvass.plans.candidates import suppress_scores, top_candidates
from canvass.plans.dispatch import job_outcomes
from canvass.plans.exclusions import exclusion_sets, single_job_exclusions
from canvass.sources.store import StoredTable
from canvass.sources.tables import Tables
from tests.compare import to_sorted_tuples


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("grouped", [True, False])
def test_running_aggregates_match_sequential_reference(cluster, grouped):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    rows = [
        (rng.choice(keys), pos, rng.choice([None] * 40 + [3, -1])) for pos in range(300)
    ]
    group_key = (lambda row: row[0] or "") if grouped else (lambda row: "")
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (group_key(row), -row[1])), group_key
    ):
        total, last = 0, None
        for n_before, row in enumerate(group):
            expected.append((*row, n_before, total, last))
            total = total + (row[2] or 0)
            last = row[2] or last

    result_df = add_running_aggregates(
        cluster.createDataFrame(rows, "key string, place int, value int"),
        ["key"] if grouped else [],
        [F.desc("place")],
        sums={"n_before": "1", "total": "value"},
        lasts={"previous": "value"},
    )
    assert set(to_sorted_tuples(result_df)) == set(expected)


def test_running_aggregates_split_hot_key_across_partitions(cluster):
    df = cluster.range(5_000).selectExpr("'hot' AS key", "id")
    result_df = add_running_aggregates(df, ["key"], ["id"], sums={"n_before": "1"})
    partition_counts = (
        result_df.filter("n_before = id")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 5_000
    assert len(partition_counts) > 1


@pytest.mark.parametrize("k", [3, 1_200])
def test_top_k_below_and_above_the_pushdown_threshold(cluster, k):
    df = cluster.range(1_500).selectExpr("IF(id < 2, 'small', 'hot') AS key", "id")
    expected = [("hot", 1_500 - pos, pos) for pos in range(1, k + 1)]
    result_df = top_k(df, ["key"], [F.desc("id")], k)
    assert to_sorted_tuples(result_df) == sorted(
        [*expected, ("small", 1, 1), ("small", 0, 2)]
    )
    assert dict(result_df.dtypes)["pos"] == "int"


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 9 > 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()

    plain_join_df = df.join(counts_df, "key")
    skew_join_df = skew_join(df, counts_df, "key")
    for joined_df, is_split in ((plain_join_df, False), (skew_join_df, True)):
        assert joined_df.toArrow().num_rows == 100_000
        assert ("skew=true" in get_query_plan(joined_df, capsys)) == is_split


def test_salted_anti_join_splits_identical_rows_across_partitions(cluster):
    df = cluster.range(6_000, numPartitions=12).selectExpr(
        "IF(id = 0, 'gone', 'hot') AS key"
    )
    result_df = salted_anti_join(df, cluster.sql("SELECT 'gone' AS key"), "key")
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5_999 and max(partition_sizes) <= 3_000


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(cluster):
    filtered_df = bloom_semi_join(
        cluster.range(400_000), cluster.range(0, 400_000, 2), "id"
    )
    assert filtered_df.filter("id % 2 = 0").count() == 200_000
    assert filtered_df.count() < 201_000


def test_staff_pairs_cover_every_job_and_enforce_max_staff(
    cluster, make_tables, monkeypatch
):
    staff_ids = [f"S{i}" for i in range(10)]
    tables = Tables.in_folder(
        cluster, make_tables(staff=[(id_,) for id_ in [*staff_ids, "S1", None]])
    )
    jobs_df = cluster.createDataFrame([("J1",), ("J2",)], "job_global_id string")
    pairs = to_sorted_tuples(build_staff_pairs(tables, jobs_df))
    assert pairs == [(job, id_) for job in ("J1", "J2") for id_ in staff_ids]
    monkeypatch.setattr("canvass.operators.exclusions.MAX_STAFF", 11)
    with pytest.raises(Py4JJavaError, match="staff has over 11 rows"):
        build_staff_pairs(tables, jobs_df).collect()


def test_cooldown_applies_across_period_boundaries(cluster):
    times_by_candidate = {
        "hot": [*range(35), *range(35)],
        "tied": [5] * 40,
        "edge": [0, 9, 10, 19, 21],
    }
    times_by_candidate["gaps"] = [-3, 6, 8, 59, 68, 69]
    rows = [
        (candidate, time)
        for candidate, times in times_by_candidate.items()
        for time in times
    ]
    result_df = compute_allowed_times(
        cluster.createDataFrame(rows, "candidate_id string, at long"), 10
    )
    assert dict(to_sorted_tuples(result_df)) == {
        "edge": (0, 10, 21),
        "gaps": (-3, 8, 59, 69),
        "hot": (0, 10, 20, 30),
        "tied": (5,),
    }


def test_top_candidates_applies_partial_limit_before_shuffle(cluster, given, capsys):
    assert "row_number(), 100, Partial" in get_query_plan(
        top_candidates(cluster, given), capsys
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (exclusion_sets, "user_id"),
        (exclusion_sets, "candidate_id"),
        (suppress_scores, "score"),
    ],
)
def test_job_filter_is_pushed_below_first_shuffle(cluster, given, capsys, job, column):
    plan = get_query_plan(job(cluster, given), capsys)
    above_scan, _ = re.split(rf"FileScan parquet \[[^\]]*{column}", plan)
    assert "LeftSemi" in above_scan.rpartition("Exchange")[2]


def test_job_outcomes_does_not_send_notifications(
    spark, given, output, capsys, monkeypatch
):
    monkeypatch.setattr(StoredTable, "replace", lambda table, df: df)
    assert "MapInArrow" not in get_query_plan(
        job_outcomes(spark, given, output), capsys
    )


def test_exclusion_sets_prunes_columns_and_avoids_cross_join(cluster, given, capsys):
    plan = get_query_plan(exclusion_sets(cluster, given), capsys)
    assert not [
        token
        for token in ("Cartesian", "NestedLoop", "title", "applied_at")
        if token in plan
    ]


def test_single_job_predicates_are_pushed_down_to_scans(spark, make_tables, capsys):
    input_dir = make_tables(jobs=[(7, "J1", ""), (8, "J2", "")])
    single_job_exclusions(spark, input_dir, "J1").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(global_id,J1)" in plan
    assert "EqualTo(job_id,J1)" in plan
    assert "GreaterThanOrEqual(job_id,7), LessThanOrEqual(job_id,7)" in plan
