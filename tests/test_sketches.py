"""Tests that sketch estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from canvass.plans.exclusions import exclusion_sets
from canvass.sketches.counts import (
    approx_exclusion_sizes,
    approx_most_recommended,
    approx_reach,
    approx_score_quantiles,
    estimate_reach_between,
)
from canvass.sources.store import StoredTable
from canvass.sources.tables import Tables
from canvass.statements import load_statement
from tests.compare import to_sorted_tuples, run_statement
from tests.samples import awkward


@pytest.fixture(params=["given", "awkward"])
def folder(request, given, make_tables):
    return given if request.param == "given" else make_tables(**awkward(2))


def run_reference_query(query, folder):
    return to_sorted_tuples(run_statement(query, folder))


def test_reach(spark, folder, output):
    non_null_history = "rec_history WHERE candidate_id NOTNULL"
    contacts = run_reference_query(
        f"SELECT recommend_at, candidate_id FROM {non_null_history}", folder
    )

    def expected_reach(start, end):
        candidate_ids = {
            candidate_id for day, candidate_id in contacts if start <= day <= end
        }
        return pytest.approx(len(candidate_ids), rel=0.05, abs=2)

    assert to_sorted_tuples(approx_reach(spark, folder, output)) == [
        (
            day,
            n_rows,
            expected_reach(day, day),
            expected_reach(day - timedelta(27), day),
            expected_reach(date.min, day),
        )
        for day, n_rows in sorted(Counter(day for day, _ in contacts).items())
    ]
    date_range = date(2024, 3, 10), date(2024, 5, 20)
    daily_df = StoredTable(spark, f"{output}/daily_reach").read()
    assert estimate_reach_between(
        daily_df, *date_range
    ).first().reach == expected_reach(*date_range)


def test_exclusion_sizes(spark, folder):
    assert to_sorted_tuples(approx_exclusion_sizes(spark, folder)) == [
        (job_id, pytest.approx(size, rel=0.05, abs=2))
        for job_id, _, size in run_reference_query(
            load_statement(exclusion_sets), folder
        )
    ]


def test_job_without_exclusions_has_size_zero(spark, make_tables):
    input_dir = make_tables(
        jobs=[(1, "J", "")], worklist_rows=[(1, "J", "", "", "")], staff=[(None,)]
    )
    assert to_sorted_tuples(approx_exclusion_sizes(spark, input_dir)) == [("J", 0)]
    assert to_sorted_tuples(exclusion_sets(spark, input_dir)) == [("J", (), 0)]


def test_score_quantiles(spark, folder):
    scores = defaultdict(list)
    valid_filter = "job_global_id NOTNULL AND isfinite(score)"
    for job_id, score in run_reference_query(
        f"SELECT job_global_id, score FROM scores WHERE {valid_filter}", folder
    ):
        scores[job_id].append(score)

    result = to_sorted_tuples(approx_score_quantiles(spark, folder))
    assert [row[:2] for row in result] == [
        (job_id, len(job_scores)) for job_id, job_scores in scores.items()
    ]
    for job_id, n, *estimates in result:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(scores[job_id], value) + 1
            max_rank = bisect_right(scores[job_id], value)
            ranks = range(min_rank, max_rank + 1)
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def assert_heavy_hitters(estimates, exact_counts, total):
    assert {
        candidate_id for candidate_id, n in exact_counts.items() if n >= 0.001 * total
    } <= set(estimates)
    for candidate_id, estimate in estimates.items():
        assert exact_counts[candidate_id] >= 0.0008 * total
        assert abs(estimate - exact_counts[candidate_id]) <= 0.0002 * total


def test_most_recommended(spark, folder):
    rows = run_reference_query(
        "SELECT candidate_id FROM rec_history WHERE candidate_id NOTNULL", folder
    )
    estimates = dict(to_sorted_tuples(approx_most_recommended(spark, folder)))
    assert_heavy_hitters(
        estimates, Counter(candidate_id for (candidate_id,) in rows), len(rows)
    )


def test_most_recommended_when_cardinality_far_exceeds_sketch_capacity(spark):
    id_sql = """CASE WHEN id % 1000 = 0 THEN 'just enough' WHEN id % 1000 < 334 THEN 'hot'
                     WHEN id % 2000 = 999 THEN 'too few' ELSE string(id) END"""
    range_df = spark.range(600_000, numPartitions=3)
    history_df = range_df.selectExpr("'J' AS job_id", f"{id_sql} AS candidate_id")
    estimates = dict(
        to_sorted_tuples(
            approx_most_recommended(spark, Tables(spark, rec_history=history_df))
        )
    )
    assert_heavy_hitters(
        estimates, {"just enough": 600, "hot": 199_800, "too few": 300}, 600_000
    )
