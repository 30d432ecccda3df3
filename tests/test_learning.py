"""Tests for the trained models, using time-based holdouts and brute-force references."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import islice, product

import pandas as pd
import pytest

from canvass.learning import ranking
from canvass.learning.conversion import (
    FEATURE_COLS,
    calibrate,
    learned_apply_propensity,
    learned_score_calibration,
    with_features,
)
from canvass.learning.ranking import learned_candidate_ranking
from canvass.operators.overlaps import OverlapThreshold
from canvass.sources.store import StoredTable
from canvass.sources.tables import Tables
from canvass.statements import prepend_shared_sql
from tests.compare import to_sorted_tuples, run_statement
from tests.samples import at, awkward, graph

EXAMPLES_SQL = """(SELECT *, coalesce(lag BETWEEN 0 AND 13, false) AS converted
               FROM lags JOIN best_scores USING (job_global_id, candidate_id)
               WHERE recommended_on <= DATE '2024-06-17')"""


@pytest.fixture(params=["given", "awkward"])
def folder(request, given, make_tables):
    return given if request.param == "given" else make_tables(**awkward(3))


def run_reference_query(query, input_dir):
    return to_sorted_tuples(run_statement(prepend_shared_sql(query), input_dir))


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank()
    n_pos = sum(labels)
    if n_pos in (0, len(labels)):
        return None
    return (ranks[list(labels)].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_calibration_matches_isotonic_regression(cluster, folder, output):
    select_list = "score, count(*), count(*) FILTER (converted)"
    score_counts = run_reference_query(
        f"SELECT {select_list} FROM {EXAMPLES_SQL} GROUP BY score", folder
    )
    blocks = []
    for _, n, n_pos in score_counts:
        width = 1
        while blocks and blocks[-1][2] * n >= n_pos * blocks[-1][1]:
            width, n, n_pos = map(sum, zip(blocks.pop(), (width, n, n_pos)))
        blocks.append((width, n, n_pos))
    curve = [n_pos / n for width, n, n_pos in blocks for _ in range(width)]

    assert to_sorted_tuples(learned_score_calibration(cluster, folder, output)) == [
        (*row, pytest.approx(prob)) for row, prob in zip(score_counts, curve)
    ]
    out_of_range_df = calibrate(
        cluster.createDataFrame([(-9.0,), (9.0,)], "score double"), output
    )
    assert [prob for _, prob in to_sorted_tuples(out_of_range_df)] == pytest.approx(
        [curve[0], curve[-1]]
    )


def test_propensity_model_quality_on_holdout(spark, folder, output):
    holdout = run_reference_query(
        f"""SELECT job_global_id, candidate_id, converted, score FROM {EXAMPLES_SQL}
            WHERE recommended_on >= DATE '2024-05-15'""",
        folder,
    )
    predictions = to_sorted_tuples(learned_apply_propensity(spark, folder, output))
    assert [row[:3] for row in predictions] == [row[:3] for row in holdout]
    _, _, labels, probs = zip(*predictions)
    assert 0 <= min(probs) <= max(probs) <= 1

    metrics = StoredTable(spark, f"{output}/propensity_quality").read().first()
    assert metrics.model_auc == pytest.approx(area_under_roc(probs, labels), abs=0.005)
    if len(predictions) >= 500:
        baseline_scores = [row[3] for row in holdout]
        assert (
            area_under_roc(probs, labels)
            >= area_under_roc(baseline_scores, labels) - 0.03
        )
        assert sum(probs) / len(predictions) == pytest.approx(
            sum(labels) / len(predictions), abs=0.04
        )


def test_features_do_not_leak_same_day_or_future_data(spark, make_tables):
    as_of_date = date(2024, 3, 10)
    input_dir = make_tables(
        jobs=[(1, "J", "")],
        users=[(1, "early"), (2, "late")],
        job_applications=[
            (1, 1, at("2024-03-01"), at("2024-03-09 23:59:59")),
            (1, 2, at("2024-03-01"), at("2024-03-10")),
        ],
        rec_history=[("K", date(2024, 3, 9), "early"), ("K", as_of_date, "late")],
    )
    examples_df = spark.createDataFrame(
        [("J", candidate, as_of_date, 0.5) for candidate in ("early", "late")],
        "job_global_id string, candidate_id string, recommended_on date, score double",
    )
    features_df = with_features(examples_df, Tables.in_folder(spark, input_dir))
    log1p_one = pytest.approx(math.log(2))
    assert to_sorted_tuples(
        features_df.select("candidate_id", "score", *FEATURE_COLS)
    ) == [
        ("early", 0.5, 1, log1p_one, log1p_one, log1p_one),
        ("late", 0.5, 0, 0, 0, log1p_one),
    ]


def test_ranking_at_least_doubles_baseline_recall_on_holdout(spark, given, output):
    first_applications = run_reference_query(
        """SELECT job_global_id, candidate_id, min(applied_at) < '2024-06-01' FROM applications
           WHERE applied_at IS NOT NULL GROUP BY ALL""",
        given,
    )
    train = {
        (job, candidate) for job, candidate, is_train in first_applications if is_train
    }
    holdout = {
        (job, candidate)
        for job, candidate, is_train in first_applications
        if not is_train
    }
    contacted_sql = (
        "SELECT job_id, candidate_id FROM rec_history WHERE recommend_at < '2024-06-01'"
    )
    jobs = {job for job, _ in train} & {
        row[0] for row in run_reference_query("FROM listed", given)
    }
    excluded = train | set(run_reference_query(contacted_sql, given))
    excluded |= {
        (job, staff_id)
        for (staff_id,) in run_reference_query("FROM staff_ids", given)
        for job in jobs
    }
    activity = Counter(candidate for _, candidate in train)
    by_activity = sorted(
        activity, key=lambda candidate: (-activity[candidate], candidate)
    )
    baseline = {
        pair
        for job in jobs
        for pair in islice(
            ((job, c) for c in by_activity if (job, c) not in excluded), 100
        )
    }

    result = to_sorted_tuples(learned_candidate_ranking(spark, given, output))
    recommended = {(job, candidate) for job, _, candidate, _ in result}
    assert [row[:2] for row in result] == list(product(sorted(jobs), range(1, 101)))
    assert len(recommended) == len(result) and not recommended & excluded
    assert len(recommended & holdout) >= 2 * len(baseline & holdout)
    assert dict(
        to_sorted_tuples(StoredTable(spark, f"{output}/ranking_quality").read())
    ) == {
        "model": len(recommended & holdout),
        "activity": len(baseline & holdout),
    }


def test_ranking_matches_brute_force_and_ignores_applications_after_cutoff(
    spark, make_tables
):
    rng = random.Random(5)
    candidates = [f"U {i}" for i in range(40)]
    train = {f"J{i}": set(rng.sample(candidates, rng.randint(1, 9))) for i in range(15)}
    tables = graph({job: sorted(applicants) for job, applicants in train.items()})
    cutoff = at("2024-06-01")
    tables["job_applications"] += [
        (rng.randrange(15), rng.randrange(45), rng.choice([cutoff, None]), cutoff)
        for _ in range(80)
    ]
    worklist_rows = [(i, job, None, None, None) for i, job in enumerate(train)]
    input_dir = make_tables(
        **tables, worklist_rows=worklist_rows, staff=[("U 1",), (None,)]
    )
    activity = Counter(
        candidate for applicants in train.values() for candidate in applicants
    )

    def reference_score(job, candidate):
        return ranking.PRIOR_SCALE * math.log1p(activity[candidate]) + sum(
            len(train[job] & applicants) / (len(applicants) + ranking.SMOOTHING)
            for applicants in train.values()
            if candidate in applicants and len(train[job] & applicants) >= 2
        )

    scores_by_job = defaultdict(list)
    for job, _, candidate, score in to_sorted_tuples(
        learned_candidate_ranking(spark, input_dir, limit=8)
    ):
        assert score == pytest.approx(reference_score(job, candidate), rel=1e-12)
        scores_by_job[job].append(score)
    for job, applicants in train.items():
        all_scores = sorted(
            reference_score(job, candidate)
            for candidate in set(activity) - applicants - {"U 1"}
        )
        assert scores_by_job[job] == pytest.approx(all_scores[::-1][:8], rel=1e-12)


@pytest.mark.parametrize("votes_per_part", [100_000, 500_000])
def test_votes_are_aggregated_before_shuffle(
    cluster, make_tables, shuffled, monkeypatch, votes_per_part
):
    monkeypatch.setattr(ranking, "VOTES_PER_PART", votes_per_part)
    candidates = [f"U{i:04d}" for i in range(1_000)]
    small_jobs = {f"J{i:03d}": candidates[5 * i : 5 * i + 5] for i in range(200)}
    worklist_rows = [(i, job, None, None, None) for i, job in enumerate(small_jobs)]
    input_dir = make_tables(
        **graph(small_jobs | {"hub": candidates}), worklist_rows=worklist_rows
    )
    with shuffled() as shuffle_counts:
        result_df = learned_candidate_ranking(
            cluster, input_dir, limit=3, min_overlap=OverlapThreshold(2)
        )
    assert [row[:3] for row in to_sorted_tuples(result_df)] == [
        (job, pos, candidate)
        for job, applicants in small_jobs.items()
        for pos, candidate in enumerate(
            sorted(set(candidates) - set(applicants))[:3], 1
        )
    ]
    assert max(shuffle_counts.values()) < len(small_jobs) * len(candidates) / 20


def test_falls_back_to_full_pool_when_most_active_candidates_are_excluded(spark):
    priors_df = spark.range(9).selectExpr(
        "string(id) AS candidate_id", "double(-(id DIV 2)) AS prior"
    )
    exclusions = {"none": "", "few": "028", "many": "0135"}
    jobs_df = spark.createDataFrame(
        [(job,) for job in exclusions], "job_global_id string"
    )
    pairs = [(job, candidate) for job in exclusions for candidate in exclusions[job]]
    excluded_df = spark.createDataFrame(
        pairs, "job_global_id string, candidate_id string"
    )
    expected = {"few": "13", "many": "24", "none": "01"}
    assert [
        row[:2]
        for row in to_sorted_tuples(
            ranking.get_most_active_candidates(priors_df, jobs_df, excluded_df, 2)
        )
    ] == [(job, candidate) for job in expected for candidate in expected[job]]
