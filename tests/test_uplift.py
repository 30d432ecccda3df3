"""Tests for nearest-control matching of notified candidates and the resulting uplift metrics."""

import random
from datetime import date, timedelta

from canvass.operators.nearest_scores import match_nearest_controls
from canvass.reports.uplift import outreach_uplift
from canvass.sources.store import StoredTable
from tests.compare import to_sorted_tuples
from tests.samples import at, graph


def test_each_row_gets_the_nearest_control_that_was_still_available(cluster):
    rng = random.Random(7)
    edge_case_scores = [
        0.0,
        -0.0,
        0.25,
        0.5,
        0.75,
        1e-20,
        2e-20,
        3e-20,
        1e17,
        1.7e308,
        -1.7e308,
    ]

    def make_random_row(groups):
        day = date(2024, 1, 1) + timedelta(rng.randint(-3, 40))
        return (
            rng.choice(groups),
            rng.choice([rng.random(), rng.choice(edge_case_scores)]),
            day,
        )

    rows = [
        (row_id, *make_random_row(["hot", "hot", "few", "none"]))
        for row_id in range(300)
    ]
    controls = [
        (*make_random_row(["hot"] * 20 + ["few"]), f"C{rng.random()}")
        for _ in range(200)
    ]
    controls += [("hot", 0.5, None, "always")]

    def find_nearest_control(group, score, day):
        eligible_controls = [
            (abs(score - control_score), control_id)
            for control_group, control_score, until, control_id in controls
            if control_group == group and (until or day) >= day
        ]
        return min(eligible_controls, default=(None, None))

    result_df = match_nearest_controls(
        cluster.createDataFrame(rows, "id int, job string, score double, day date"),
        cluster.createDataFrame(
            controls, "job string, score double, until date, control string"
        ),
        ["job"],
    )
    expected = [(row_id, *find_nearest_control(*fields)) for row_id, *fields in rows]
    assert to_sorted_tuples(result_df.select("id", "gap", "control")) == expected


def test_summary_excludes_rows_without_a_control(spark, make_tables, output):
    job_scores = {
        "J": {"a": 0.9, "b": 0.5, "c": 0.1, "x": 0.8, "y": 0.3},
        "alone": {"a": 0.5},
    }
    input_dir = make_tables(
        **graph({"J": ["a", "b", "x"], "alone": ["a"]}, when=at("2024-02-14 23:59")),
        scores=[
            (job, id_, None, score)
            for job in job_scores
            for id_, score in job_scores[job].items()
        ],
        rec_history=[
            (job, date(2024, 2, 1), id_) for job in job_scores for id_ in "abc"
        ],
    )
    pairs_df = outreach_uplift(spark, input_dir, output).select(
        "candidate_id", "control_id"
    )
    assert to_sorted_tuples(pairs_df) == [
        ("a", None),
        ("a", "x"),
        ("b", "y"),
        ("c", "y"),
    ]
    summary_df = StoredTable(spark, f"{output}/uplift_summary").read()
    assert to_sorted_tuples(summary_df) == [(3, 2 / 3, 1 / 3, 2 / 3 - 1 / 3)]


def test_skewed_groups_match_the_same_controls(cluster, monkeypatch):
    monkeypatch.setattr("canvass.operators.nearest_scores.CROWDED_ABOVE", 150)
    test_each_row_gets_the_nearest_control_that_was_still_available(cluster)


def test_controls_in_non_skewed_groups_are_shuffled_once(cluster, shuffled):
    scores_df = cluster.range(20_000).selectExpr(
        "id", "id % 99 AS job", "double(id) AS score"
    )
    controls_df = scores_df.selectExpr(
        "job", "score", "date(NULL) AS until", "id AS control"
    )
    treated_df = scores_df.filter("id % 100 = 0").selectExpr(
        "*", "date_from_unix_date(id % 90) AS day"
    )
    with shuffled() as shuffle_metrics:
        matches = to_sorted_tuples(
            match_nearest_controls(treated_df, controls_df, ["job"]).select(
                "id", "control"
            )
        )
    assert matches == [(row_id, row_id) for row_id in range(0, 20_000, 100)]
    assert shuffle_metrics.total() < 1.5 * 20_000
