"""Tests for serving recommendation requests from the scores table."""

from canvass.matching.requests import recommender_option_ranking
from canvass.statements import load_statement
from tests.compare import assert_matches_sql
from tests.samples import graph


def test_full_candidate_lists_are_not_reranked(cluster, make_tables, shuffled):
    full_list_jobs = [f"J{i}" for i in range(50)]
    applicants = {job: [] for job in full_list_jobs} | {
        "J0": ["a", "b"],
        "short": ["a", "b"],
    }
    input_dir = make_tables(
        **graph(applicants),
        worklist_rows=[(i, job, "", "", "") for i, job in enumerate(applicants)],
        scores=[
            (job, f"U{i}", "", i / 100) for job in full_list_jobs for i in range(100)
        ],
    )
    result_df = recommender_option_ranking(cluster, input_dir)
    with shuffled() as shuffle_counts:
        assert_matches_sql(
            result_df, load_statement(recommender_option_ranking), input_dir
        )
    assert shuffle_counts.total() < 2_000
