"""Tests for job similarity, job families, shortlists and allocation on worst-case graphs."""

import random
from collections import Counter

import pytest

from canvass.matching import allocation
from canvass.matching.allocation import allocate, stable_allocation
from canvass.matching.requests import recommender_option_ranking
from canvass.matching.shortlists import coapplicant_candidates, cold_start_candidates
from canvass.matching.similarity import (
    approx_duplicate_postings,
    family_exclusions,
    job_families,
    similar_jobs_by_applicants,
)
from canvass.operators import overlaps
from canvass.operators.components import find_component_roots
from canvass.operators.overlaps import ApplicantGraph, OverlapThreshold
from canvass.settings import RequestOptions
from canvass.sources.schemas import SCHEMAS
from canvass.statements import load_statement, prepend_shared_sql
from tests.cluster import CallLog
from tests.compare import to_sorted_tuples, assert_matches_sql, run_statement
from tests.samples import at, graph


def worklist(jobs):
    return [(i, job, None, None, None) for i, job in enumerate(jobs)]


@pytest.mark.parametrize(
    "job",
    [
        similar_jobs_by_applicants,
        job_families,
        approx_duplicate_postings,
        coapplicant_candidates,
    ],
)
@pytest.mark.parametrize("busy_above", [4, 40])
def test_matches_sql_with_bots_hot_job_and_duplicates(
    spark, make_tables, monkeypatch, job, busy_above
):
    monkeypatch.setattr("canvass.operators.overlaps.BUSY_ABOVE", busy_above)
    rng = random.Random(2)
    users = [f"U{i}" for i in range(300)]
    bots = ["B1", "B2", "B3", "B4"]
    applicants = {
        f"J{i}": rng.sample(bots, rng.randint(0, 4))
        + rng.sample(users, rng.randint(0, 14))
        for i in range(160)
    }
    applicants |= {f"copy{i}": [*users[:6], "B1"] for i in range(25)}
    applicants |= {f"near{i}": [*users[:5], users[i]] for i in range(6, 30)}
    applicants["giant"] = users + bots
    input_dir = make_tables(
        **graph(applicants), worklist_rows=worklist(list(applicants)[::2])
    )
    assert_matches_sql(job(spark, input_dir), load_statement(job), input_dir)


def test_high_degree_applicants_do_not_cause_pair_explosion(spark):
    applications_df = spark.range(3_000).selectExpr(
        "string(id) AS job_global_id",
        "explode(array('B1', 'B2', 'B3', 'U' || id)) AS candidate_id",
    )
    overlaps_df = ApplicantGraph(applications_df).overlaps(
        OverlapThreshold(2), rivals=11
    )
    assert overlaps_df.filter("job_global_id < other_job_id").count() <= 11 * 3_000


@pytest.mark.parametrize(
    ("job", "per_job"), [(similar_jobs_by_applicants, 90), (job_families, 5)]
)
def test_candidate_pairs_stay_bounded_with_mixed_high_degree_applicants(
    spark, make_tables, monkeypatch, job, per_job
):
    original_search = overlaps._met_through_busy
    pair_counts = []

    def counting_search(*args):
        pair_counts.append((pairs_df := original_search(*args)).count())
        return pairs_df

    monkeypatch.setattr(overlaps, "_met_through_busy", counting_search)
    for n_jobs in (500, 2_000):
        rng, high_degree_ids = random.Random(5), [f"B{i}" for i in range(30)]
        applicants = {
            f"J{i}": [id_ for id_ in high_degree_ids if rng.random() < 0.25]
            for i in range(n_jobs)
        }
        input_dir = make_tables(**graph(applicants))
        result_df = job(spark, input_dir)
        assert pair_counts[-1] <= per_job * n_jobs, pair_counts
        if n_jobs == 500:
            assert_matches_sql(result_df, load_statement(job), input_dir)


def test_repost_inherits_exclusions_transitively_through_unlisted_job(
    spark, make_tables
):
    input_dir = make_tables(
        **graph(
            {"A": list("abcx"), "B": list("abcdef"), "C": list("def"), "D": list("ay")}
        ),
        worklist_rows=worklist(["C"]),
        rec_history=[
            ("A", at("2024-01-01").date(), "d"),
            ("D", at("2024-01-01").date(), "z"),
        ],
        staff=[("a",)],
    )
    exclusions = {
        row[1]: row[2:] for row in to_sorted_tuples(family_exclusions(spark, input_dir))
    }
    assert list(exclusions) == list("abcdefx")
    assert exclusions["a"] == ("A", True, False, True, False)
    assert exclusions["d"] == ("A", True, True, False, False)
    assert exclusions["x"] == ("A", True, False, False, True)


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(3).sample(range(1, 400), 399)
    edges = [*zip(chain, chain[1:]), (500, 501), (501, 500), (600, 600)]
    roots_df = find_component_roots(spark.createDataFrame(edges, "a int, b int"))
    assert to_sorted_tuples(roots_df) == [
        *((node, 1) for node in range(2, 400)),
        (501, 500),
    ]


def test_cold_start_skips_already_contacted_candidates_in_shared_pool(
    spark, make_tables
):
    candidates = [f"U{i:02d}" for i in range(30)]
    tables = graph({"warm": candidates, "cold": [], "worn": []})
    tables["jobs"] = [
        (job_id, global_id, "Cook") for job_id, global_id, _ in tables["jobs"]
    ]
    history = [
        ("worn", at("2024-01-01").date(), candidate) for candidate in candidates[:23]
    ]
    input_dir = make_tables(
        **tables, worklist_rows=worklist(["cold", "worn"]), rec_history=history
    )
    assert to_sorted_tuples(cold_start_candidates(spark, input_dir, limit=2)) == [
        ("cold", 1, "U00", 1),
        ("cold", 2, "U01", 1),
        ("worn", 1, "U23", 1),
        ("worn", 2, "U24", 1),
    ]


def test_request_options_change_the_ranking(spark, make_tables):
    scores = [
        ("A", "own", "", 0.3),
        ("B", "x", "", 1.0),
        ("B", "y", "", 0.8),
        ("B", "P1", "", 0.9),
    ]
    input_dir = make_tables(
        **graph({"A": ["P1", "P2"], "B": ["P1", "P2", "P3", "P4"]}),
        worklist_rows=worklist(["A"]),
        scores=scores,
        versioned_scores=[("A", "next", "", 7.0, "v1.3")],
    )
    scores_by_version = {
        "v2": spark.createDataFrame(
            [("A", "new", "", 0.1), scores[1]], SCHEMAS["scores"]
        )
    }

    def get_ranking(**options):
        result_df = recommender_option_ranking(
            spark, input_dir, RequestOptions(**options), scores_by_version
        )
        return [row[2:] for row in to_sorted_tuples(result_df)]

    assert get_ranking(minimum_topk=2) == [("own", 0.3, False), ("x", 0.5, True)]
    assert get_ranking(similar=True, version="v2") == [
        ("x", 0.5, True),
        ("new", 0.1, False),
    ]
    assert get_ranking(version="v1.3") == [("next", 7.0, False)]
    with pytest.raises(LookupError, match="v3"):
        get_ranking(version="v3")


def reference_greedy_matching(pairs, job_capacity, candidate_capacity):
    job_counts = Counter()
    candidate_counts = Counter()
    matches = []
    for job, candidate, score in sorted(
        pairs, key=lambda pair: (-pair[2], pair[0], pair[1])
    ):
        if (
            job_counts[job] < job_capacity
            and candidate_counts[candidate] < candidate_capacity
        ):
            job_counts[job] += 1
            candidate_counts[candidate] += 1
            matches.append((job, candidate, job_counts[job], score))
    return sorted(matches)


def test_allocation_matches_greedy_reference(spark, given):
    from_clause = "FROM contactable SEMI JOIN listed USING (job_global_id)"
    pairs = run_statement(
        prepend_shared_sql(f"SELECT job_global_id, candidate_id, score {from_clause}"),
        given,
    )
    assert to_sorted_tuples(
        stable_allocation(spark, given)
    ) == reference_greedy_matching(to_sorted_tuples(pairs), 100, 3)


@pytest.mark.parametrize("shape", ["random", "chain"])
def test_multi_pass_allocation_matches_greedy_reference(spark, shape):
    rng = random.Random(4)
    if shape == "random":
        keys = {(f"J{rng.randint(0, 9)}", f"Ü{rng.randint(0, 30)}") for _ in range(200)}
        pairs, capacities = [(*key, rng.randint(-3, 9) / 4) for key in keys], (5, 2)
    else:
        pairs = [(f"J{i // 2:03d}", f"U{(i + 1) // 2:03d}", 0.5) for i in range(150)]
        pairs, capacities = pairs + [
            (f"{job}b", f"{id_}b", 0.7) for job, id_, _ in pairs
        ], (1, 1)
    scores_df = spark.createDataFrame(
        pairs, "job_global_id string, candidate_id string, score double"
    )
    expected = [
        (job, candidate, score)
        for job, candidate, _, score in reference_greedy_matching(pairs, *capacities)
    ]
    assert to_sorted_tuples(allocate(scores_df, *capacities)) == expected


def test_allocation_bounds_task_size_when_jobs_rank_candidates_identically(
    spark, tmp_path, monkeypatch
):
    scores_df = spark.range(150 * 5_000).selectExpr(
        "string(id % 150) AS job_global_id",
        "string(id DIV 150) AS candidate_id",
        "double(abs(hash(job_global_id))) * abs(hash(candidate_id, 1)) AS score",
    )
    original_walk_slice = allocation._walk_slice
    task_sizes = CallLog(tmp_path / "tasks")

    def walk_slice_spy(batches):
        batches = list(batches)
        task_sizes.note(sum(map(len, batches)))
        return original_walk_slice(batches)

    monkeypatch.setattr(allocation, "_walk_slice", walk_slice_spy)
    expected = [
        (job, id_, score)
        for job, id_, _, score in reference_greedy_matching(
            to_sorted_tuples(scores_df), 100, 3
        )
    ]
    assert to_sorted_tuples(allocate(scores_df, 100, 3, slice_size=100_000)) == expected
    assert max(task_sizes.calls()) < (150_000,)


def test_allocation_reshuffles_only_rejected_candidates(cluster, shuffled):
    rng = random.Random(8)
    jobs = [f"J{i}" for i in range(200)] + ["A", "B", "C"] * 8
    keys = {(job, f"U{i}") for i in range(1_000) for job in rng.sample(jobs, 20)}
    pairs = [(*key, rng.randint(-5, 200) / 4) for key in sorted(keys)]
    schema = "job_global_id string, candidate_id string, score double"
    with shuffled() as shuffle_counts:
        actual = to_sorted_tuples(
            allocate(cluster.createDataFrame(pairs, schema), 15, 2)
        )
    assert actual == [
        (job, candidate, score)
        for job, candidate, _, score in reference_greedy_matching(pairs, 15, 2)
    ]
    assert shuffle_counts.total() < 2.5 * len(pairs)
