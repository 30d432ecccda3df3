"""Test that the auction respects both capacity limits and is within tolerance of an exact solver."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from canvass.matching.auction import run_auction, max_score_allocation
from canvass.statements import prepend_shared_sql
from tests.compare import to_sorted_tuples, run_statement
from tests.samples import awkward

SCHEMA = "job_global_id string, candidate_id string, score double"


def optimal_total_score(pairs, per_job, per_person):
    """Compute the optimal total score by augmenting flow along maximum-gain paths until none is positive."""
    nodes = {"source": 0, "sink": 1}
    edges = {("source", ("job", job)): (per_job, 0) for job, _, _ in pairs}
    edges |= {(("person", person), "sink"): (per_person, 0) for _, person, _ in pairs}
    edges |= {
        (("job", job), ("person", person)): (1, score) for job, person, score in pairs
    }
    endpoints = np.array(
        [
            [nodes.setdefault(endpoint, len(nodes)) for endpoint in edge]
            for edge in edges
        ]
    )
    capacities, gains = np.array(list(edges.values())).T
    (tails, heads), capacities = np.vstack(
        [endpoints, endpoints[:, ::-1]]
    ).T, np.append(capacities, 0 * capacities)
    gains, total = np.append(gains, -gains), 0
    while True:
        best_gain = np.append(0, np.full(len(nodes) - 1, -np.inf))
        parent_edge = np.zeros(len(nodes), int)
        while (
            relaxable := (capacities > 0)
            & (best_gain[tails] + gains > best_gain[heads] + 1e-12)
        ).any():
            path_gains = best_gain[tails] + gains
            order = np.flatnonzero(relaxable)[np.argsort(path_gains[relaxable])]
            best_gain[heads[order]], parent_edge[heads[order]] = (
                path_gains[order],
                order,
            )
        if best_gain[1] <= 1e-12:
            return total
        total, node = total + best_gain[1], 1
        while node:
            capacities[parent_edge[node]] -= 1
            capacities[parent_edge[node] - len(edges)] += 1
            node = tails[parent_edge[node]]


def approximation_ratio(allocation, pairs, per_job, per_person):
    assert len(set(allocation)) == len(allocation) and set(allocation) <= set(pairs)
    assert all(score > 0 for _, _, score in allocation)
    assert max(Counter(job for job, _, _ in allocation).values()) <= per_job
    assert max(Counter(person for _, person, _ in allocation).values()) <= per_person
    return math.fsum(score for _, _, score in allocation) / optimal_total_score(
        pairs, per_job, per_person
    )


@pytest.mark.parametrize(("limit", "per_person"), [(100, 3), (6, 1)])
def test_allocation_meets_guaranteed_approximation_ratio(
    spark, make_tables, limit, per_person
):
    folder = make_tables(**awkward(1))
    from_clause = "FROM contactable SEMI JOIN listed USING (job_global_id)"
    pairs = run_statement(
        prepend_shared_sql(f"SELECT job_global_id, candidate_id, score {from_clause}"),
        folder,
    )
    allocation = to_sorted_tuples(
        max_score_allocation(spark, folder, limit, per_person)
    )
    assert (
        approximation_ratio(allocation, to_sorted_tuples(pairs), limit, per_person)
        >= 0.999
    )


def test_approximation_bound_holds_regardless_of_partitioning(spark, cluster):
    rng = random.Random(6)
    keys = {(f"J{rng.randint(0, 14)}", f"U{rng.randint(0, 70)}") for _ in range(350)}
    keys |= {("hot", f"U{i}") for i in range(170)}
    pairs = [(*key, rng.uniform(-0.2, 1)) for key in sorted(keys)]
    result = run_auction(spark.createDataFrame(pairs, SCHEMA), 8, 2)
    allocation = to_sorted_tuples(result.pairs)
    assert 0.999 <= result.share <= approximation_ratio(allocation, pairs, 8, 2) + 1e-12
    assert result.rounds > 2
    repartitioned_result = run_auction(
        cluster.createDataFrame(pairs[::-1], SCHEMA).repartition(3), 8, 2
    )
    assert to_sorted_tuples(repartitioned_result.pairs) == allocation


@pytest.mark.parametrize("scale", [1e-300, 1e307])
def test_prefers_global_optimum_over_greedy_match_at_any_scale(spark, scale):
    pairs = [
        ("A", "x", 10 * scale),
        ("A", "y", 9 * scale),
        ("B", "x", 8 * scale),
        ("B", "y", scale),
    ]
    assert (
        to_sorted_tuples(run_auction(spark.createDataFrame(pairs, SCHEMA), 1, 1).pairs)
        == pairs[1:3]
    )


def test_ignores_non_positive_scores_and_rejects_zero_capacity(spark):
    scores = spark.createDataFrame([("A", "x", 0.0), ("A", "y", -1.0)], SCHEMA)
    assert run_auction(scores, 1, 1).pairs.collect() == []
    with pytest.raises(ValueError, match="capacities"):
        run_auction(scores, 0, 1)


def test_shuffles_full_input_only_once(cluster, shuffled):
    rng = random.Random(9)
    keys = [
        (job, person) for person in range(500) for job in rng.sample(range(100), 20)
    ]
    pairs = [(f"J{job}", f"U{person}", rng.uniform(0.1, 1)) for job, person in keys]
    with shuffled() as stages:
        result = run_auction(cluster.createDataFrame(pairs, SCHEMA), 8, 1)
    assert result.rounds > 1 and result.share >= 0.999
    assert [n_rows for n_rows in stages.values() if n_rows >= len(pairs)] == [
        len(pairs)
    ]
