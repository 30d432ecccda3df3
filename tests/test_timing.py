"""Tests for the send timeline and for scheduling sends into concurrent rounds."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from canvass.operators.colouring import colour_edges
from canvass.operators.ordered import add_queue_start_times
from canvass.operators.timeline import build_timeline
from canvass.plans.timing import send_rounds
from canvass.sources.schemas import SCHEMAS
from canvass.statements import prepend_shared_sql
from tests.cluster import get_physical_plan, count_rows_per_task
from tests.compare import to_sorted_tuples, run_statement
from tests.samples import at, awkward

START = at("2024-03-10 06:58")

# Each chain maps hop number to HTTP status for one send. None represents a transport error.
REDIRECT_CHAINS = [
    *[{}, {1: 200}, {1: 500}, {1: 307, 2: 308, 3: 204}] * 6,
    {1: None},
    {1: 308, 2: None},
    {1: 307},
    {1: 307, 3: None},
    {2: None},
    {0: None, 1: 200, 2: None},
    dict.fromkeys(range(1, 31), 307),
    dict.fromkeys(range(1, 31), 307) | {31: 429},
    dict.fromkeys(range(1, 32), 307),
    dict.fromkeys(range(1, 45), 308),
]


def post(hops, job, candidate_id):
    """Return a send's final status, POST count and duration, following at most 30 redirects."""
    duration = timedelta()
    for hop in range(1, 32):
        status, duration_ms = hops.get((job, candidate_id, hop), (200, 0))
        duration += timedelta(milliseconds=duration_ms)
        if status not in (307, 308):
            return status, hop, duration
    return None, 31, duration


def simulate_sequential_sends(outbox, hops, by_lane):
    available_at = {}
    abandoned_jobs = set()
    timeline = []
    for _, job, _, candidate_id, seq, not_before, lane in outbox:
        if job in abandoned_jobs:
            timeline.append((seq, "abandoned", None, None, None, None))
            continue
        status, n_posts, duration = post(hops, job, candidate_id)
        started_at = max(not_before, available_at.get(by_lane and lane, not_before))
        available_at[by_lane and lane] = (
            started_at + duration + timedelta(seconds=10 if status else 0)
        )
        abandoned_jobs |= set() if status else {job}
        timeline.append(
            (
                seq,
                "answered" if status else "lost",
                n_posts,
                status,
                started_at,
                started_at + duration,
            )
        )
    return timeline


@pytest.mark.parametrize("lanes", [[], ["lane"]])
def test_timeline_matches_sequential_simulation(cluster, lanes):
    rng, outbox, hops = random.Random(3), [], {}
    for job_index in range(120):
        for pos in range(1, 300 if job_index == 40 else rng.randint(2, 30)):
            job, seq = f"J{job_index}", len(outbox)
            outbox.append(
                (
                    "run",
                    job,
                    pos,
                    f"U{pos}",
                    seq,
                    START + timedelta(0, 10 * seq),
                    job_index % 3,
                )
            )
            for hop, status in rng.choice(
                REDIRECT_CHAINS[:4] if job_index == 40 else REDIRECT_CHAINS
            ).items():
                hops[job, f"U{pos}", hop] = status, rng.choice(
                    [0, 1, 250] * 20 + [60_000]
                )

    schema = (
        "run_id string, job_global_id string, pos int, candidate_id string, seq long, "
    )
    result_df = build_timeline(
        cluster.createDataFrame(outbox, f"{schema}not_before timestamp, lane int"),
        cluster.createDataFrame(
            [(*key, *hops[key]) for key in hops], SCHEMAS["webhook_hops"]
        ),
        lanes=lanes,
    ).select("seq", "outcome", "n_posts", "http_status", "started_at", "ended_at")
    expected = simulate_sequential_sends(outbox, hops, bool(lanes))
    assert to_sorted_tuples(result_df) == expected
    assert "SinglePartition" not in get_physical_plan(result_df)
    on_time_counts = Counter(row[4] == outbox[row[0]][5] for row in expected if row[4])
    assert min(on_time_counts[True], on_time_counts[False]) > 10


def test_single_long_queue_is_distributed_across_tasks(cluster):
    queue_df = cluster.range(20_000).selectExpr(
        "id", "IF(id = 15000, 99999, 0) AS ready"
    )
    start_times_df = add_queue_start_times(
        queue_df, [], ["id"], "ready", "2", "start"
    ).select("id", "start")
    assert to_sorted_tuples(start_times_df) == [
        (n, 2 * n + 69_999 * (n >= 15_000)) for n in range(20_000)
    ]
    assert len(count_rows_per_task(start_times_df.filter("start >= 0"))) >= 3


def assert_valid_edge_colouring(edges):
    """Assert that (left, right, colour) edges form a proper colouring within the degree bound.

    Return the ratio of colours used to the maximum node degree.
    """
    left_degrees, right_degrees = (
        Counter(edge[side] for edge in edges) for side in (0, 1)
    )
    for side in (0, 1):
        assert len({(edge[side], edge[2]) for edge in edges}) == len(edges)
    assert all(
        1 <= colour < left_degrees[left] + right_degrees[right]
        for left, right, colour in edges
    )
    colours = {colour for _, _, colour in edges}
    assert colours == set(range(1, len(colours) + 1))
    return len(colours) / max(*left_degrees.values(), *right_degrees.values())


@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_every_notification_is_assigned_a_conflict_free_round(
    request, spark, make_tables, tables
):
    input_dir = (
        request.getfixturevalue("given")
        if tables == "given"
        else make_tables(**awkward(2))
    )
    pending_sql = (
        "SELECT job_global_id, pos, candidate_id, trim(sent_by, ' ') FROM outbox"
    )
    expected = to_sorted_tuples(
        run_statement(prepend_shared_sql(pending_sql), input_dir)
    )
    rounds = to_sorted_tuples(send_rounds(spark, input_dir))
    assert [row[:4] for row in rounds] == [
        (*row[:3], row[3].encode().lower().decode()) for row in expected
    ]
    assert assert_valid_edge_colouring([row[2:] for row in rounds]) < 1.2


def test_colouring_is_proper_and_deterministic_with_high_degree_nodes_and_parallel_edges(
    spark, cluster
):
    endpoints = [(f"m{left}", f"p{right}") for left in range(12) for right in range(12)]
    endpoints += [("hot", f"q{i % 200}") for i in range(400)] + [("twin", "twin")] * 50
    endpoints += [(f"n{i % 150}", "hot") for i in range(300)] + [("hot", "hot")] * 30
    endpoints += [(f"c{i // 2}", f"c{(i + 1) // 2}") for i in range(200)]

    def run_colouring(session, rows):
        edges_df = session.createDataFrame(rows, "id int, one string, other string")
        return to_sorted_tuples(
            colour_edges(edges_df, ["id"], "one", "other", "colour")
        )

    rows = [(edge_id, *pair) for edge_id, pair in enumerate(endpoints)]
    result = run_colouring(cluster, rows)
    assert [row[:3] for row in result] == rows
    assert assert_valid_edge_colouring([row[1:] for row in result]) < 1.2
    assert run_colouring(spark, rows[::-1]) == result


def test_conflict_free_edges_have_bounded_shuffle_volume(cluster, shuffled):
    endpoint_exprs = ("string(id % 400) AS one", "string(IF(id < 40, 0, id)) AS other")
    edges_df = cluster.range(20_000).selectExpr("id", *endpoint_exprs)
    with shuffled() as stages:
        result = to_sorted_tuples(
            colour_edges(edges_df, ["id"], "one", "other", "colour")
        )
    assert [row[:3] for row in result] == to_sorted_tuples(edges_df)
    assert_valid_edge_colouring([row[1:] for row in result])
    assert stages.total() < 10 * 20_000
