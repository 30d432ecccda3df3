"""Test that compressed bitmaps store sets exactly, in rows of bounded size."""

import random
from datetime import date
from itertools import product

import pytest

from canvass.operators import bitmaps
from canvass.plans.compressed import ExclusionBitmaps
from canvass.sources.tables import Tables
from canvass.statements import prepend_shared_sql
from tests.cluster import count_rows_per_task
from tests.compare import to_sorted_tuples, assert_matches_sql
from tests.samples import awkward

PAGE_SIZE = bitmaps.BITS_PER_PAGE


@pytest.fixture(scope="module")
def members():
    """Return sets on both sides of the list-to-bitmap threshold, plus page and byte boundary values."""
    rng = random.Random(1)
    sets = {
        "edges": [1, 8, 9, PAGE_SIZE, PAGE_SIZE + 1, 2**40],
        "list": range(1, 257),
        "bitmap": range(1, 258),
        "hot": [
            *rng.sample(range(1, 3 * PAGE_SIZE), 9_000),
            PAGE_SIZE,
            2 * PAGE_SIZE,
            5 * PAGE_SIZE,
        ],
    }
    return sorted(
        {(name, number) for name, numbers in sets.items() for number in numbers}
    )


def make_numbers_df(session, rows):
    return session.createDataFrame(rows, "name string, number long")


def test_sets_round_trip_through_union(cluster, members):
    halves = [
        bitmaps.to_pages(make_numbers_df(cluster, members[offset::2] * 2), ["name"])
        for offset in (0, 1)
    ]
    sparse_pages = bitmaps.to_pages(make_numbers_df(cluster, members[::500]), ["name"])
    pages = bitmaps.union_pages(
        halves[0].union(halves[1]).union(sparse_pages), ["name"]
    ).cache()
    assert to_sorted_tuples(bitmaps.to_members(pages, ["name"])) == members
    assert to_sorted_tuples(bitmaps.compute_set_sizes(pages, ["name"])) == [
        ("bitmap", 257, 4096),
        ("edges", 6, 12),
        ("hot", sum(name == "hot" for name, _ in members), 3 * 4096 + 2),
        ("list", 256, 512),
    ]


def test_membership_is_exact(cluster, members):
    probes = [
        (name, number + offset)
        for name, number in members
        for offset in (-1, 0, 1, PAGE_SIZE)
    ]
    probes += [("absent", 1), ("hot", -5)]
    pages = bitmaps.to_pages(make_numbers_df(cluster, members), ["name"])
    member_set = set(members)
    result = bitmaps.anti_join_pages(make_numbers_df(cluster, probes), pages, ["name"])
    assert to_sorted_tuples(result) == sorted(
        probe for probe in probes if probe not in member_set
    )


def test_incremental_updates_match_warehouse_exclusions(spark, make_tables, output):
    folder = make_tables(**awkward(3))
    tables = Tables.in_folder(spark, folder)
    store = ExclusionBitmaps(spark, output)
    history = tables.read("rec_history")
    early_applications = tables.read("job_applications").filter(
        "loaded_at < '2024-04-01'"
    )
    store.update(
        tables.replacing(
            job_applications=early_applications, rec_history=history.limit(0)
        )
    )
    initial_id_mapping = to_sorted_tuples(store.people.read())
    store.update(tables)
    full_id_mapping = to_sorted_tuples(store.people.read())
    assert set(initial_id_mapping) < set(full_id_mapping)
    assert sorted(number for _, number in full_id_mapping) == list(
        range(1, len(full_id_mapping) + 1)
    )

    scores = tables.read(
        "scores", "job_global_id", "candidate_id", "nationality"
    ).dropna()
    allowed_sql = """SELECT * EXCLUDE (score) FROM scores ANTI JOIN staff_ids USING (candidate_id)
        ANTI JOIN (FROM applicants UNION FROM recommended) USING (job_global_id, candidate_id)
        WHERE job_global_id NOTNULL AND candidate_id NOTNULL AND nationality NOTNULL"""
    assert_matches_sql(store.screen(scores), prepend_shared_sql(allowed_sql), folder)
    store.compact()
    reopened_store = ExclusionBitmaps(spark, output)
    assert_matches_sql(
        reopened_store.screen(scores), prepend_shared_sql(allowed_sql), folder
    )
    assert_matches_sql(
        reopened_store.pairs(),
        prepend_shared_sql("FROM applicants UNION FROM recommended"),
        folder,
    )


def test_forget_erases_ids_without_reusing_bit_positions(spark, make_tables, output):
    def record_pairs(*pairs):
        history = [(job, date(2024, 1, 1), person) for job, person in pairs]
        store.update(Tables.in_folder(spark, make_tables(rec_history=history)))

    def erase_candidates(*candidate_ids):
        store.forget(spark.createDataFrame(zip(candidate_ids), "candidate_id string"))

    store = ExclusionBitmaps(spark, output)
    record_pairs(("J", "A"), ("K", "A"), ("J", "B"), ("K", "C"))
    page_folders = store.pages.folders()
    erase_candidates("C", "C", None, "unknown")
    erase_candidates("A")
    assert store.pages.folders() == page_folders
    assert to_sorted_tuples(store.people.read()) == [(None, 1), (None, 3), ("B", 2)]

    record_pairs(("J", "D"), ("K", "A"))
    excluded_pairs = [("J", "B"), ("J", "D"), ("K", "A")]
    assert to_sorted_tuples(store.pairs()) == excluded_pairs
    all_pairs = list(product("JK", "ABCD"))
    allowed_df = store.screen(
        spark.createDataFrame(all_pairs, ["job_global_id", "candidate_id"])
    )
    assert to_sorted_tuples(allowed_df) == [
        pair for pair in all_pairs if pair not in excluded_pairs
    ]


def test_hot_key_is_split_across_rows_and_tasks(cluster, make_tables, output):
    pairs = cluster.range(400_000).selectExpr(
        "'hot' AS job_global_id", "string(id) AS candidate_id"
    )
    history = pairs.filter("candidate_id % 4 > 0").selectExpr(
        "job_global_id AS job_id", "DATE '2024-01-01' AS recommend_at", "candidate_id"
    )
    store = ExclusionBitmaps(cluster, output)
    store.update(
        Tables.in_folder(cluster, make_tables()).replacing(rec_history=history)
    )
    assert to_sorted_tuples(store.sizes()) == [("hot", 300_000, 10 * 4096)]
    rows_per_task = count_rows_per_task(store.screen(pairs))
    assert sum(rows_per_task) == 100_000 and max(rows_per_task) < 25_000
