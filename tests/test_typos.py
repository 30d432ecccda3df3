"""Test the edit-distance join against a brute-force comparison, using synthetic IDs."""

import random

import pytest

from canvass.operators import typos
from canvass.operators.typos import edit_distance_join
from canvass.reports.data_quality import near_miss_ids
from tests.cluster import get_physical_plan
from tests.compare import to_sorted_tuples


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def make_ids_df(session, ids):
    return session.createDataFrame([(id_,) for id_ in ids], "id string")


@pytest.mark.parametrize(("max_distance", "width"), [(1, 16), (2, 16), (2, 4), (3, 5)])
def test_edit_distance_join_matches_brute_force(spark, max_distance, width):
    rng = random.Random(width)
    alphabet = "aAb \n\r😀é."

    def add_typos(id_):
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(id_))
            inserted = rng.choice(["", rng.choice(alphabet)])
            id_ = id_[:pos] + inserted + id_[pos + rng.randint(0, 1) :]
        return id_

    lengths = [0, 1, 2, 3, 4, 5, 15, 16, 17, 18, 19, 32, 33, 50] * 4
    reference_ids = {"".join(rng.choices(alphabet, k=length)) for length in lengths} | {
        "a" * 17,
        "a" * 20,
    }
    mistyped_ids = {add_typos(id_) for id_ in sorted(reference_ids) * 4}
    input_dfs = (
        make_ids_df(spark, [None, *ids, *ids]) for ids in (mistyped_ids, reference_ids)
    )
    result_df = edit_distance_join(*input_dfs, max_distance, width=width)
    all_pairs = (
        (left, right, distance(left, right))
        for left in mistyped_ids
        for right in reference_ids
    )
    assert to_sorted_tuples(result_df) == sorted(
        pair for pair in all_pairs if pair[2] <= max_distance
    )
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_long_common_prefix_does_not_inflate_candidate_pairs(spark, monkeypatch):
    reference_df = spark.range(3_000).selectExpr(
        "'urn:example:job:' || left(md5(string(id)), 12) AS id"
    )
    mistyped_df = reference_df.filter("id LIKE '%0'").selectExpr(
        "overlay(id, '?', 20, 1) AS id"
    )
    monkeypatch.setattr(typos.F, "levenshtein", lambda *args: typos.F.lit(0))
    assert (
        mistyped_df.count()
        <= edit_distance_join(mistyped_df, reference_df).count()
        <= 2 * mistyped_df.count()
    )


def test_nearest_match_is_suggested_only_when_unique(spark, make_tables):
    input_dir = make_tables(
        jobs=[
            (n, id_, "")
            for n, id_ in enumerate(["J-1234", "J-1234", "J-1299", "K-77", "K-78"])
        ],
        worklist_rows=[
            (n, id_, "", "", "")
            for n, id_ in enumerate(["J-1235", "K-7", "K-77", None])
        ],
        users=[(1, "ab"), (2, "J-1236")],
        staff=[("ba",), ("",), ("nobody",)],
    )
    assert to_sorted_tuples(near_miss_ids(spark, input_dir)) == [
        ("jobs", "J-1235", "J-1234", 1, True),
        ("jobs", "J-1235", "J-1299", 2, False),
        ("jobs", "K-7", "K-77", 1, False),
        ("jobs", "K-7", "K-78", 1, False),
        ("users", "", "ab", 2, True),
        ("users", "ba", "ab", 2, True),
    ]
