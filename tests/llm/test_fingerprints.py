"""Test weighted SimHash against a reference, and near-duplicate search against brute force."""

from itertools import zip_longest
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from canvass.llm.fingerprints import (
    count_neighbours,
    find_near_fingerprint_pairs,
    simhash,
)
from tests.llm.samples import (
    generate_clustered_fingerprints,
    hamming_distance,
    documents,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    split_on_whitespace,
    canonicalize_rows,
    add_conflicting_columns,
)


def reference_simhash(text):
    words = [word.encode() for word in split_on_whitespace((text or "").lower())]
    hashes, weights = [], []
    for word, next_word in zip_longest(words, words[1:], fillvalue=b""):
        word_hash = xxh64_intdigest(word, 42)
        hashes.append(xxh64_intdigest(next_word, word_hash) if next_word else word_hash)
        weights.append(len(word + next_word))
    hashes, weights = np.array(hashes, np.uint64), np.array(weights, np.int64)
    votes = (np.where(hashes >> bit & 1, weights, -weights).sum() for bit in range(64))
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def test_simhash_matches_reference_without_python_udfs(spark):
    rows = [
        *enumerate([*make_edge_case_texts(), "aa bb cc", "AA  bb\ncc"]),
        (None, "no id"),
    ]
    fingerprints = simhash(
        add_conflicting_columns(
            documents(spark, rows + rows[3:6]), "words", "hash", "key0"
        )
    )
    actual = {row.doc_id: row.fingerprint % 2**64 for row in fingerprints.collect()}
    assert actual == {doc_id: reference_simhash(text) for doc_id, text in rows}
    assert "Python" not in fingerprints._jdf.queryExecution().executedPlan().toString()


def test_distinct_texts_with_duplicate_or_null_ids_are_hashed_separately(spark):
    rows = [
        (doc_id, generate_text(Random(seed), 30))
        for seed, doc_id in enumerate([1, 1, None, None])
    ]
    fingerprints = simhash(documents(spark, rows + rows[1:3])).collect()
    actual = [(doc_id, fingerprint % 2**64) for doc_id, fingerprint in fingerprints]
    assert canonicalize_rows(actual) == canonicalize_rows(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )


def test_edited_texts_are_closer_than_unrelated_texts(spark):
    rng = Random(1)
    texts = [generate_text(rng, 400) for _ in range(30)]
    rows = enumerate(
        texts + [text[: len(text) * 9 // 10] + generate_text(rng, 40) for text in texts]
    )
    fingerprints = dict(simhash(documents(spark, list(rows))).collect())
    edited_distances = [
        hamming_distance(fingerprints[i], fingerprints[i + 30]) for i in range(30)
    ]
    assert max(edited_distances) < min(
        hamming_distance(fingerprints[i], fingerprints[i + 1]) for i in range(29)
    )


@pytest.mark.parametrize(
    "options", [{"radius": 3}, {"radius": 5, "key_blocks": 1, "tile_size": 7}]
)
def test_block_tables_find_all_pairs_within_hamming_radius(cluster, options):
    fingerprints = generate_clustered_fingerprints(Random(2), 400)
    radius = options["radius"]
    rows = [*enumerate(fingerprints + fingerprints[:50]), (999, None)]
    df = cluster.createDataFrame(rows, "doc_id long, fingerprint long")
    pairs = [
        (a, b, hamming_distance(a, b))
        for a in fingerprints
        for b in fingerprints
        if a < b
    ]
    near_pairs = [pair for pair in pairs if pair[2] <= radius]
    assert canonicalize_rows(
        find_near_fingerprint_pairs(df, **options).collect()
    ) == canonicalize_rows(near_pairs)

    expected = [(999, None, None)]
    for doc_id, fingerprint in rows[:-1]:
        near_ids = [
            other_id
            for other_id, other in rows[:-1]
            if hamming_distance(fingerprint, other) <= radius
        ]
        expected.append((doc_id, len(near_ids) - 1, min(near_ids)))
    result = count_neighbours(
        add_conflicting_columns(df, "n_near", "_route"), **options
    )
    actual = result.select("doc_id", "n_near", "first_near_id").collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        expected
    ) and preserves_conflicting_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert count_neighbours(simhash(documents(spark, []))).collect() == []
