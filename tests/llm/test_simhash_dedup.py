"""Test SimHash near-duplicate groups against a brute-force comparison of all fingerprints."""

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from canvass.llm.bit_slices import find_pairs_within_radius
from canvass.llm.corpus import read_table
from canvass.llm.queries import near_duplicates
from canvass.llm.simhash_dedup import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.samples import (
    generate_clustered_fingerprints,
    hamming_distance,
    documents,
    preserves_conflicting_columns,
    lower,
    make_edge_case_texts,
    generate_text,
    split_on_whitespace,
    canonicalize_rows,
    add_conflicting_columns,
)


def fingerprint(text):
    words = split_on_whitespace(lower(text))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= radius
    ]


@pytest.mark.parametrize("radius", [0, 3, 4, 9])
def test_bit_slices_find_exactly_the_pairs_within_radius_per_cell(radius):
    fingerprints = generate_clustered_fingerprints(Random(1), 400) * 2
    cell_sizes = [1, 63, 64, 2, 130, 540]
    cell_ends = np.repeat(np.cumsum(cell_sizes), cell_sizes)
    batches = find_pairs_within_radius(np.array(fingerprints), cell_ends, radius)
    actual = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(actual) == [
        (i, j)
        for i in range(len(fingerprints))
        for j in range(i + 1, cell_ends[i])
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.mark.parametrize("layout", [{}, {"key_blocks": 1, "tile_size": 5}])
def test_connected_components_match_brute_force(cluster, layout):
    fingerprints = generate_clustered_fingerprints(Random(2), 700)
    df = cluster.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(df, 4, **layout).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )


def test_handles_transitive_matches_duplicates_and_edge_case_rows(cluster):
    rng = Random(3)
    words = split_on_whitespace(generate_text(rng, 900))
    texts = []
    for _ in range(50):
        words[rng.randrange(900)] = "edited"
        texts.append(" ".join(words))
    texts += [generate_text(rng, size) for size in range(9)] * 2 + [
        texts[0].upper(),
        *make_edge_case_texts(),
    ]
    rows = [
        *zip(rng.sample(range(500), len(texts)), texts),
        (None, texts[1]),
        (None, "alone"),
    ]
    rows += [*rows[40:60], (rows[0][0], "the same id with another text")]
    fingerprints = {text: fingerprint(text) for _, text in rows}
    groups = connected_components(
        fingerprints.values(), find_near_duplicate_pairs(fingerprints.values(), 4)
    )

    def get_min_doc_id(text):
        ids = {
            doc_id
            for doc_id, other in rows
            if fingerprints[other] in groups[fingerprints[text]]
        }
        return min(ids - {None}, default=None)

    docs = add_conflicting_columns(
        documents(cluster, rows), "fingerprint", "document", "repeat"
    )
    actual = near_duplicate_groups(docs).collect()
    assert canonicalize_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == (
        canonicalize_rows(
            (doc_id, fingerprints[text], get_min_doc_id(text)) for doc_id, text in rows
        )
    )
    assert any(
        hamming_distance(a, b) > 4
        for group in groups.values()
        for a in group
        for b in group
    )

    deduped_df = drop_near_duplicates(docs)
    deduped_rows = deduped_df.collect()
    assert deduped_df.columns == docs.columns and preserves_conflicting_columns(
        deduped_df
    )
    assert (
        len(deduped_rows)
        == len({groups[fingerprints[row.text]] for row in deduped_rows})
        == len(set(groups.values()))
    )
    assert all(row.doc_id == get_min_doc_id(row.text) for row in deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, given):
    docs = read_table(spark, given, "documents").select("doc_id", "text").collect()
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in docs}
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    )
    groups = connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", min(groups[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert canonicalize_rows(
        near_duplicates(spark, given).collect()
    ) == canonicalize_rows(expected)
