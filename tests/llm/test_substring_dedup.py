"""Test the FM-index and substring deduplication against brute-force implementations."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.llm.fm_index import FMIndex, WaveletTree
from canvass.llm.substring_dedup import find_repeats, remove_repeats
from canvass.llm.words import sizes_to_offsets
from tests.llm.samples import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_texts,
    generate_text,
    split_on_whitespace,
    canonicalize_rows,
    add_conflicting_columns,
)

PASSAGES = st.lists(
    st.tuples(st.integers(0, 5), st.lists(st.integers(1, 3), min_size=1, max_size=30)),
    min_size=1,
)


def reference_substring_dedup(rows, window):
    def iter_ngrams(words):
        starts = range(len(words) - window + 1)
        return ((start, " ".join(words[start : start + window])) for start in starts)

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_ids.update(
            (ngram, doc_id) for _, ngram in iter_ngrams(split_on_whitespace(text))
        )
    for doc_id, text in rows:
        words, removed_positions = split_on_whitespace(text), set()
        for start, ngram in iter_ngrams(words):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def outcome(docs, **options):
    result = remove_repeats(docs, find_repeats(docs, **options))
    return result, canonicalize_rows(
        result.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    )


def test_wavelet_tree_ranks_every_symbol_at_every_position():
    symbols = np.random.default_rng(1).integers(0, 23, 256)
    tree = WaveletTree(symbols)
    positions = np.arange(257)
    for symbol in range(23):
        expected = (symbols < symbol).sum() + sizes_to_offsets(symbols == symbol)
        assert (tree.sorted_rank(np.full(257, symbol), positions) == expected).all()


@settings(max_examples=200, deadline=None, database=None)
@given(PASSAGES, PASSAGES, st.integers(1, 9))
def test_matching_statistics_match_brute_force(indexed, queries, depth):
    def flatten(passages):
        return np.array([symbol for _, passage in passages for symbol in (*passage, 0)])

    indexed = [*indexed, (9, [3])]
    doc_ids = np.array(
        [doc_id for doc_id, passage in indexed for _ in range(len(passage) + 1)]
    )
    offsets = sizes_to_offsets([len(query) + 1 for _, query in queries])
    lengths, sources = FMIndex(flatten(indexed), doc_ids, depth).matching_statistics(
        flatten(queries),
        offsets[:-1],
        offsets[1:] - 1,
        np.array([query_doc_id for query_doc_id, _ in queries]),
    )
    for offset, (query_doc_id, query) in zip(offsets, queries):
        for i in range(len(query)):
            matches = [
                (length, -doc_id)
                for length in range(1, min(depth, len(query) - i) + 1)
                for doc_id, passage in indexed
                if doc_id < query_doc_id
                and bytes(query[i : i + length]) in bytes(passage)
            ]
            actual = (lengths[offset + i], -sources[offset + i])
            assert actual == max(matches) if matches else actual[0] == 0


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 4000, "max_variants": 2}])
def test_handles_duplicates_shared_passages_and_edge_case_rows(cluster, options):
    rng = Random(2)
    shared_passages = [
        " ".join(split_on_whitespace(generate_text(rng, size)))
        for size in (49, 50, 51, 200)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 70))} {rng.choice(shared_passages)}\n{generate_text(rng, i % 9)}"
        for i in range(60)
    ]
    texts += [
        texts[3],
        texts[4].replace(" ", " \t"),
        texts[5].upper(),
        shared_passages[3] * 2,
        "la " * 50,
    ]
    rows = [
        *enumerate([*texts, *make_edge_case_texts()], -3),
        (None, texts[0]),
        (7, texts[30]),
    ]
    rows += rows[:5]
    result, actual = outcome(
        add_conflicting_columns(documents(cluster, rows), "n_words", "found"), **options
    )
    assert actual == canonicalize_rows(reference_substring_dedup(rows, 50))
    assert preserves_conflicting_columns(result)


@pytest.mark.parametrize("window", [1, 11])
def test_handles_overlapping_repeats_with_two_word_vocabulary(spark, window):
    rng = Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    _, actual = outcome(
        documents(spark, rows), window=window, shard_bytes=900, max_variants=40
    )
    assert actual == canonicalize_rows(reference_substring_dedup(rows, window))


def test_repeat_interval_references_earliest_source_document(spark):
    docs = documents(spark, [(5, "x a b c y"), (3, "a b c"), (9, "z z a b c")])
    actual = find_repeats(docs, window=3).drop("version").collect()
    assert canonicalize_rows(actual) == canonicalize_rows([(5, 1, 3, 3), (9, 2, 3, 3)])


def test_handles_empty_tables_and_blank_texts(spark):
    assert outcome(documents(spark, []))[1] == []
    assert outcome(documents(spark, [(1, " ")]))[1] == canonicalize_rows(
        [(1, 0, 0, "")]
    )
