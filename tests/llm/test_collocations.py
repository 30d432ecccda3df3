"""Test phrase counts and ranking against a reference, and the Misra-Gries error bound."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.llm.collocations import count_phrases, rank_collocations
from canvass.llm.key_filter import broadcast_bloom_filter, might_contain_keys
from canvass.llm.misra_gries import (
    PartitionConfig,
    FrequencySummary,
    find_frequent_keys,
    merge,
    build_partitioned_summaries,
)
from canvass.llm.words import mix64
from tests.llm.samples import (
    documents,
    lower,
    make_edge_case_texts,
    generate_text,
    canonicalize_rows,
    add_conflicting_columns,
)


def reference_counts(rows, min_count):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts.update(
                ("und" if lang is None else lang, tuple(words[start : start + size]))
                for size in range(5)
                for start in range(len(words) - max(size, 1) + 1)
            )
    return {
        key: count for key, count in counts.items() if count >= min_count or not key[1]
    }


def reference_ranking(counts, top_k):
    subsumed = {
        (lang, words[start : start + size])
        for (lang, words), count in counts.items()
        for size in range(2, len(words))
        for start in range(len(words) - size + 1)
        if 100 * count >= 80 * counts[lang, words[start : start + size]]
    }
    scored, rank_by_lang = [], Counter()
    for (lang, words), count in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            splits = ((k, words[:k], words[k:]) for k in range(1, len(words)))
            split_counts = (
                (k, counts[lang, head], counts[lang, tail]) for k, head, tail in splits
            )
            score, *split = min(
                (2_000_000 * count // (left + right), k, left, right)
                for k, left, right in split_counts
            )
            scored.append((lang, -score, -count, " ".join(words).encode(), *split))
    for lang, score, count, phrase, split, left, right in sorted(scored):
        rank_by_lang[lang] += 1
        if (rank := rank_by_lang[lang]) <= top_k:
            yield lang, rank, phrase.decode(), -count, left, right, counts[
                lang, ()
            ], -score, split


def make_corpus():
    rng = Random(3)
    langs = ["north", "south", "east"]
    rows = [(n, generate_text(rng, 600, langs[n % 3]), langs[n % 3]) for n in range(60)]
    rows += [
        (None, text, rng.choice([None, "und", ""])) for text in make_edge_case_texts()
    ]
    rows += [
        (7, "New\tYORK  city hall!new york; Émile émile 😀 ￮\x0bnew\rYork city", "x")
    ] * 5
    return rows + [(8, "a b c. " * 4 + "a b? " + "d e f: " * 7 + "d e, " * 2, "edge")]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "layout": PartitionConfig(bits=3, step_bits=1, buffer=5000),
            "filter_bytes": 64,
        },
    ],
    ids=["usual", "three steps and a full filter"],
)
def test_counts_and_ranks_match_reference(spark, options):
    rows = make_corpus()
    docs = add_conflicting_columns(
        documents(spark, rows), "phrase", "count", "lang_hash"
    )
    counts = count_phrases(docs, min_count=4, **options)
    expected = reference_counts(rows, 4)
    assert canonicalize_rows(counts.collect()) == canonicalize_rows(
        (lang, " ".join(words), count) for (lang, words), count in expected.items()
    )
    ranked = rank_collocations(counts, top=50).collect()
    assert canonicalize_rows(ranked) == canonicalize_rows(
        reference_ranking(expected, 50)
    )
    assert {row.phrase for row in ranked if row.lang == "edge"} == {
        "a b c",
        "d e f",
        "d e",
    }


@pytest.mark.parametrize("chunk_bytes", [1, 7, 300])
def test_counts_are_independent_of_chunk_size(spark, chunk_bytes):
    rng = Random(5)
    tokens = ["a", "B", "é😀", "longword" * 3, " ", " ", " ", "\t", "   ", ". ", "\n"]
    texts = ["".join(rng.choices(tokens, k=size)) for size in (0, 1, 3, 600, 2, 900)]
    rows = [(None, text, "x") for text in [*texts, None, "a b " * 100, " " * 400]]
    counts = count_phrases(documents(spark, rows), min_count=2, chunk_bytes=chunk_bytes)
    assert canonicalize_rows(counts.collect()) == canonicalize_rows(
        (lang, " ".join(words), count)
        for (lang, words), count in reference_counts(rows, 2).items()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert rank_collocations(count_phrases(documents(spark, rows))).collect() == []


def test_scores_are_exact_when_intermediates_exceed_64_bits(spark):
    max_long = 2**63 - 1
    counts = {
        (): max_long,
        ("a",): max_long - 1,
        ("b",): max_long - 9,
        ("a", "b"): max_long // 3,
        ("b", "a"): max_long // 9,
    }
    counts = {
        ("x", words): count
        for words, count in {**counts, tuple("aba"): max_long // 11}.items()
    }
    rows = [(lang, " ".join(words), count) for (lang, words), count in counts.items()]
    ranked = rank_collocations(
        spark.createDataFrame(rows, "lang string, phrase string, count long")
    )
    assert canonicalize_rows(ranked.collect()) == canonicalize_rows(
        reference_ranking(counts, 2000)
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 12), min_size=1), min_size=1), st.integers(1, 8)
)
def test_merged_summaries_preserve_error_bound(streams, capacity):
    exact_counts = Counter(key for stream in streams for key in stream)
    summaries = [
        merge(
            [FrequencySummary(np.array(stream, np.uint64), np.ones(len(stream), int))],
            capacity,
        )
        for stream in streams
    ]
    while len(summaries) > 1:
        summaries = [*summaries[2:], merge(summaries[:2], capacity)]
    keys, counts, error = summaries[0]
    estimates = Counter(dict(zip(keys.tolist(), counts.tolist())))
    assert len(estimates) <= capacity and error * (capacity + 1) <= exact_counts.total()
    assert all(
        estimates[key] <= count <= estimates[key] + error
        for key, count in exact_counts.items()
    )


def hashed_ids(batches):
    return (mix64(batch["id"].to_numpy().view(np.uint64)) for batch in batches)


def test_finds_keys_at_threshold_despite_hot_key_and_long_tail(spark):
    config = PartitionConfig(bits=2, buffer=2000)
    ids = spark.range(300_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 10000 < 50 THEN id % 10000 WHEN id % 3 = 0 THEN -1 ELSE id END AS id"
    )
    actual = find_frequent_keys(
        build_partitioned_summaries(ids, hashed_ids, config), 30, config
    ).collect()
    expected = config.keys(mix64(np.arange(-1, 50).view(np.uint64)))
    assert sorted(row.key for row in actual) == sorted(expected.tolist())


def test_shuffled_row_count_scales_linearly_with_input(spark):
    def count_shuffled_rows(bits):
        ids = spark.range(20_000 << bits, numPartitions=1 << bits)
        return build_partitioned_summaries(
            ids, hashed_ids, PartitionConfig(bits, 2, buffer=10_000)
        ).count()

    assert count_shuffled_rows(4) <= 5 * count_shuffled_rows(2)


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_bounded_size(
    spark,
):
    keys = spark.range(40_000).toDF("key")
    probe_keys = np.arange(140_000, dtype=np.uint64)
    large_filter, small_filter = (
        broadcast_bloom_filter(keys, size).value for size in (1 << 20, 1000)
    )
    assert (
        might_contain_keys(large_filter, probe_keys[:40_000]).all()
        and might_contain_keys(small_filter, probe_keys[:40_000]).all()
    )
    assert (
        might_contain_keys(large_filter, probe_keys[40_000:]).mean() < 0.01
        and small_filter.nbytes <= 1000
    )
