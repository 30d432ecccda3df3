"""Test spelling groups against a brute-force comparison of all words. Misspellings are synthetic."""

import re
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from canvass.llm.pivotal_grams import choose_pivots, find_one_edit_pairs, with_prefixes
from canvass.llm.spelling import group_spellings, extract_words
from tests.llm.samples import (
    documents,
    lower,
    make_edge_case_texts,
    canonicalize_rows,
    add_conflicting_columns,
)


def is_one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    edit_offsets = ((0, 1), (1, 0), (1, 1))
    return left != right and any(
        left[prefix_len + a :] == right[prefix_len + b :] for a, b in edit_offsets
    )


def reference_spelling_groups(occurrences):
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 5 and n >= 3
    }
    neighbors = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if abs(len(left) - len(right)) <= 1 and is_one_edit_apart(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        corrections[word] = best if counts[best] >= 2 * counts[word] else None
    for word, correction in corrections.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        yield word, correction, root, counts[word], len(neighbors[word]), counts.get(
            correction
        )


def generate_similar_words(count):
    """Generate words from a small alphabet so that bigrams repeat and many are one edit apart."""
    rng = Random(5)
    samples = (
        rng.choices("abé×", [6, 3, 1, 1], k=rng.randint(4, 8)) for _ in range(count)
    )
    return sorted({"".join(letters) for letters in samples})


def make_words_df(spark, words):
    return spark.createDataFrame([(word,) for word in words], "word string")


def test_groups_match_brute_force(spark):
    rng = Random(1)
    texts = [
        f"{word} " * rng.choice([2, 3, 3, 5, 6, 6, 12, 30])
        for word in generate_similar_words(700)
    ]
    texts += [f"{'Q' * step}{'z' * (9 - step)}-" * (3 << step) for step in range(9)]
    texts += [
        *make_edge_case_texts()[:-1],
        "x" * 69_999,
        "x" * 69_999,
        "ÉCOLES écoles",
    ] * 3
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "word", "n"
    )
    actual = group_spellings(
        add_conflicting_columns(extract_words(docs), "n", "id", "other")
    ).collect()

    tokens = [token for text in texts for token in re.findall("[a-zÀ-ÿ]+", lower(text))]
    assert canonicalize_rows(actual) == canonicalize_rows(
        reference_spelling_groups(tokens)
    )
    assert {row.root for row in actual if "z" in row.word} == {"qqqqqqqqz"}


@pytest.mark.parametrize("crowd", [0, 2, 10**6])
def test_splitting_large_posting_lists_preserves_all_pairs(cluster, crowd):
    stem = "a long stem 😀 that many words share "
    affixes = [
        "".join(letters)
        for size in range(4)
        for letters in product("ab😀", repeat=size)
    ]
    words = {
        *generate_similar_words(500),
        *(stem[:i] + affix + stem[i:] for affix in affixes for i in (0, 9, 99)),
    }
    pairs_df = find_one_edit_pairs(
        make_words_df(cluster, [*words, *words, None, "", "abb"]), crowd
    )
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert canonicalize_rows(pairs_df.collect()) == canonicalize_rows(expected)


def test_pivots_are_lowest_cost_disjoint_prefix_bigrams(spark):
    words = generate_similar_words(300)
    bigrams = {word: [word[i : i + 2] for i in range(len(word) - 1)] for word in words}
    costs = Counter(
        gram for word_bigrams in bigrams.values() for gram in set(word_bigrams)
    )
    words_df = spark.createDataFrame(list(enumerate(words)), "id long, word string")
    pivots_df = with_prefixes(words_df).select("word", choose_pivots(F.col("prefix")))
    for word, pivots in pivots_df.collect():
        prefix = sorted(set(bigrams[word]), key=lambda gram: (costs[gram], gram))[:3]
        position_costs = [
            (i, costs[gram]) for i, gram in enumerate(bigrams[word]) if gram in prefix
        ]
        pair_costs = [
            a + b for (i, a), (j, b) in combinations(position_costs, 2) if j >= i + 2
        ]
        assert (
            pivots.cost == min(pair_costs)
            and pivots.left.first + 2 <= pivots.right.last
        )


def test_empty_input_returns_no_rows_and_invalid_options_raise(spark):
    words_df = extract_words(documents(spark, []))
    assert group_spellings(words_df).collect() == []
    for invalid_options in ({"min_length": 3}, {"dominance": 1}):
        with pytest.raises(ValueError):
            group_spellings(words_df, **invalid_options)
