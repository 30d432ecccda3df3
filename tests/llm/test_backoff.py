"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
from collections import Counter
from random import Random

import pytest

from canvass.llm import backoff
from canvass.llm.backoff import score_by_backoff
from tests.llm.samples import (
    documents,
    make_edge_case_texts,
    tokenize_words,
    generate_text,
    add_conflicting_columns,
)


def compute_reference_scores(texts, order, alpha=0.4):
    def count_ngrams(words):
        spans = ((start, n) for start in range(len(words)) for n in range(order + 1))
        return Counter(
            words[start : start + n] for start, n in spans if start + n <= len(words)
        )

    def score_ngram(ngram, doc_counts):
        if not ngram:
            return 1 / (corpus_counts[()] - doc_counts[()] + 1)
        if corpus_counts[ngram] > doc_counts[ngram]:
            return (corpus_counts[ngram] - doc_counts[ngram]) / (
                corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            )
        return alpha * score_ngram(ngram[1:], doc_counts)

    tokenized_docs = [tuple(tokenize_words(text)) for text in texts]
    corpus_counts = Counter()
    for words in tokenized_docs:
        corpus_counts.update(count_ngrams(words))
    for words in tokenized_docs:
        doc_counts = count_ngrams(words)
        ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
        yield len(words), sum(
            math.log(score_ngram(ngram, doc_counts)) for ngram in ngrams
        )


@pytest.mark.parametrize(
    "options",
    [
        {"order": 3},
        {"order": 5, "passes": 1, "block_bytes": 2000},
        {"order": 1},
        {"order": 3, "passes": 2, "block_bytes": 2000, "fan_out": 4},
    ],
)
def test_scores_match_reference_implementation(cluster, options):
    rng = Random(1)
    texts = [" ".join(rng.choices("abcdeF", k=rng.randint(0, 40))) for _ in range(60)]
    rows = list(
        enumerate(
            [
                *texts,
                *make_edge_case_texts(),
                *(generate_text(rng, 90) for _ in range(20)),
            ]
        )
    )
    rows += [*rows[:4], (None, texts[9])]
    docs = add_conflicting_columns(documents(cluster, rows), "block", "n_words")
    actual = score_by_backoff(docs, **options).collect()
    reference_scores = compute_reference_scores(
        [text for _, text in rows], options["order"]
    )
    expected = dict(zip((doc_id for doc_id, _ in rows), reference_scores))
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        assert (row.n_words, row.log_score) == pytest.approx(expected[row.doc_id])
        assert (row.score or 0) * row.n_words == pytest.approx(row.log_score)
        assert sum(row.matches) == row.n_words and (row.perplexity is None) == (
            row.n_words == 0
        )


def test_shuffled_rows_per_block_are_bounded_by_fan_out(spark, monkeypatch):
    original_look_up = backoff._look_up
    shuffled_rows = Counter()
    rng = Random(2)

    def spy_look_up(pages, *args):
        shuffled_rows[n_docs] += pages.count()
        return original_look_up(pages, *args)

    monkeypatch.setattr(backoff, "_look_up", spy_look_up)
    for n_docs in (50, 200):
        docs = documents(
            spark, [(doc_id, generate_text(rng, 300)) for doc_id in range(n_docs)]
        )
        score_by_backoff(docs, passes=1, block_bytes=2000, task_grams=4000, fan_out=16)
        assert shuffled_rows[n_docs] <= 2 * 16 * n_docs


def test_handles_empty_and_single_document_corpora(spark):
    assert score_by_backoff(documents(spark, []), passes=1).collect() == []
    (row,) = score_by_backoff(documents(spark, [(1, "only")]), passes=1).collect()
    assert row.log_score == pytest.approx(math.log(0.4)) and row.matches == [1, 0, 0, 0]
