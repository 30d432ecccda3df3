"""Tests for language identification: the n-gram kernel, held-out accuracy and edge cases."""

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from canvass.llm import language
from canvass.llm.corpus import read_table
from canvass.llm.language import fit_language_model, identify_language
from canvass.llm.queries import predicted_languages
from tests.llm.samples import (
    SYLLABLES,
    documents,
    preserves_conflicting_columns,
    lower,
    make_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def examples():
    rng = Random(1)
    langs = rng.choices(list(SYLLABLES), weights=(30, 4, 1), k=500)
    return [
        (i, generate_text(rng, rng.randint(3, 80), lang), lang)
        for i, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_rows = [(None, None, "west"), (900, "123", "west"), (901, "kalu", None)]
    return fit_language_model(
        documents(spark, examples + invalid_rows), sample_size=90, landmarks=30
    )


def kernel(texts, landmark_texts):
    def extract_ngrams(text):
        padded = f"   {lower(text)}    ".encode()
        return {
            padded[start : start + n]
            for start in range(len(padded) - 3)
            for n in range(1, 5)
        }

    landmark_ngrams = list(map(extract_ngrams, landmark_texts))
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in landmark_ngrams]
            for a in map(extract_ngrams, texts)
        ]
    )


@pytest.mark.parametrize("cells", [1, 50, 1 << 21])
def test_kernel_counts_shared_ngrams_of_one_to_four_bytes(monkeypatch, cells):
    monkeypatch.setattr(language, "_BATCH_CELLS", cells)
    texts = ["Banana band", "bandana", "ção", "", "a", generate_text(Random(2), 300)]
    actual = language._LandmarkMatrix(texts[:4]).kernel(pa.array(texts))
    assert actual == pytest.approx(kernel(texts, texts[:4]), abs=1e-5)


def test_large_alphabet_landmarks_use_less_memory_than_dense_matrix():
    # Synthetic data: random Chinese characters, so the texts share few n-grams.
    characters = [chr(0x4E00 + offset) for offset in range(5000)]
    texts = ["".join(Random(seed).choices(characters, k=2000)) for seed in range(256)]
    tracemalloc.start()
    landmarks = language._LandmarkMatrix(texts)
    self_similarity = landmarks.kernel(pa.array(texts[:20])).diagonal()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert self_similarity == pytest.approx(1, abs=1e-4)
    assert peak_bytes < 4 * np.prod(landmarks.shape) / 3


def test_oversized_text_is_used_for_training_but_not_as_landmark(spark, examples):
    long_text = generate_text(Random(4), 30_000, "east") + " §"
    docs = documents(spark, [*examples, (900, long_text, "east")])
    model = fit_language_model(docs, landmarks=90, landmark_bytes=60_000)
    baseline = fit_language_model(
        docs.filter("doc_id < 900"), landmarks=90, landmark_bytes=60_000
    )
    assert int.from_bytes("§".encode()) | 2 << 32 not in model.grams
    long_doc = docs.filter("doc_id = 900")
    prediction, baseline_prediction = (
        identify_language(long_doc, m).first() for m in (model, baseline)
    )
    assert (
        prediction.lang_pred == "east" and prediction.score > baseline_prediction.score
    )
    assert fit_language_model(long_doc, landmark_bytes=60_000).languages == []


def test_model_matches_exact_kernel_ridge_when_all_examples_are_landmarks(
    spark, examples
):
    rows = [*examples[:40], (40, generate_text(Random(4), 30_000, "east"), "east")]
    model = fit_language_model(documents(spark, rows), landmarks=len(rows), ridge=0.1)
    _, texts, langs = zip(*rows)
    targets = np.array(langs)[:, None] == model.languages
    coefficients = np.linalg.solve(
        kernel(texts, texts) + 0.1 * np.eye(len(rows)), targets
    )
    predictions = identify_language(documents(spark, examples[40:90]), model).collect()
    expected_scores = kernel([row.text for row in predictions], texts) @ coefficients
    assert [row.lang_pred for row in predictions] == [
        model.languages[i] for i in expected_scores.argmax(1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores.max(1).clip(0, 1), abs=1e-3
    )


def test_held_out_accuracy_is_at_least_98_percent(spark, given):
    joined = predicted_languages(spark, given).join(
        read_table(spark, given, "documents"), "doc_id"
    )
    rows = joined.filter("held_out").select("lang", "lang_pred", "score").collect()
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows)


def test_small_sample_includes_rare_language(spark, model):
    assert model.languages == ["east", "north", "south"]
    unseen_rows = [
        (i, generate_text(Random(i), 12, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    assert (
        identify_language(documents(spark, unseen_rows), model)
        .filter("lang != lang_pred")
        .isEmpty()
    )


def test_model_is_independent_of_row_order_and_duplicates(spark, examples, model):
    refitted = fit_language_model(
        documents(spark, examples[::-1] * 2), sample_size=90, landmarks=30
    )
    assert refitted.weights == pytest.approx(model.weights, abs=1e-4)


def test_prediction_uses_full_text(spark, model):
    text = "kalu " * 5000 + generate_text(Random(3), 400, "east")
    assert (
        identify_language(documents(spark, [(1, text)]), model).first().lang_pred
        == "east"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*enumerate(make_edge_case_texts()), (None, "kalumi"), (None, "kalumi")]
    result = identify_language(
        add_conflicting_columns(documents(spark, rows), "score"), model
    )
    predictions = result.collect()
    assert len(predictions) == len(rows) and preserves_conflicting_columns(result)
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_handles_empty_inputs(spark, model):
    empty_df = documents(spark, [])
    assert identify_language(empty_df, model).collect() == []
    row = identify_language(
        documents(spark, [(1, "kalu")]), fit_language_model(empty_df)
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)
