"""Quality filtering that combines a text classifier with site-level priors.

One logistic regression classifier per label scores the text. `site_priors` then aggregates those
scores by host and path to give each document a prior based on the other documents of its site.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.corpus import get_unused_column_name, with_struct_fields
from canvass.llm.site_priors import parse_host_and_path, with_site_posteriors
from canvass.llm.words import (
    IS_ALPHANUMERIC_BYTE,
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    gram_hashes,
    concat_text_bytes,
    make_text_udf,
)
from canvass.sources.files import delete_materialized, materialize

LABELS = ("quality", "toxic")

# The fraction of a text in each of these character classes is a feature.
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "|",
    "#$%&*+<=>@\\^_`{}~",
)

# Smoothing added to the denominators of ratio features, so very short texts avoid extreme values.
_EXTRA_BYTES, _EXTRA_WORDS = 30, 5

# Word prefixes of these byte lengths also count as terms, so that rare inflections are recognised.
_STEM_LENGTHS = (4, 5, 6, 7, 8)

# Minimum log-likelihood ratio (Dunning, 1993) for a term to count as associated with a label.
_SIGNIFICANCE_THRESHOLD = 15.0

_FEATURE_SCHEMA = (
    "shape array<double>, terms array<struct<term: long, n_words: long>>, family long"
)


@dataclass(frozen=True)
class QualityModel:
    """One logistic classifier per label, over text shape features and discriminative terms.

    Attributes:
        base_rates: Fraction of positive examples per label, already reflected in its log-odds.
        lexicon: Sorted hashes of the discriminative terms (words and their stems).
        weights: One row per shape feature and term, plus the intercept; one column per label.
    """

    base_rates: dict[str, float]
    lexicon: np.ndarray
    weights: np.ndarray


def _find_distinct_positions(
    hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return one position for each distinct hash in each text, in ascending order."""
    keys = hashes + text_indices.astype(np.uint64)
    order = np.argsort(keys)
    return np.sort(
        order[np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))]
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shape features per text, and the text index and hash of each distinct word's terms."""
    data, offsets = concat_text_bytes(texts)
    sizes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, sizes) + data
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    class_counts = [
        byte_counts[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    ]

    words = TokenizedTexts(pc.ascii_lower(texts), IS_ALPHANUMERIC_BYTE)
    hashes = words.hashes()
    text_indices = words.owners()
    remaining = words.remaining()
    lengths = words.ends - words.starts
    count_per_text = partial(np.bincount, minlength=len(texts))
    distinct = _find_distinct_positions(hashes, text_indices)
    trigrams = np.flatnonzero(remaining >= 3)
    distinct_trigrams = trigrams[
        _find_distinct_positions(
            gram_hashes(hashes, 3)[trigrams], text_indices[trigrams]
        )
    ]
    word_stats = [
        count_per_text(text_indices[lengths <= 3]),
        count_per_text(text_indices[lengths > 15]),
        words.counts - count_per_text(text_indices[distinct]),
        count_per_text(text_indices[(hashes == np.roll(hashes, -1)) & (remaining > 1)]),
        count_per_text(text_indices[trigrams])
        - count_per_text(text_indices[distinct_trigrams]),
    ]
    shape_features = [
        *(counts / (sizes + _EXTRA_BYTES) for counts in class_counts),
        *(counts / (words.counts + _EXTRA_WORDS) for counts in word_stats),
        np.log1p(words.counts) / 10,
    ]
    terms = np.column_stack([hashes, *~words.stem_hashes(_STEM_LENGTHS)])[
        distinct
    ].view(np.int64)
    word_indices, term_indices = np.nonzero(
        lengths[distinct, None] > np.array([0, *_STEM_LENGTHS])
    )
    return (
        np.column_stack(shape_features),
        text_indices[distinct][word_indices],
        terms[word_indices, term_indices],
    )


def _extract_training_features(texts: pa.Array) -> pa.StructArray:
    """Return each text's `shape`, `terms` and `family`, a MinHash near-duplicates tend to share.

    Each term is listed once, with the number of distinct words in the text that produce it.
    """
    (shape_features, text_indices, terms), words = _extract_features(
        texts
    ), TokenizedTexts(texts)
    _, first_indices, n_words = np.unique(
        terms + text_indices, return_index=True, return_counts=True
    )
    text_order = np.argsort(first_indices)
    term_counts = to_struct_array(
        term=terms[first_indices[text_order]], n_words=n_words[text_order]
    )
    min_hashes = [
        (
            gram_hashes(word_hashes, min(len(word_hashes), 8)).min()
            if len(word_hashes)
            else 0
        )
        for word_hashes in np.split(words.hashes(), words.firsts[1:-1])
    ]
    return to_struct_array(
        shape=to_list_array(
            shape_features.ravel(), np.full(len(texts), shape_features.shape[1])
        ),
        terms=to_list_array(
            term_counts, np.bincount(text_indices[first_indices], minlength=len(texts))
        ),
        family=np.array(min_hashes, np.uint64).view(np.int64),
    )


def _build_design_matrix(
    shape_features: np.ndarray,
    text_indices: np.ndarray,
    terms: np.ndarray,
    lexicon: np.ndarray,
) -> np.ndarray:
    term_indices = pc.index_in(terms, pa.array(lexicon)).fill_null(-1).to_numpy()
    counts = np.zeros((len(shape_features), len(lexicon)))
    np.add.at(
        counts, (text_indices[term_indices >= 0], term_indices[term_indices >= 0]), 1
    )
    return np.column_stack(
        [shape_features, np.log2(1 + counts), np.ones(len(shape_features))]
    )


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select up to `max_terms` terms per label, by significance of their positive association.

    Terms are weighted as in the classifier, so a stem with many inflections can be selected from
    few examples. The baseline is the label's share of all terms rather than of all texts, because
    long texts are more likely to contain any given term by chance.
    """
    weight = F.log2(1 + F.col("n_words"))
    weight_exprs = {}
    for label in LABELS:
        weight_exprs[f"{label}_all"] = F.when(F.col(label).isNotNull(), weight)
        weight_exprs[f"{label}_for"] = F.col(label) * weight
    grouped_terms = sample.select(*LABELS, F.inline("terms")).groupBy("term")
    term_stats = materialize(
        grouped_terms.agg(
            *(F.sum(value).alias(name) for name, value in weight_exprs.items())
        )
    )
    base_rate_exprs = (f"sum({label}_for) / sum({label}_all)" for label in LABELS)
    selected_terms = set()
    for label, base_rate in zip(
        LABELS, term_stats.selectExpr(*base_rate_exprs).first()
    ):
        if not base_rate or base_rate >= 1:
            continue
        n = F.col(f"{label}_all")
        term_rate = F.col(f"{label}_for") / n
        negative_part = F.coalesce(
            (1 - term_rate) * F.log((1 - term_rate) / (1 - base_rate)), F.lit(0)
        )
        # Round so that floating-point summation order cannot affect tie-breaking.
        llr = F.round(
            2 * n * (term_rate * F.log(term_rate / base_rate) + negative_part), 6
        )
        ranked_terms = term_stats.filter(
            (term_rate > base_rate) & (llr >= _SIGNIFICANCE_THRESHOLD)
        ).orderBy(llr.desc(), "term")
        selected_terms.update(
            row.term for row in ranked_terms.limit(max_terms).collect()
        )
    delete_materialized(term_stats)
    return np.array(sorted(selected_terms), np.int64)


def _compute_penalties(
    design: np.ndarray, targets: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return per-coefficient L2 penalties: small for shape features, negligible for the intercept.

    A term's penalty falls as its log-count ratio grows in magnitude (Wang and Manning, 2012). A
    rare insult thus gains weight from few examples, while a weakly associated word needs many.
    """
    shape_features, term_features, _ = np.split(
        design, [design.shape[1] - n_terms - 1, -1], axis=1
    )
    base_rate = targets.mean()
    log_count_ratio = np.log1p(targets @ term_features / base_rate) - np.log1p(
        (1 - targets) @ term_features / (1 - base_rate)
    )
    return np.concatenate(
        [
            shape_features.var(axis=0) / 10 + 1e-4,
            4 / (log_count_ratio**2 + 0.01),
            [1e-4],
        ]
    )


def _fit_logistic(
    design: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design + np.diag(
            penalties
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - probabilities) - penalties * weights
        )
        while loss(weights + step) > loss(weights) + 1e-9:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def _sample_labelled_features(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Extract features for up to `sample_size` labelled documents, shuffling only their texts."""
    mean_labels = labels.groupBy("doc_id").agg(
        *(
            F.avg((F.col(label).cast("double") > 0).cast("double")).alias(label)
            for label in LABELS
        )
    )
    matched_labels = mean_labels.dropna("all", subset=list(LABELS)).join(
        docs, "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(sample_size)
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    deduplicated = texts.groupBy("doc_id", *LABELS).agg(F.min("text").alias("text"))
    features_udf = make_text_udf(_extract_training_features, _FEATURE_SCHEMA)
    return materialize(
        with_struct_fields(deduplicated, features_udf("text")).drop("text")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    lexicon_size: int = 256,
    regularization: float = 1.0,
) -> QualityModel:
    """Train classifiers that predict binary labels from document `text`.

    Null labels, null texts and labels with no matching document are ignored. Multiple labels for
    one `doc_id` are averaged. A label that lacks positive or negative examples gets no classifier.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        labels: DataFrame with `doc_id`, `quality` and `toxic` columns.
        sample_size: Maximum number of labelled documents to train on, sampled by id hash.
        lexicon_size: Maximum number of discriminative terms per label.
        regularization: Strength of the L2 penalty on the coefficients.
    """
    features = _sample_labelled_features(docs, labels, sample_size)
    # Drop near-duplicates, which would otherwise make all of their words look discriminative.
    representatives = features.groupBy("family", *LABELS).agg(
        F.min("doc_id").alias("doc_id")
    )
    sample = features.join(F.broadcast(representatives), "doc_id", "left_semi")
    lexicon = _select_discriminative_terms(sample, lexicon_size)
    lexicon_terms = F.expr(
        f"filter(terms, use -> use.term IN ({', '.join(map(str, lexicon)) or 'NULL'}))"
    )
    table = sample.withColumn("terms", lexicon_terms).toArrow().sort_by("doc_id")
    delete_materialized(features)

    base_rates, label_weights = {}, []
    for label in LABELS:
        labelled = table.filter(table[label].is_valid())
        targets, terms = labelled[label].to_numpy(), labelled["terms"].combine_chunks()
        if not 0 < targets.sum() < len(targets):
            continue
        shape_features = np.array(labelled["shape"].to_pylist())
        hashes, n_words = (field.to_numpy() for field in terms.flatten().flatten())
        text_indices = pc.list_parent_indices(terms).to_numpy()
        design = _build_design_matrix(
            shape_features,
            text_indices.repeat(n_words),
            hashes.repeat(n_words),
            lexicon,
        )
        base_rates[label] = float(targets.mean())
        penalties = regularization * _compute_penalties(design, targets, len(lexicon))
        label_weights.append(_fit_logistic(design, targets, penalties))
    return QualityModel(base_rates, lexicon, np.array(label_weights).T)


def _predict_log_odds(texts: pa.Array, model: QualityModel) -> pa.StructArray:
    log_odds = (
        _build_design_matrix(*_extract_features(texts), model.lexicon) @ model.weights
    )
    return to_struct_array(
        **{label: log_odds[:, i].copy() for i, label in enumerate(model.base_rates)}
    )


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    url_col: str = "source",
    min_quality: float = 0.5,
    max_toxic: float = 0.5,
) -> DataFrame:
    """Score every document and set `keep` for those that pass the quality and toxicity thresholds.

    Each label adds `<label>_evidence`, `<label>_prior` and `<label>_score`: its probability given
    the full `text` only, the site only, and both. These are null for a label with no classifier,
    which then rejects no documents. Thresholds are inclusive.

    Null text is scored as empty text, and documents without a URL are treated as one site.
    Duplicate rows are each scored and each count towards their site. Other columns pass through
    unless an output column has the same name. This writes `text` to intermediate storage once, so
    use `score_quality` to omit it if you only need the scores. Empty input gives empty output.

    Args:
        docs: DataFrame with a `text` column and the column named by `url_col`.
        model: Model returned by `fit_quality_model`.
        url_col: Name of the column holding each document's URL or host name.
        min_quality: Minimum `quality_score` to keep a document.
        max_toxic: Maximum `toxic_score` to keep a document.
    """
    return score_quality(docs, model, docs.columns, url_col, min_quality, max_toxic)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
    url_col: str = "source",
    min_quality: float = 0.5,
    max_toxic: float = 0.5,
) -> DataFrame:
    """Score documents like `classify_quality`, keeping only `passthrough_cols` from the input."""
    cols_to_drop = [column for column in docs.columns if column not in passthrough_cols]
    if model.base_rates:
        fields = ", ".join(f"{label}: double" for label in model.base_rates)
        log_odds_udf = make_text_udf(
            partial(_predict_log_odds, model=model), f"struct<{fields}>"
        )
        prediction_col = get_unused_column_name(docs, "judged")
        prediction = F.struct(
            log_odds_udf("text").alias("log_odds"), *parse_host_and_path(F.col(url_col))
        )
        predictions = docs.withColumn(prediction_col, prediction).drop(*cols_to_drop)
        scored = with_site_posteriors(
            predictions, prediction_col, model.base_rates
        ).drop(prediction_col)
    else:
        scored = docs.drop(*cols_to_drop)
    untrained_label_cols = {
        f"{label}_{suffix}": F.lit(None).cast("double")
        for label in LABELS
        if label not in model.base_rates
        for suffix in ("evidence", "prior", "score")
    }
    is_rejected = (F.col("quality_score") < min_quality) | (
        F.col("toxic_score") > max_toxic
    )
    return scored.withColumns(untrained_label_cols).withColumn(
        "keep", ~is_rejected.eqNullSafe(True)
    )
