"""Language identification using a string kernel and kernel ridge regression.

The kernel is the blended-spectrum presence kernel: the number of distinct n-grams of one to four
UTF-8 bytes that two texts share, normalised so that self-similarity is 1. The Nyström method
(Williams and Seeger, 2001) restricts the solution to the span of a few landmark texts. Training
then needs only sums of small matrices, computed on the executors, and a single one-vs-rest ridge
solve for all languages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.corpus import with_struct_fields
from canvass.llm.words import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    expand_ranges,
    concat_text_bytes,
    make_text_udf,
    iter_text_slices,
)
from canvass.sources.files import delete_materialized, materialize

UNDETERMINED_LANG = "und"

# Maximum n-gram length in bytes. An n-gram key packs the bytes, with the length in the higher bits.
_MAX_NGRAM_LENGTH = 4

# Texts of up to this many characters are preferred as landmarks, which keeps the model small.
_LANDMARK_CHARS = 2000

# Maximum number of elements in either operand of a single matrix multiplication.
_BATCH_CELLS = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    The kernel is linear in n-gram presence, so the product of the landmarks and their coefficients
    is precomputed: `weights` has one row per landmark n-gram in `grams` and one column per language.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram key) pairs.

    Sorting the longest n-grams also orders all shorter ones, so only one sort is needed.
    """
    data, offsets = concat_text_bytes(pc.ascii_lower(texts), b" " * _MAX_NGRAM_LENGTH)
    sizes = np.diff(offsets)
    padded = np.concatenate([data[1 - _MAX_NGRAM_LENGTH :], data])
    longest_grams = np.ndarray(len(data), ">u4", padded, strides=1)
    keys = np.sort(np.repeat(np.arange(len(texts)) << 32, sizes) | longest_grams)
    text_indices, grams = [], []
    for n in range(_MAX_NGRAM_LENGTH, 0, -1):
        keys = keys[np.diff(keys, prepend=-1) != 0]
        text_indices.append(keys >> 8 * n)
        grams.append(keys & ((1 << 8 * n) - 1) | n << 32)
        keys = keys >> 8
    return np.concatenate(text_indices), np.concatenate(grams)


class _LandmarkMatrix:
    """A sparse matrix whose columns are the L2-normalised n-gram presence vectors of the texts.

    It has one row per n-gram in the sorted `grams` and stores only which texts contain each. Memory
    therefore grows with total text size rather than with text count times vocabulary size.
    """

    def __init__(self, texts: Sequence[str]):
        grams_per_text = [_extract_ngrams(pa.array([text]))[1] for text in texts]
        sizes = np.array(list(map(len, grams_per_text)))
        keys = np.concatenate(grams_per_text)
        self._holders = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[
            np.argsort(keys)
        ]
        self.grams, counts = np.unique(keys, return_counts=True)
        self._starts = sizes_to_offsets(counts)
        self._values = (sizes**-0.5).astype(np.float32)
        self.shape = (len(self.grams), len(texts))

    def __getitem__(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the selected rows as a dense matrix."""
        counts = self._starts[row_indices + 1] - self._starts[row_indices]
        text_indices = self._holders[expand_ranges(self._starts[row_indices], counts)]
        rows = np.zeros((len(row_indices), self.shape[1]), np.float32)
        rows[np.repeat(np.arange(len(row_indices)), counts), text_indices] = (
            self._values[text_indices]
        )
        return rows

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        columns = (column[self._holders] for column in matrix.T * self._values)
        sums = [
            np.add.reduceat(column, self._starts[:-1]).astype(np.float32)
            for column in columns
        ]
        return np.column_stack(sums)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        return np.vstack(
            [_times(texts[rows], self.grams, self) for rows in iter_text_slices(texts)]
        )


def _times(
    texts: pa.Array, grams: np.ndarray, matrix: np.ndarray | _LandmarkMatrix
) -> np.ndarray:
    """Multiply the texts' L2-normalised n-gram presence vectors by `matrix`.

    `matrix` has one row per n-gram in the sorted `grams`. Only n-grams present on both sides are
    multiplied, in blocks of bounded size.
    """
    text_indices, keys = _extract_ngrams(texts)
    encoded = pa.array(keys).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    row_indices = np.searchsorted(grams, distinct_keys).clip(max=len(grams) - 1)
    in_vocab = grams[row_indices] == distinct_keys
    col_indices = np.where(in_vocab, np.cumsum(in_vocab) - 1, -1)[
        encoded.indices.to_numpy()
    ]
    row_indices = row_indices[in_vocab]

    products = np.zeros((len(texts), matrix.shape[1]))
    block_size = max(_BATCH_CELLS // max(products.shape), 1)
    for start in range(0, len(row_indices), block_size):
        rows = matrix[row_indices[start : start + block_size]]
        presence = np.zeros((len(texts), len(rows)), np.float32)
        in_block = (col_indices >= start) & (col_indices < start + block_size)
        presence[text_indices[in_block], col_indices[in_block] - start] = 1
        products += presence @ rows
    return products / np.sqrt(np.bincount(text_indices))[:, None]


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch], landmarks: Broadcast, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of K'[K Y].

    K is the kernel matrix against the landmarks, and Y holds the one-hot language labels.
    """
    landmark_matrix = _LandmarkMatrix(landmarks.value)
    n_landmarks = landmark_matrix.shape[1]
    total = np.zeros((n_landmarks, n_landmarks + len(languages)))
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            kernel = landmark_matrix.kernel(batch["text"][rows])
            labels = pc.index_in(batch["lang"][rows], pa.array(languages)).to_numpy()
            total += kernel.T @ np.hstack([kernel, np.eye(len(languages))[labels]])
    sums = to_list_array(total.ravel(), np.full(n_landmarks, total.shape[1]))
    yield pa.record_batch({"landmark": np.arange(n_landmarks), "sums": sums})


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_balanced_by_language(examples: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` distinct examples, roughly balanced across languages with enough data."""
    valid_examples = examples.filter(F.col("lang").isNotNull() & _has_letter())
    hashed = valid_examples.select(
        "text", "lang", F.xxhash64("text", "lang").alias("draw")
    )
    distinct_hashes = materialize(hashed.select("lang", "draw").distinct())
    lang_counts = (
        distinct_hashes.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(size)
    )
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    selected = (
        distinct_hashes.join(F.broadcast(lang_counts), "lang")
        .orderBy(approx_rank, "draw")
        .limit(size)
    )
    texts = hashed.join(F.broadcast(selected.select("draw")), "draw", "left_semi")
    sample = materialize(texts.distinct())
    delete_materialized(distinct_hashes)
    return sample


def _select_landmarks(sample: DataFrame, count: int, max_bytes: int) -> list[str]:
    """Select untruncated texts round-robin across languages, within `count` and `max_bytes`."""
    sort_cols = [
        F.greatest(F.length("text"), F.lit(_LANDMARK_CHARS)).alias("bulk"),
        "draw",
    ]
    rank_in_lang = F.row_number().over(
        Window.partitionBy("lang").orderBy("bulk", "draw")
    )
    candidates = sample.select("lang", F.octet_length("text").alias("size"), *sort_cols)
    ranked = (
        candidates.withColumn("turn", rank_in_lang).orderBy("turn", "draw").limit(count)
    )
    selected_hashes, remaining_bytes = [], max_bytes
    for row in ranked.collect():
        if row.size <= remaining_bytes:
            selected_hashes.append(row.draw)
            remaining_bytes -= row.size
    return sorted(
        row.text for row in sample.filter(F.col("draw").isin(selected_hashes)).collect()
    )


def fit_language_model(
    examples: DataFrame,
    sample_size: int = 8000,
    landmarks: int = 256,
    ridge: float = 0.01,
    landmark_bytes: int = 32 << 20,
) -> LanguageModel:
    """Fit a language classifier on the `text` and `lang` columns.

    Rows with a null language or no letters are ignored, and duplicate rows count once. If there are
    no valid rows, or none fits within the landmark limits, the model has no languages.

    Args:
        examples: Labelled texts to sample from. The sample is deterministic for the same data.
        sample_size: Maximum number of training examples.
        landmarks: Number of sampled examples used as landmarks; allow a few dozen per language.
        ridge: L2 regularisation strength.
        landmark_bytes: Maximum total size of the landmark texts, which are broadcast. Texts are
            never truncated: one that does not fit is used for training but not as a landmark.
    """
    sample = _sample_balanced_by_language(examples, sample_size)
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not (landmark_texts := _select_landmarks(sample, landmarks, landmark_bytes)):
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
    broadcast_landmarks = examples.sparkSession.sparkContext.broadcast(landmark_texts)
    partial_sums = sample.mapInArrow(
        partial(
            _accumulate_normal_equations,
            landmarks=broadcast_landmarks,
            languages=languages,
        ),
        "landmark long, sums array<double>",
    )
    entries = (
        partial_sums.select("landmark", F.posexplode("sums"))
        .groupBy("landmark", "pos")
        .sum("col")
    )
    row, column, value = (values.to_numpy() for values in entries.toArrow().columns)
    delete_materialized(sample)

    total = np.zeros((len(landmark_texts), len(landmark_texts) + len(languages)))
    total[row, column] = value
    gram_matrix, rhs = np.hsplit(total, [len(landmark_texts)])
    landmark_matrix = _LandmarkMatrix(landmark_texts)
    penalty = ridge * landmark_matrix.kernel(pa.array(landmark_texts))
    coefficients = np.linalg.lstsq(gram_matrix + penalty, rhs, rcond=1e-9)[0]
    return LanguageModel(
        languages, landmark_matrix.grams, landmark_matrix @ coefficients
    )


def _predict(texts: pa.Array, model: Broadcast) -> pa.StructArray:
    languages, grams, weights = model.value
    labels = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    if languages:
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        outputs = _times(texts, grams, weights)[is_valid]
        labels[is_valid], score[is_valid] = outputs.argmax(axis=1), outputs.max(
            axis=1
        ).clip(0, 1)
    return to_struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED_LANG]).take(labels), score=score
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its regression `score`, clipped to [0, 1], for each full `text`.

    A text that is null or has no letters gets "und" and 0, as does every text if the model has no
    languages. Ties go to the language that sorts first. Rows, including duplicates, are scored
    independently with no shuffle. Existing columns with the same names are replaced; all others
    pass through. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.grams, model.weights)
    )
    predict_udf = make_text_udf(
        partial(_predict, model=broadcast_model), "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict_udf(F.when(_has_letter(), F.col("text"))))
