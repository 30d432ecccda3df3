"""Deduplicate long word sequences across documents, using one FM-index per shard.

Scanning every document against every shard would be quadratic, so text is sharded by content. A
window's *anchor* is its minimizer: the minimum hash of the word n-grams inside it. Identical
windows have identical anchors. A *passage* is a span of a document whose windows share an anchor.

1. Drop passages whose anchor occurs in only one document, since they cannot match.
2. Deduplicate identical passages, so shards do not grow even if a third of the corpus is copies.
3. Partition the passages into shards by anchor. Each shard builds an FM-index and queries it with
   its own passages. Wherever the matching statistic reaches the window length, it emits an interval
   with the earliest document that contains it.
4. Join the intervals back to every later document that contains the passage.

Words are delimited by ASCII whitespace and compared exactly.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from canvass.llm.corpus import (
    DOCUMENT_KEY_COLS,
    get_unused_column_name,
    join_results,
    version,
    with_struct_fields,
)
from canvass.llm.fm_index import FMIndex
from canvass.llm.words import (
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    iter_slices_by_size,
    gram_hashes,
    sizes_to_offsets,
    make_text_udf,
    iter_text_slices,
)
from canvass.operators.skew import skew_join
from canvass.sources.files import delete_materialized, materialize

_PASSAGES_SCHEMA = (
    "array<struct<anchor: long, digest: binary, word: int, byte: int, size: int>>"
)
_INTERVAL_SCHEMA = "digest binary, skip long, n_words long, source_id long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_passages(texts: pa.Array, window: int) -> pa.ListArray:
    """Return each text's passages: `anchor`, `digest`, `word` and `byte` offsets, byte `size`."""
    words = TokenizedTexts(texts)
    ngram_size = max(window // 5, 1)
    anchors = _sliding_minimum(
        gram_hashes(words.hashes(), ngram_size), window - ngram_size + 1
    )
    starts = np.flatnonzero(words.remaining() >= window)
    anchors = anchors[starts].view(np.int64)
    text_indices = words.owners()[starts]
    is_start = (np.diff(text_indices, prepend=-1) != 0) | (
        anchors != np.roll(anchors, 1)
    )
    # Repetitive text can keep the same anchor for a long span, so split it to bound passage length.
    is_start = (starts - np.maximum.accumulate(starts * is_start)) % window == 0
    first_words = starts[is_start]
    last_words = starts[np.roll(is_start, -1)] + window - 1
    text_indices = text_indices[is_start]
    byte_starts = words.starts[first_words]
    byte_ends = words.ends[last_words]
    data = words.data.tobytes()
    digests = [
        xxh3_128_digest(data[start:end])
        for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
    ]
    passages = to_struct_array(
        anchor=anchors[is_start],
        digest=pa.array(digests, pa.binary()),
        word=(first_words - words.firsts[text_indices]).astype(np.int32),
        byte=(byte_starts - words.offsets[text_indices]).astype(np.int32),
        size=(byte_ends - byte_starts).astype(np.int32),
    )
    return to_list_array(passages, np.bincount(text_indices, minlength=len(texts)))


def _find_shared_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the locations of passages whose anchor occurs in more than one document."""
    passages_udf = make_text_udf(
        partial(_find_passages, window=window), _PASSAGES_SCHEMA
    )
    doc_passages = texts.select(
        "doc_id", version(), passages_udf("text").alias("passages")
    )
    locations = materialize(
        doc_passages.select(*DOCUMENT_KEY_COLS, F.inline("passages"))
    )
    in_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("several")
    shared_anchors = locations.groupBy("anchor").agg(in_multiple_docs).filter("several")
    shared_locations = materialize(
        skew_join(locations, shared_anchors, "anchor", "left_semi")
    )
    delete_materialized(locations)
    return shared_locations


def _extract_passage_texts(
    texts: DataFrame, locations: DataFrame, max_variants: int
) -> DataFrame:
    """Return each distinct passage's `text`, `earliest` and `latest` doc id, and `crowded` flag."""
    distinct_passages = materialize(
        locations.groupBy("anchor", "digest").agg(
            F.min(F.struct(*DOCUMENT_KEY_COLS, "byte", "size")).alias("place"),
            F.max("doc_id").alias("latest"),
        )
    )
    skewed_anchors = (
        distinct_passages.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_variants)
    )
    is_skewed = F.col("count").isNotNull().alias("crowded")
    span = F.struct("anchor", "digest", "latest", is_skewed, "place.byte", "place.size")
    spans_by_doc = (
        skew_join(distinct_passages, skewed_anchors, "anchor", "left")
        .groupBy("place.doc_id", "place.version")
        .agg(F.collect_list(span).alias("cuts"))
    )
    passages = materialize(
        join_results(texts, spans_by_doc, "found", "inner")
        .selectExpr("doc_id AS earliest", "binary(text) AS bytes", "found.cuts")
        .select("earliest", "bytes", F.inline("cuts"))
        .withColumn("text", F.expr("string(substring(bytes, byte + 1, size))"))
        .drop("bytes", "byte", "size")
    )
    delete_materialized(distinct_passages)
    return passages


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    """Emit one passage per window, with its parent's digest (`whole`) and word offset (`shift`)."""
    return (
        passages.withColumn("words", F.split("text", r"\s+"))
        .selectExpr("*", f"explode(sequence(0, size(words) - {window})) AS shift")
        .withColumn(
            "text", F.expr(f"array_join(slice(words, shift + 1, {window}), ' ')")
        )
        .selectExpr(
            "digest AS whole",
            "shift",
            "unhex(md5(text)) AS digest",
            "earliest",
            "latest",
            "text",
        )
    )


def _search_shard(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = pc.ascii_split_whitespace(passages["text"])
    word_counts = words.value_lengths().to_numpy()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
    symbols = np.insert(word_ids, np.cumsum(word_counts), 0)
    offsets = sizes_to_offsets(word_counts + 1)
    index = FMIndex(
        symbols, np.repeat(passages["earliest"].to_numpy(), word_counts + 1), window
    )
    match_lengths, source_ids = index.matching_statistics(
        symbols, offsets[:-1], offsets[1:] - 1, passages["latest"].to_numpy()
    )
    is_match = match_lengths == window
    run_continues = (
        is_match & np.roll(is_match, -1) & (source_ids == np.roll(source_ids, -1))
    )
    run_starts = np.flatnonzero(is_match & ~np.roll(run_continues, 1))
    run_ends = np.flatnonzero(is_match & ~run_continues)
    passage_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    return pa.record_batch(
        {
            "digest": passages["digest"].take(passage_indices),
            "skip": run_starts - offsets[passage_indices],
            "n_words": run_ends - run_starts + window,
            "source_id": source_ids[run_starts],
        }
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split anchor-sorted passages into shards at anchor boundaries and search each shard."""
    pending = []
    for batch in batches:
        passages = pa.concat_batches([*pending, batch])
        anchors = passages["anchor"].to_numpy()
        bounds = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        )
        bytes_per_anchor = np.diff(
            sizes_to_offsets(pc.binary_length(passages["text"]).to_numpy())[bounds]
        )
        slices = iter_slices_by_size(bytes_per_anchor, shard_bytes)
        *shards, partial_shard = (
            passages[bounds[span.start] : bounds[span.stop]] for span in slices
        )
        yield from (_search_shard(shard, window) for shard in shards)
        pending = [partial_shard]
    yield from (_search_shard(shard, window) for shard in pending)


def find_repeats(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = 1 << 20,
    max_variants: int = 1024,
) -> DataFrame:
    """Find intervals of at least `window` words whose windows all occur in an earlier document.

    Returns `doc_id`, `version`, the interval's `first_word` (zero-based) and `n_words`, and the
    smallest `source_id` that contains its windows. A document's intervals may overlap. Earlier
    means having a smaller `doc_id`, so rows with the same id do not match each other, and rows with
    a null id are ignored. Empty input gives an empty result.

    Args:
        docs: A DataFrame with `doc_id` and `text` columns.
        window: The minimum number of consecutive words that counts as a repeat.
        shard_bytes: The approximate number of text bytes per index.
        max_variants: The skew threshold. An anchor with more distinct passages than this, as at the
            edges of boilerplate, would overload one shard. Its passages are split into single
            windows, which are partitioned by their full text. This does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    locations = _find_shared_passages(texts, window)
    passages = _extract_passage_texts(texts, locations, max_variants)
    windows = _explode_windows(passages.filter("crowded"), window)
    shared_windows = (
        windows.groupBy("digest", "text")
        .agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
        .filter("earliest < latest")
        .withColumn("anchor", F.xxhash64("digest"))
    )
    intervals = materialize(
        shared_windows.union(
            passages.filter("NOT crowded").select(*shared_windows.columns)
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, window=window, shard_bytes=shard_bytes),
            _INTERVAL_SCHEMA,
        )
    )
    skewed_intervals = skew_join(windows, intervals, "digest").selectExpr(
        "whole", "shift", "n_words", "source_id"
    )
    by_passage = intervals.union(skewed_intervals).groupBy("digest")
    interval_lists = by_passage.agg(
        F.collect_list(F.struct("skip", "n_words", "source_id")).alias("found")
    )
    repeats = materialize(
        skew_join(locations, interval_lists, "digest")
        .select(*DOCUMENT_KEY_COLS, "word", F.inline("found"))
        .filter("source_id < doc_id")
        .selectExpr(
            *DOCUMENT_KEY_COLS, "word + skip AS first_word", "n_words", "source_id"
        )
    )
    delete_materialized(locations, passages, intervals)
    return repeats


def _remove_intervals(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    words, (starts, lengths) = TokenizedTexts(texts), (
        field.to_numpy() for field in repeats.flatten().flatten()
    )
    starts = starts + words.firsts[pc.list_parent_indices(repeats).to_numpy()]
    bincount = partial(np.bincount, minlength=len(words.starts) + 1)
    is_removed = np.cumsum(bincount(starts) - bincount(starts + lengths))[:-1] > 0
    n_removed = np.diff(sizes_to_offsets(is_removed)[words.firsts])

    (normalized, offsets), kept_runs = words.spaced(), [[] for _ in texts]
    run_continues = ~is_removed & np.roll(~is_removed, -1) & (words.remaining() > 1)
    run_starts = np.flatnonzero(~is_removed & ~np.roll(run_continues, 1))
    run_ends = np.flatnonzero(~is_removed & ~run_continues) + 1
    for text_index, start, end in zip(
        words.owners()[run_starts], offsets[run_starts], offsets[run_ends]
    ):
        kept_runs[text_index].append(normalized[start : end - 1])
    kept_text = pa.array([b" ".join(runs) for runs in kept_runs], pa.binary()).view(
        pa.string()
    )
    return to_struct_array(
        n_words=words.counts, n_removed=n_removed, kept_text=kept_text
    )


def _remove_intervals_in_chunks(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_intervals(texts[rows], repeats[rows])
            for rows in iter_text_slices(texts)
        ]
    )


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text` (the words outside `repeats`, joined by spaces).

    A null text has no words. Duplicate rows get the same result. The new columns overwrite existing
    columns of the same name; all others pass through.
    """
    spans = F.collect_list(F.struct("first_word", "n_words")).alias("spans")
    temp_col = get_unused_column_name(docs, "repeats")
    joined = join_results(
        docs, repeats.groupBy(*DOCUMENT_KEY_COLS).agg(spans), temp_col
    )
    remove_udf = F.arrow_udf(
        _remove_intervals_in_chunks, "n_words long, n_removed long, kept_text string"
    )
    return with_struct_fields(
        joined, remove_udf("text", F.col(temp_col)["spans"])
    ).drop(temp_col)
