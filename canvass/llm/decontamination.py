"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised word windows (n-grams) are hashed on the cluster and broadcast as a Bloom
filter of bounded size. A single scan hashes the windows of all documents and probes the filter. The
few candidate hits are then verified by a join on the window text, so hash collisions cannot affect
the result.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.corpus import extract_byte_ranges, get_unused_column_name
from canvass.llm.key_filter import (
    DEFAULT_FILTER_BYTES,
    broadcast_bloom_filter,
    might_contain_keys,
)
from canvass.llm.words import (
    IS_ALPHANUMERIC_BYTE,
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    to_struct_array,
    gram_hashes,
    expand_ranges,
    make_text_udf,
    iter_text_slices,
)
from canvass.operators.skew import skew_join, repartition_to_cores
from canvass.sources.files import delete_materialized, materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_HIT_SCHEMA = (
    "words: binary, first_word: long, end_word: long, first_byte: long, end_byte: long"
)

# Nearly all windows are clean, so the filter needs a much lower false positive rate than usual.
_BITS_PER_WINDOW = 1024


def _join_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Concatenate the words in each range [start, end), with a space after every word."""
    buffer, offsets = words.spaced()
    sizes = offsets[ends] - offsets[starts]
    return to_binary_array(
        np.frombuffer(buffer, np.uint8)[expand_ranges(offsets[starts], sizes)], sizes
    )


def _iter_benchmark_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield every window of every item, with its `length` in words and its hash as `key`."""
    for items in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        words = TokenizedTexts(pc.ascii_lower(items["text"]), IS_ALPHANUMERIC_BYTE)
        word_hashes = words.hashes()
        item_indices = words.owners()
        lengths = np.minimum(words.counts, window)[item_indices]
        for length in np.unique(lengths).tolist():
            starts = np.flatnonzero((lengths == length) & (words.remaining() >= length))
            yield pa.record_batch(
                {
                    "item_id": items["item_id"].take(item_indices[starts]),
                    "words": _join_word_ranges(words, starts, starts + length),
                    "length": lengths[starts],
                    "key": gram_hashes(word_hashes, length)[starts].view(np.int64),
                }
            )


def _scan_for_hits(
    texts: pa.Array, lengths: Sequence[int], hashes: Broadcast
) -> pa.StructArray:
    """Return each text's word count and the windows whose hash passes the Bloom filter."""
    words = TokenizedTexts(pc.ascii_lower(texts), IS_ALPHANUMERIC_BYTE)
    word_hashes = words.hashes()
    remaining = words.remaining()
    ranges = [np.zeros((2, 0), np.int64)]
    for length in lengths:
        starts = np.flatnonzero(
            might_contain_keys(hashes.value, gram_hashes(word_hashes, length))
        )
        ranges.append(
            np.stack([starts, starts + length])[:, remaining[starts] >= length]
        )
    ranges = np.hstack(ranges)
    starts, ends = ranges[:, np.argsort(ranges[0])]
    text_indices = words.owners()[starts]
    hits = to_struct_array(
        words=_join_word_ranges(words, starts, ends),
        first_word=starts - words.firsts[text_indices],
        end_word=ends - words.firsts[text_indices],
        first_byte=words.starts[starts] - words.offsets[text_indices],
        end_byte=words.ends[ends - 1] - words.offsets[text_indices],
    )
    hit_counts = np.bincount(text_indices, minlength=len(texts))
    return to_struct_array(n_words=words.counts, hits=to_list_array(hits, hit_counts))


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _verify_hits(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Drop false positives and return the matched `items` and merged `spans` per text `digest`."""
    items_by_window = windows.groupBy("words").agg(
        F.collect_set("item_id").alias("items")
    )
    over_prefix = (
        "OVER (PARTITION BY digest ORDER BY first_word, end_word ROWS BETWEEN UNBOUNDED"
    )
    prev_max_end = f"max(end_word) {over_prefix} PRECEDING AND 1 PRECEDING)"
    span = """struct(min(first_word) AS first_word, max(end_word) - min(first_word) AS n_words,
                     min(first_byte) AS first_byte, max(end_byte) AS end_byte) AS span"""
    items = F.expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items")
    return (
        skew_join(hits.distinct(), items_by_window, "words")
        .selectExpr("*", f"first_word > {prev_max_end} AS opens")
        .selectExpr(
            "*", f"count_if(opens) {over_prefix} PRECEDING AND CURRENT ROW) AS span_no"
        )
        .groupBy("digest", "span_no")
        .agg(F.expr(span), items)
        .groupBy("digest")
        .agg(F.expr("sort_array(collect_list(span)) AS spans"), items)
    )


def _search_documents(
    docs: DataFrame,
    keep_cols: Sequence[str],
    benchmark: DataFrame,
    window: int,
    filter_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Scan documents for benchmark windows and return the scan results and verified matches.

    The scan results hold each document's `kept` columns, `n_words` and, if it has hits, `digest`.
    """
    items = repartition_to_cores(
        benchmark.select(F.col("item_id").cast("string"), "text")
    )
    schema = "item_id string, words binary, length long, key long"
    windows = materialize(
        items.mapInArrow(partial(_iter_benchmark_windows, window=window), schema)
    )
    (lengths,) = windows.agg(F.collect_set("length")).first()
    bloom_filter = broadcast_bloom_filter(windows, filter_bytes, _BITS_PER_WINDOW)
    scan_udf = make_text_udf(
        partial(_scan_for_hits, lengths=lengths, hashes=bloom_filter),
        f"struct<n_words: long, hits: array<struct<{_HIT_SCHEMA}>>>",
    )
    keep_struct = F.struct(F.lit(0), *keep_cols).alias("kept")
    scanned = docs.select(keep_struct, "text", scan_udf("text").alias("seen"))
    digest = F.when(F.size("seen.hits") > 0, _text_digest()).alias("digest")
    scanned = materialize(scanned.select("kept", "seen.*", digest))
    matches = materialize(
        _verify_hits(scanned.select("digest", F.inline("hits")), windows)
    )
    bloom_filter.destroy()
    delete_materialized(windows)
    return scanned, matches


def _build_report_columns(match_struct: Column) -> dict[str, Column]:
    items, spans = (
        F.coalesce(match_struct[name], F.array()) for name in ("items", "spans")
    )
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span["n_words"]
    )
    return {"n_hit": n_hit, "items": items, "spans": spans}


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    window: int = 10,
    filter_bytes: int = DEFAULT_FILTER_BYTES,
) -> DataFrame:
    """Return `keep_cols` and the benchmark overlap of the full `text` for each document.

    A word counts as a hit if it falls within an occurrence of a benchmark window. The new columns
    are `n_words`, `n_hit`, `items` (the sorted ids of matched items, as strings) and `spans` (the
    ranges of hit words, as word and UTF-8 byte offsets). Document texts are read once and are never
    materialized or shuffled.

    A null text has no words. Duplicate documents are evaluated independently, and duplicate items
    count once. An item with a null id produces hits but is not listed. An empty benchmark produces
    no hits, and empty input returns no rows.

    Args:
        docs: Documents with a `text` column.
        benchmark: Benchmark items with `item_id` and `text` columns. May be of any size.
        keep_cols: The columns of `docs` that identify a document; others are ignored.
        window: Number of consecutive words that must match. A shorter item is a single window.
        filter_bytes: Maximum size of the broadcast Bloom filter. An undersized filter yields more
            false positives to verify but does not change the result.
    """
    scanned, matches = _search_documents(
        docs, keep_cols, benchmark, window, filter_bytes
    )
    matches = matches.select("digest", F.struct("items", "spans").alias("found"))
    candidates = skew_join(
        scanned.filter("digest IS NOT NULL"), matches, "digest", "left"
    )
    all_docs = candidates.unionByName(
        scanned.filter("digest IS NULL"), allowMissingColumns=True
    )
    report_cols = (
        col.alias(name) for name, col in _build_report_columns(F.col("found")).items()
    )
    return all_docs.select(
        *(F.col("kept")[name].alias(name) for name in keep_cols),
        "n_words",
        *report_cols,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    filter_bytes: int = DEFAULT_FILTER_BYTES,
) -> DataFrame:
    """Add the `measure_contamination` columns to `docs`, which requires reading it a second time.

    Existing columns with the same names are replaced; all others pass through.
    """
    scanned, matches = _search_documents(docs, [], benchmark, window, filter_bytes)
    delete_materialized(scanned)
    temp_col = get_unused_column_name(docs, "findings")
    match_structs = matches.select(F.struct("*").alias(temp_col))
    joined = docs.join(
        match_structs, _text_digest() == F.col(temp_col)["digest"], "left"
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return joined.withColumns(
        {"n_words": n_words, **_build_report_columns(F.col(temp_col))}
    ).drop(temp_col)


def drop_contaminated(
    annotated_docs: DataFrame, tolerated_share: float = 0.0
) -> DataFrame:
    """Keep the `find_contamination` rows whose share of hit words is at most `tolerated_share`."""
    # Check for zero hits first so that the predicate skips counting words in clean documents.
    n_hit = F.col("n_hit")
    return annotated_docs.filter(
        (n_hit == 0) | (n_hit <= F.col("n_words") * tolerated_share)
    )


def remove_contaminated_spans(annotated_docs: DataFrame) -> DataFrame:
    """Remove the contaminated spans from `text` in the output of `find_contamination`.

    Whitespace and punctuation around a span are preserved so that adjacent words are not merged.
    """
    starts = F.array_prepend("spans.end_byte", 0)
    ends = F.array_append("spans.first_byte", F.octet_length("text"))
    clean_text = F.array_join(extract_byte_ranges(F.col("text"), starts, ends), "")
    return annotated_docs.withColumn(
        "text", F.when(F.col("n_hit") > 0, clean_text).otherwise(F.col("text"))
    )
