"""Per-language collocation mining.

Nearly all n-grams in a corpus are rare, and shuffling their text would cost many times the corpus
size. The first pass therefore feeds only short hashes into `misra_gries` summaries, which retain
every frequent n-gram. The second pass counts these candidates by their text, so hash collisions
cannot affect the result.

Texts have A to Z lowercased and are split into segments at line breaks and at `.,;:!?`. Words are
separated by spaces and tabs, and a phrase never crosses a segment boundary.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.key_filter import (
    DEFAULT_FILTER_BYTES,
    broadcast_bloom_filter,
    might_contain_keys,
)
from canvass.llm.misra_gries import (
    Batches,
    PartitionConfig,
    find_frequent_keys,
    build_partitioned_summaries,
)
from canvass.llm.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    to_binary_array,
    gram_hashes,
    iter_text_slices,
)
from canvass.operators.ordered import top_k
from canvass.operators.skew import skew_join, repartition_to_cores
from canvass.sources.files import materialize

# Byte lookup tables for segment delimiters and word characters.
_IS_PHRASE_BREAK_BYTE = bytes(byte in b".,;:!?\n\v\f\r" for byte in range(256))
_IS_WORD_BYTE = bytes(
    not _IS_PHRASE_BREAK_BYTE[byte] and byte not in b" \t" for byte in range(256)
)
_WORD_BYTE_PATTERN = rb"[^.,;:!?\n\v\f\r \t]"

# Used only to estimate the corpus's n-gram count, which determines the number of partitions.
_BYTES_PER_WORD = 6

# Maximum score, reached when the two parts of a phrase only ever occur together.
_SCORE_SCALE = 1_000_000


class _TextChunk:
    """The words and n-grams of a batch of rows with `lang`, `lang_hash` and `text` columns.

    Words in the last `overlap` bytes can complete an n-gram but cannot start one.
    """

    def __init__(self, rows: pa.RecordBatch, overlap: int = 0):
        self.langs = rows["lang"]
        self.words = words = TokenizedTexts(pc.ascii_lower(rows["text"]), _IS_WORD_BYTE)
        salts = np.repeat(rows["lang_hash"].to_numpy().view(np.uint64), words.counts)
        self._hashes = words.hashes() ^ salts
        breaks = np.flatnonzero(
            np.frombuffer(
                words.data.tobytes().translate(_IS_PHRASE_BREAK_BYTE), np.bool_
            )
        )
        boundaries = np.sort(
            np.concatenate([np.searchsorted(words.starts, breaks), words.firsts])
        )
        self._to_go = np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(
            len(words.starts)
        )
        self.n_own = int(np.searchsorted(words.starts, len(words.data) - 1 - overlap))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the hash of every n-gram of `size` words."""
        starts = np.flatnonzero(self._to_go[: self.n_own] >= size)
        return starts, gram_hashes(self._hashes, size)[starts]


def _split_long_text(
    row: pa.RecordBatch, longest: int, chunk_bytes: int
) -> Iterator[_TextChunk]:
    """Split a long text into chunks of about `chunk_bytes`, overlapping to keep n-grams intact."""
    boundary_pattern = re.compile(
        rb"%s*+((?:[ \t]++%s++){0,%d})"
        % (_WORD_BYTE_PATTERN, _WORD_BYTE_PATTERN, longest - 1)
    )
    text = memoryview(row["text"][0].as_buffer())
    start = 0
    while start < len(text):
        overlap_start, end = boundary_pattern.match(text, start + chunk_bytes).span(1)
        chunk_text = pa.array([bytes(text[start:end])]).view(pa.string())
        yield _TextChunk(
            row.drop_columns("text").append_column("text", chunk_text),
            end - overlap_start,
        )
        start = overlap_start


def _iter_chunks(
    batches: Batches, longest: int, chunk_bytes: int
) -> Iterator[_TextChunk]:
    for batch in batches:
        for rows in (
            batch[row_slice]
            for row_slice in iter_text_slices(batch["text"], chunk_bytes)
        ):
            # Only the last text in a slice can exceed the target chunk size.
            if (pc.binary_length(rows["text"][-1]).as_py() or 0) > chunk_bytes:
                yield from _split_long_text(rows[-1:], longest, chunk_bytes)
                rows = rows[:-1]
            if len(rows):
                yield _TextChunk(rows)


def _iter_ngram_hashes(
    batches: Batches, longest: int, chunk_bytes: int
) -> Iterator[np.ndarray]:
    for chunk in _iter_chunks(batches, longest, chunk_bytes):
        yield from (chunk.grams(size)[1] for size in range(1, longest + 1))


def _count_candidate_ngrams(
    batches: Batches,
    longest: int,
    chunk_bytes: int,
    layout: PartitionConfig,
    survivors: Broadcast,
) -> Batches:
    """Yield per-chunk counts of n-grams that pass the Bloom filter, with a space after each word."""
    for chunk in _iter_chunks(batches, longest, chunk_bytes):
        spaced, offsets = chunk.words.spaced()
        words = to_binary_array(
            np.frombuffer(spaced, np.uint8), np.diff(offsets)
        ).dictionary_encode()
        langs = chunk.langs.dictionary_encode()
        word_codes = words.indices.to_numpy()
        lang_codes = np.repeat(langs.indices.to_numpy(), chunk.words.counts)
        for size in range(longest + 1):
            starts = np.arange(chunk.n_own)
            if size:
                starts, hashes = chunk.grams(size)
                starts = starts[
                    might_contain_keys(survivors.value, layout.keys(hashes))
                ]
            word_columns = {f"word_{i}": word_codes[starts + i] for i in range(size)}
            candidates = pa.table({"lang": lang_codes[starts], **word_columns})
            grouped = candidates.group_by(candidates.column_names, use_threads=False)
            counts = grouped.aggregate([([], "count_all")])
            decoded_words = (
                words.dictionary.take(counts[name]) for name in word_columns
            )
            yield from pa.table(
                {
                    "lang": langs.dictionary.take(counts["lang"]),
                    "phrase": pc.binary_join_element_wise(
                        pa.repeat(b"", len(counts)), *decoded_words, b""
                    ),
                    "count": counts["count_all"],
                }
            ).to_batches()


def count_phrases(
    docs: DataFrame,
    min_count: int = 30,
    longest: int = 4,
    layout: PartitionConfig | None = None,
    filter_bytes: int = DEFAULT_FILTER_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the exact `count` of each `phrase` that occurs at least `min_count` times in a `lang`.

    A phrase is 1 to `longest` words joined by spaces, and overlapping occurrences are all counted.
    Each language with any words also gets a row for the empty phrase, holding its total word count.

    A null language becomes 'und' and a null text is treated as empty. Texts are not truncated,
    rows are not deduplicated, and empty input returns no rows.

    Args:
        docs: DataFrame with `text` and `lang` columns; other columns are ignored.
        min_count: Frequency threshold for the Misra-Gries summaries.
        longest: Maximum number of words in a phrase.
        layout: Hash partitioning configuration, by default derived from the corpus size.
        filter_bytes: Per-task memory limit for the Bloom filter of candidates. If it is too low,
            some rare n-grams are also counted and then dropped. Does not affect the result.
        chunk_bytes: Approximate amount of text that a task tokenizes at once. Longer texts are read
            in overlapping chunks to bound memory usage. Does not affect the result.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = repartition_to_cores(
        docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), "text")
    )
    if layout is None:
        corpus_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        cores = docs.sparkSession.sparkContext.defaultParallelism
        layout = PartitionConfig.for_mass(
            corpus_bytes * longest // _BYTES_PER_WORD, at_least=cores
        )

    chunk_options = {"longest": longest, "chunk_bytes": chunk_bytes}
    summaries = build_partitioned_summaries(
        texts, partial(_iter_ngram_hashes, **chunk_options), layout
    )
    candidate_filter = broadcast_bloom_filter(
        find_frequent_keys(summaries, min_count, layout), filter_bytes
    )
    count_candidates = partial(
        _count_candidate_ngrams,
        **chunk_options,
        layout=layout,
        survivors=candidate_filter,
    )
    counts = materialize(
        texts.mapInArrow(count_candidates, "lang string, phrase binary, count long")
        .groupBy("lang", F.rtrim(F.col("phrase").cast("string")).alias("phrase"))
        .agg(F.sum("count").alias("count"))
        .filter(f"count >= {min_count:d} OR phrase = ''")
    )
    candidate_filter.destroy()
    return counts


def _slice_phrase(start_expr: str, length_expr: str) -> Column:
    return F.expr(f"array_join(slice(words, {start_expr}, {length_expr}), ' ')")


def _drop_subsumed_phrases(candidates: DataFrame, covered_percent: int) -> DataFrame:
    """Drop candidates when one longer phrase covers at least `covered_percent` of their count."""
    superphrase_counts = (
        candidates.filter("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS size")
        .selectExpr("*", "explode(sequence(1, size(words) - size + 1)) AS first")
        .groupBy("lang", _slice_phrase("first", "size").alias("phrase"))
        .agg(F.max("a").alias("within"))
    )
    is_subsumed = f"100BD * within >= {covered_percent:d}BD * a"
    return candidates.join(superphrase_counts, ["lang", "phrase"], "left").filter(
        f"({is_subsumed}) IS NOT TRUE"
    )


def rank_collocations(
    counts: DataFrame, top: int = 2000, covered_percent: int = 80
) -> DataFrame:
    """Return the `top` multi-word phrases per language from the output of `count_phrases`.

    A phrase that occurs `a` times can be split into two parts that occur `l` and `r` times. Its
    `score` is the Dice coefficient 2a / (l + r) in integer millionths, at the lowest-scoring split
    point, or the first one on ties. `cut` is the number of words before that point. All arithmetic
    is exact. `n` is the total word count of the language.

    A phrase is dropped if a longer phrase containing it occurs at least `covered_percent` as often.
    The rest get a 1-based `rank`, by descending score, descending `a`, then the phrase's UTF-8 bytes.
    """
    phrases = counts.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    splits = (
        _drop_subsumed_phrases(phrases.filter("size(words) > 1"), covered_percent)
        .selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
        .withColumns(
            {
                "head": _slice_phrase("1", "cut"),
                "tail": _slice_phrase("cut + 1", "size(words)"),
            }
        )
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        splits = skew_join(splits, part_counts, ["lang", part_col])
    score_expr = f"({2 * _SCORE_SCALE}BD * a) DIV (CAST(l AS decimal(20)) + r)"
    min_score_splits = splits.groupBy("lang", "phrase", "a").agg(
        F.expr(f"min(struct({score_expr} AS score, cut, l, r)) AS weakest")
    )
    scored = min_score_splits.select("lang", "phrase", "a", "weakest.*")
    top_phrases = top_k(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top, "rank"
    )
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    return top_phrases.join(totals, "lang").selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
        "bigint(cut) AS cut",
    )
