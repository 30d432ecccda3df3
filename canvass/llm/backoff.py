"""Leave-one-out stupid-backoff scoring (Brants et al., 2007) of each document against the corpus.

The score of a word is count(n-gram ending in it) / count(that n-gram's prefix), for the longest
observed n-gram, multiplied by a fixed factor for each backoff step.

Documents are batched into blocks, and each block is exploded into its distinct n-grams, so even a
very frequent n-gram yields only one row per block. Spark hash-partitions the n-grams. Each hash
bucket is aggregated into a count table, which is joined back to the exploded n-grams, and each
block then sums the scores of its documents. To keep shuffles small, the n-grams of each
(block, bucket) pair are packed into the binary columns of a single row, called a page.

The fan-out per block is capped, or the page count would grow quadratically with the corpus. When
more buckets are needed, intermediate aggregation groups (hubs) merge the pages of many blocks,
split them further as if they were blocks themselves, and return the counts along the same path.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.words import (
    IS_ALPHANUMERIC_BYTE,
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    gram_hashes,
    expand_ranges,
    concat_text_bytes,
    iter_text_slices,
)
from canvass.sources.files import delete_materialized, materialize

_BLOCK_SCHEMA = "doc_ids array<long>, sizes array<long>, n_words long, words binary"
_NGRAM_SCHEMA = "bucket int, block long, grams binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "block long, bucket int, size long, counts binary"
_SCORE_SCHEMA = "doc_id long, n_words long, log_score double, matches array<long>"

# Target number of hash buckets per task.
_BUCKETS_PER_TASK = 3


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, containing the compressed word hashes of its documents."""
    for batch in batches:
        for block in (
            batch[rows] for rows in iter_text_slices(batch["text"], block_bytes)
        ):
            texts = pc.ascii_lower(block["text"])
            hashes = []
            sizes = []
            for rows in iter_text_slices(texts):
                words = TokenizedTexts(texts[rows], IS_ALPHANUMERIC_BYTE)
                hashes.append(words.hashes())
                sizes.append(words.counts)
            hashes = np.concatenate(hashes)
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(block["doc_id"], [len(block)]),
                    "sizes": [np.concatenate(sizes)],
                    "n_words": [len(hashes)],
                    "words": [pa.compress(hashes.tobytes(), "zstd", asbytes=True)],
                }
            )


class _DocumentBlock:
    """A decoded block: each word's position in its document (`places`) and the n-grams it ends."""

    def __init__(self, row: pa.RecordBatch | pa.Table, order: int):
        self.sizes = row["sizes"][0].values.to_numpy()
        self.places = expand_ranges(np.zeros_like(self.sizes), self.sizes)
        buffer = pa.decompress(
            row["words"][0].as_buffer(), 8 * len(self.places), "zstd"
        )
        word_hashes = np.frombuffer(buffer, np.uint64)
        self._grams = np.zeros((order, len(word_hashes)), np.uint64)
        for context_len in range(order):
            self._grams[context_len, context_len:] = gram_hashes(
                word_hashes, context_len + 1
            )
        self._whole = self.places >= np.arange(order)[:, None]

    def grams(self, wanted: range, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat (order, word) indices and hashes of the n-grams in `wanted` buckets."""
        low, high = (
            -(-(bound << 32) // buckets) << 32 for bound in (wanted.start, wanted.stop)
        )
        indices = np.flatnonzero(
            self._whole & (self._grams >= low) & (self._grams <= high - 1)
        )
        return indices, self._grams.ravel()[indices]


def _assign_buckets(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to one of `buckets` equal-width ranges."""
    return ((grams >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def _pack_pages(
    block: pa.Scalar, grams: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.Table:
    """Pack a block's sorted n-grams and their counts into one row per non-empty bucket."""
    bucket_ids, sizes = np.unique(_assign_buckets(grams, buckets), return_counts=True)
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int32),
            "block": pa.repeat(block, len(bucket_ids)),
            "grams": to_binary_array(grams, sizes),
            "counts": to_binary_array(counts, sizes),
        }
    )


def _explode_ngram_counts(
    batches: Iterator[pa.RecordBatch], order: int, buckets: int, wanted: range
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted distinct n-grams and their counts for each block and `wanted` bucket."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        grams, counts = np.unique(
            _DocumentBlock(row, order).grams(wanted, buckets)[1], return_counts=True
        )
        yield from _pack_pages(
            row["block"][0], grams, counts.astype(np.int32), buckets
        ).to_batches()


def _unpack_pages(pages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-grams, their counts (int32, or int64 from a hub) and each page's length."""
    grams, offsets = concat_text_bytes(pages["grams"].combine_chunks())
    counts, _ = concat_text_bytes(pages["counts"].combine_chunks())
    itemsize = 8 * len(counts) // len(grams)
    return grams.view(np.uint64), counts.view(f"i{itemsize}"), np.diff(offsets) // 8


def _decompress_counts(lookup_results: pa.Table) -> np.ndarray:
    """Decompress the counts looked up for one block, in the order of its n-grams."""
    pages = lookup_results.sort_by("bucket")
    codec = pa.Codec("zstd")
    parts = map(
        codec.decompress, pages["counts"].to_pylist(), pages["size"].to_pylist()
    )
    return np.frombuffer(b"".join(parts), np.int64)


def _merge_hub_counts(pages: pa.Table, buckets: int) -> pa.Table:
    grams, counts, _ = _unpack_pages(pages)
    unique_grams, inverse = np.unique(grams, return_inverse=True)
    return _pack_pages(
        pages["hub"][0],
        unique_grams,
        np.bincount(inverse, counts).astype(np.int64),
        buckets,
    )


def _count_in_other_blocks(pages: pa.Table, beyond: pa.Table | None) -> pa.Table:
    """Return compressed counts of each block's n-grams in the other blocks and hubs (`beyond`)."""
    grams, counts, sizes = _unpack_pages(pages)
    exploded = pa.table({"gram": grams, "n": counts, "row": np.arange(len(grams))})
    by_gram = exploded.group_by("gram", use_threads=False)
    count_table = by_gram.aggregate([("n", "sum"), ("n", "count")])
    shared = count_table.filter(pc.greater(count_table["n_count"], 1)).select(
        ["gram", "n_sum"]
    )
    joined = exploded.join(shared, "gram", join_type="inner", use_threads=False)

    other_counts = np.zeros(len(grams), np.int64)
    codec = pa.Codec("zstd")
    other_counts[joined["row"].to_numpy()] = pc.subtract(
        joined["n_sum"], joined["n"]
    ).to_numpy()
    if beyond is not None:
        other_counts += _decompress_counts(beyond)[
            np.unique(grams, return_inverse=True)[1]
        ]
    parts = np.split(other_counts, np.cumsum(sizes)[:-1])
    return pa.table(
        {
            "block": pages["block"],
            "bucket": pages["bucket"],
            "size": sizes * other_counts.itemsize,
            "counts": [codec.compress(part.data, asbytes=True) for part in parts],
        }
    )


def _look_up(
    pages: DataFrame, buckets: int, splits: list[int], tasks: int
) -> DataFrame:
    """Apply `_count_in_other_blocks` per bucket, with one hub level for each factor in `splits`."""
    if not splits:
        by_bucket = pages.repartition(tasks, "bucket").groupBy("bucket")
        return materialize(
            by_bucket.applyInArrow(
                lambda group: _count_in_other_blocks(group, None), _LOOKUP_RESULT_SCHEMA
            )
        )
    n_hubs = prod(splits)
    next_buckets = buckets * splits[0]
    hub_id = F.expr(f"bucket * {n_hubs}L + pmod(xxhash64(block), {n_hubs})")
    by_hub = pages.withColumn("hub", hub_id).repartition(tasks, "hub").groupBy("hub")
    merged = by_hub.applyInArrow(
        lambda group: _merge_hub_counts(group, next_buckets), _NGRAM_SCHEMA
    )
    other_hub_counts = _look_up(merged, next_buckets, splits[1:], tasks)
    result = materialize(
        by_hub.cogroup(other_hub_counts.groupBy("block")).applyInArrow(
            _count_in_other_blocks, _LOOKUP_RESULT_SCHEMA
        )
    )
    delete_materialized(other_hub_counts)
    return result


def _plan_fan_out(buckets: int, fan_out: int) -> list[int]:
    """Return the fewest factors, each at most `fan_out`, whose product is at least `buckets`."""
    if buckets <= fan_out:
        return [buckets]
    remaining_factors = _plan_fan_out(-(-buckets // fan_out), fan_out)
    return [-(-buckets // prod(remaining_factors)), *remaining_factors]


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def _count_in_other_documents(
    grams: np.ndarray, doc_indices: np.ndarray, lookup_results: pa.Table
) -> np.ndarray:
    """Count a block's n-grams in all other documents. Input must be sorted by hash and document."""
    is_new_gram = np.diff(grams, prepend=~grams[:1]) != 0
    block_counts = _run_lengths(is_new_gram)
    doc_counts = _run_lengths(is_new_gram | (doc_indices != np.roll(doc_indices, 1)))
    corpus_counts = block_counts + _decompress_counts(lookup_results)
    return np.repeat(corpus_counts, block_counts) - np.repeat(doc_counts, doc_counts)


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort, sped up by presorting the high bits packed with the indices."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    order = (keys & index_mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def _score(
    row: pa.Table,
    lookup_results: pa.Table,
    order: int,
    passes: list[range],
    alpha: float,
) -> pa.Table:
    block = _DocumentBlock(row, order)
    n_docs = len(row["sizes"][0])
    buckets = passes[-1].stop
    doc_indices = np.repeat(np.arange(n_docs), block.sizes)
    counts = np.zeros((order, len(doc_indices)), np.int64)
    for bucket_range in passes:
        flat_indices, grams = block.grams(bucket_range, buckets)
        hash_order = _stable_argsort(grams)
        bucket_ids = lookup_results["bucket"].to_numpy()
        pages = lookup_results.filter(
            (bucket_ids >= bucket_range.start) & (bucket_ids < bucket_range.stop)
        )
        gram_doc_indices = doc_indices.take(flat_indices, mode="wrap")[hash_order]
        other_counts = _count_in_other_documents(
            grams[hash_order], gram_doc_indices, pages
        )
        counts.ravel()[flat_indices[hash_order]] = other_counts

    context_counts = row["corpus_words"][0].as_py() - block.sizes[doc_indices]
    score = 1 / (context_counts + 1)
    matched_order = np.zeros(len(doc_indices), np.int64)
    for n, count in enumerate(counts, start=1):
        seen = np.flatnonzero((count > 0) & (context_counts > 0))
        score[seen], matched_order[seen] = count[seen] / context_counts[seen], n
        context_counts = np.roll(count, 1)
    backoff_steps = np.minimum(block.places + 1, order) - matched_order
    log_scores = np.log(score) + backoff_steps * np.log(alpha)
    matches = np.bincount(
        doc_indices * (order + 1) + matched_order, minlength=n_docs * (order + 1)
    )
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "n_words": block.sizes,
            "log_score": np.bincount(doc_indices, log_scores, n_docs).astype(float),
            "matches": to_list_array(matches, np.full(n_docs, order + 1)),
        }
    )


def score_by_backoff(
    docs: DataFrame,
    order: int = 3,
    alpha: float = 0.4,
    passes: int = 3,
    block_bytes: int = 4 << 20,
    task_grams: int = 1_000_000,
    fan_out: int = 1024,
) -> DataFrame:
    """Score the full `text` of each row using the n-gram counts of all other rows.

    Returns one row per input row with `doc_id`; `score`, the mean natural log of the word scores,
    which is comparable across document lengths; `n_words`; `log_score`, the sum of those logs;
    `perplexity`, which is exp(-score); and `matches`, the number of words that were unseen, scored
    as a unigram, as a bigram and so on. A document's own counts are excluded, since otherwise it
    would never back off. An unseen word takes one more backoff step, to 1 / (other words + 1).
    N-grams do not cross document boundaries and are identified by 64-bit hashes.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null
    text, or one with no words, has `log_score` 0 and a null `score` and `perplexity`. Each row is a
    separate document regardless of `doc_id`, so duplicate rows contribute to each other's counts.
    Other columns are ignored, and empty input returns no rows.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        order: Maximum n-gram length.
        alpha: Factor applied for each backoff step.
        passes: Number of sequential passes used to count the hashes and then to score the blocks.
            Divides the disk space needed for shuffles. Does not affect the result.
        block_bytes: Approximate text size per block. Does not affect the result.
        task_grams: Approximate maximum number of n-grams per task. Does not affect the result.
        fan_out: Maximum number of splits per block or hub at each level. Does not affect the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    raw_blocks = texts.mapInArrow(
        partial(_build_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    # Score all blocks of a file in the same pass, so that the other passes can skip that file.
    blocks_with_pass = raw_blocks.withColumn("turn", F.spark_partition_id() % passes)
    block_id = F.monotonically_increasing_id() * passes + F.col("turn")
    blocks = materialize(blocks_with_pass.withColumn("block", block_id))
    n_words = blocks.selectExpr("nvl(sum(n_words), 0)").first()[0]
    spark = docs.sparkSession
    tasks = max(
        order * n_words // (passes * task_grams), spark.sparkContext.defaultParallelism
    )
    buckets_per_pass, *splits = _plan_fan_out(tasks * _BUCKETS_PER_TASK, fan_out)
    bucket_ranges = [
        range(i * buckets_per_pass, (i + 1) * buckets_per_pass) for i in range(passes)
    ]

    lookup_dfs = []
    for bucket_range in bucket_ranges:
        explode = partial(
            _explode_ngram_counts,
            order=order,
            buckets=passes * buckets_per_pass,
            wanted=bucket_range,
        )
        lookup_dfs.append(
            _look_up(
                blocks.mapInArrow(explode, _NGRAM_SCHEMA),
                passes * buckets_per_pass,
                splits,
                tasks,
            )
        )

    def score_block(row: pa.Table, lookup_results: pa.Table) -> pa.Table:
        return _score(row, lookup_results, order, bucket_ranges, alpha)

    blocks_with_total = blocks.withColumn("corpus_words", F.lit(n_words))
    score_dfs = []
    for pass_index in range(passes):
        by_block = blocks_with_total.filter(F.col("turn") == pass_index).groupBy(
            "block"
        )
        pages = reduce(DataFrame.union, lookup_dfs).filter(
            F.col("block") % passes == pass_index
        )
        score_dfs.append(
            materialize(
                by_block.cogroup(pages.groupBy("block")).applyInArrow(
                    score_block, _SCORE_SCHEMA
                )
            )
        )
    delete_materialized(blocks, *lookup_dfs)
    return reduce(DataFrame.union, score_dfs).selectExpr(
        "doc_id",
        "try_divide(log_score, n_words) AS score",
        "n_words",
        "log_score",
        "exp(-try_divide(log_score, n_words)) AS perplexity",
        "matches",
    )
