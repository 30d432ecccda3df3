"""Hierarchical multi-length sequence packing for training with several context sizes.

Documents are chunked to the longest context size and hash-partitioned into pools of bounded size.
Within each pool:

1. every piece is assigned to the shortest tier it fits in;
2. tiers are packed from longest to shortest, each sequence taking the longest pieces that fit;
3. remaining space is filled from the shorter tiers, and any final gap by splitting a piece;
4. each tier's sequences are batched into step groups of nearly equal attention cost.
"""

import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.corpus import version
from canvass.llm.tokens import Encoder, extract_merge_ranks, read_vocabulary
from canvass.llm.words import (
    to_binary_array,
    expand_ranges,
    concat_text_bytes,
    iter_text_slices,
)

DEFAULT_LENGTH_TIERS = (256, 512, 1024)

# Bytes of text to tokenize per batch.
_ENCODE_BATCH_BYTES = 2 << 20

# Token ids are serialized to bytes with this dtype.
_TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "doc_id long, version long, start long, doc_tokens long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, tier long, step_group long"
)


class Piece(NamedTuple):
    """A slice of `length` tokens, starting at offset `skip` in the pool's chunk number `chunk`."""

    chunk: int
    skip: int
    length: int


class _LengthBuckets:
    """A pool's unpacked pieces, bucketed by length. A tier is a contiguous range of buckets."""

    def __init__(self, lengths: Sequence[int]):
        self._pieces: dict[int, list[Piece]] = defaultdict(list)
        self._lengths: list[int] = []
        for chunk_idx, length in enumerate(lengths):
            self._put(Piece(chunk_idx, 0, length))

    def longest(self) -> int:
        """Return the length of the longest piece, or 0 if none remain."""
        return self._lengths[-1] if self._lengths else 0

    def take(self, max_length: int) -> Piece:
        """Pop the longest piece that fits, or split the shortest and reinsert its remainder."""
        bucket_idx = max(bisect_right(self._lengths, max_length) - 1, 0)
        piece = self._pieces[self._lengths[bucket_idx]].pop()
        if not self._pieces[piece.length]:
            del self._lengths[bucket_idx]
        if piece.length > max_length:
            self._put(
                Piece(piece.chunk, piece.skip + max_length, piece.length - max_length)
            )
        return piece._replace(length=min(piece.length, max_length))

    def _put(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            insort(self._lengths, piece.length)
        self._pieces[piece.length].append(piece)


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack chunks no longer than the last tier into sequences by tier. At most one is not full."""
    buckets = _LengthBuckets(lengths)
    sequences = {tier: [] for tier in tiers}
    for tier, next_shorter in pairwise([*reversed(tiers), 0]):
        while buckets.longest() > next_shorter:
            sequence, remaining = [], tier
            while remaining and buckets.longest():
                sequence.append(buckets.take(remaining))
                remaining -= sequence[-1].length
            sequences[tier].append(sequence)
    return sequences


def balance_steps(
    sequences: list[list[Piece]], per_step: int
) -> list[list[list[Piece]]]:
    """Group sequences of similar attention cost to avoid stragglers within a training step."""
    by_cost = sorted(
        sequences, key=lambda sequence: -sum(piece.length**2 for piece in sequence)
    )
    return [
        by_cost[start : start + per_step] for start in range(0, len(by_cost), per_step)
    ]


def _tokenize_into_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, end_id: int, longest: int
) -> Iterator[pa.RecordBatch]:
    # Disable parallelism: a task has one core, and each tokenizer thread would keep its own cache.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(*vocabulary.value)
        for row_slice in iter_text_slices(batch["text"], _ENCODE_BATCH_BYTES):
            docs = batch[row_slice]
            encoded = encoder.encode(batch["text"][row_slice])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
            )
            chunk_counts = token_counts // longest + 1
            doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            starts = expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * longest
            doc_tokens = token_counts[doc_indices] + 1
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "version": docs["version"].take(doc_indices),
                    "start": starts,
                    "doc_tokens": doc_tokens,
                    "ids": to_binary_array(
                        token_ids.astype(_TOKEN_ID_DTYPE),
                        np.minimum(doc_tokens - starts, longest),
                    ),
                }
            )


def _pack_pool(
    pool_id: int, chunks: pa.Table, tiers: Sequence[int], step_tokens: int
) -> pa.Table:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("version", "doc_id", "start")]
    )
    token_bytes, offsets = concat_text_bytes(chunks["ids"].combine_chunks())
    token_ids, offsets = (
        token_bytes.view(_TOKEN_ID_DTYPE),
        offsets // _TOKEN_ID_DTYPE.itemsize,
    )
    placements = []
    sequence_id = pool_id << 32
    step_group = pool_id << 32
    for tier, sequences in pack_tiers(np.diff(offsets).tolist(), tiers).items():
        for step in balance_steps(sequences, max(step_tokens // tier, 1)):
            for sequence in step:
                offset = 0
                for piece in sequence:
                    placements.append((*piece, sequence_id, offset, tier, step_group))
                    offset += piece.length
                sequence_id += 1
            step_group += 1

    chunk_indices, chunk_offsets, lengths, *placement_cols = np.array(
        placements
    ).T.copy()
    piece_tokens = [
        token_ids[start : start + length]
        for start, length in zip(offsets[chunk_indices] + chunk_offsets, lengths)
    ]
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(chunk_indices),
            "start": chunks["start"].to_numpy()[chunk_indices] + chunk_offsets,
            "length": lengths,
            "ids": to_binary_array(np.concatenate(piece_tokens), lengths),
            "doc_tokens": chunks["doc_tokens"].take(chunk_indices),
            **dict(
                zip(("sequence_id", "offset", "tier", "step_group"), placement_cols)
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    tiers: Sequence[int] = DEFAULT_LENGTH_TIERS,
    end_id: int = 0,
    step_tokens: int = 16_384,
    pool_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack all tokens into sequences.

    Returns one row per piece: its `length` and token `ids` as little-endian uint32 values; the
    `doc_id`, the document's `doc_tokens` and the piece's `start` within it; the `sequence_id` and
    the piece's `offset` within that sequence; and the sequence's `tier` and `step_group`. Every
    token belongs to exactly one piece, and each pool has at most one sequence shorter than its
    tier. Sequence and group ids are not contiguous.

    The result is independent of row order and partitioning, so task retries are deterministic. A
    null text is treated as empty and yields only `end_id`. Rows with a null or duplicate `doc_id`
    are packed like any other. Among pieces of equal length, the remainder of a split piece is taken
    first, then the others in descending order of text hash, `doc_id` and `start`. Other columns are
    ignored, and empty input produces no pieces.

    Args:
        docs: A DataFrame with `doc_id` and `text` columns.
        tokenizer_file: Local path to a `tokenizers` file; see `tokens.read_vocabulary`.
        tiers: The context sizes.
        end_id: The end-of-document token id.
        step_tokens: Token budget of a step group, which holds sequences of a single tier.
        pool_bytes: Approximate bytes of text per pool. A long document spans multiple pools.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("tiers must be positive context sizes")
    vocabulary_content = read_vocabulary(tokenizer_file)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (vocabulary_content, extract_merge_ranks(vocabulary_content))
    )
    texts = docs.select(F.col("doc_id").cast("long"), version(), "text")
    total_bytes = texts.selectExpr(
        "nvl(sum(nvl(octet_length(text), 0) + 64), 0)"
    ).first()[0]
    chunks = texts.mapInArrow(
        partial(
            _tokenize_into_chunks,
            vocabulary=vocabulary,
            end_id=end_id,
            longest=tiers[-1],
        ),
        _CHUNK_SCHEMA,
    )

    def pack_group(key: tuple[pa.Scalar, ...], pool_chunks: pa.Table) -> pa.Table:
        return _pack_pool(key[0].as_py(), pool_chunks, tiers, step_tokens)

    pool_id = F.pmod(
        F.xxhash64("doc_id", "version", "start"), F.lit(total_bytes // pool_bytes + 1)
    )
    return (
        chunks.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_group, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its `ids`, padded to its tier, and its `piece_lengths`."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    pad_hex = np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()
    padded_parts = F.array_append(
        "parts.ids", F.expr(f"unhex(repeat('{pad_hex}', int(tier - used)))")
    )
    group_cols = ["sequence_id", "tier", "step_group"]
    return (
        pieces.groupBy(*group_cols)
        .agg(sorted_parts, F.sum("length").alias("used"))
        .select(
            *group_cols,
            F.aggregate(
                padded_parts, F.lit(b""), lambda acc, part: F.concat(acc, part)
            ).alias("ids"),
            F.col("parts.length").alias("piece_lengths"),
        )
    )
