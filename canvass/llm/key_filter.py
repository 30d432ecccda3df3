"""A blocked Bloom filter of 64-bit keys, built on the cluster and capped in size for broadcasting.

All bits of a key fall in one 64-bit word (Putze, Sanders and Singler, 2007), so building the filter
is an aggregation and probing it is a single lookup. There are no false negatives. The false
positive rate is about 1 in 200 at 16 bits per key and 1 in a million at 1,024. Once the filter
reaches its maximum size, the rate rises with the number of keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.words import mix64
from canvass.sources.files import delete_materialized, materialize

DEFAULT_FILTER_BYTES = 64 << 20


def _get_bit_positions(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and the mask of its four bits within that word."""
    hashes = mix64(keys)
    masks = np.zeros(len(keys), np.uint64)
    for shift in (0, 6, 12, 18):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * np.uint64(n_words) >> 32).view(np.int64), masks


def broadcast_bloom_filter(
    keys: DataFrame, max_bytes: int = DEFAULT_FILTER_BYTES, bits_per_key: int = 16
) -> Broadcast:
    """Build and broadcast a Bloom filter of at most `max_bytes` from the `key` column."""
    materialized_keys = materialize(keys.select("key"))
    n_words = max(
        min(materialized_keys.count() * bits_per_key // 64, max_bytes // 8), 1
    )

    def iter_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = _get_bit_positions(
                batch["key"].to_numpy().view(np.uint64), n_words
            )
            yield pa.record_batch(
                {"word": word_indices.astype(np.int32), "bits": masks.view(np.int64)}
            )

    bit_positions = materialized_keys.mapInArrow(
        iter_bit_positions, "word int, bits long"
    )
    word_masks = (
        bit_positions.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    delete_materialized(materialized_keys)
    bloom_filter = np.zeros(n_words, np.uint64)
    bloom_filter[word_masks["word"].to_numpy()] = (
        word_masks["bits"].to_numpy().view(np.uint64)
    )
    return keys.sparkSession.sparkContext.broadcast(bloom_filter)


def might_contain_keys(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the unsigned `keys` that may be in `bloom_filter`, the broadcast's value."""
    word_indices, masks = _get_bit_positions(keys, len(bloom_filter))
    return bloom_filter[word_indices] & masks == masks
