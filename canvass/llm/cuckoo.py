"""A table of small cuckoo filters (Fan et al., 2014) for set membership tests with deletion.

Each row is one `shard` with its `buckets`. A bucket is a 64-bit integer that packs four 16-bit tags
(key fingerprints), where 0 marks an empty slot. A key's tag is stored in one of two buckets, each
of which can be derived from the other and the tag. Filters are updated in executor tasks and probed
in a join condition.
"""

from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_SCHEMA = "shard long, buckets array<long>, overflowed boolean"

_BUCKETS, _SLOTS = 256, 4

# Target keys per shard. A filter is full at about 970 keys, and shard sizes vary by a few dozen.
SHARD_CAPACITY = 700

# Maximum evictions before an insertion fails, and the odd multiplier used to hash a tag.
_MAX_KICKS = 500
_TAG_HASH_MULTIPLIER = 40503


def create_empty_filters(spark: SparkSession) -> DataFrame:
    """Return an empty filter table."""
    return spark.createDataFrame([], FILTER_SCHEMA).limit(0)


def _locate_key(key: Column, shards: int) -> tuple[Column, Column, Column]:
    """Return the shard, primary bucket and tag of a key."""
    shard, bucket, tag = (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(modulus))
        for seed, modulus in enumerate((shards, _BUCKETS, 0xFFFF))
    )
    return shard, bucket, tag + 1


def _get_alternate_bucket(bucket: int, tag: int) -> int:
    return bucket ^ (tag * _TAG_HASH_MULTIPLIER >> 8) % _BUCKETS


def _insert_tag(table: list[list[int]], bucket: int, tag: int, rng: Random) -> bool:
    if 0 not in table[bucket]:
        bucket = _get_alternate_bucket(bucket, tag)
    for _ in range(_MAX_KICKS):
        slots = table[bucket]
        slot = slots.index(0) if 0 in slots else rng.randrange(_SLOTS)
        slots[slot], tag = tag, slots[slot]
        if not tag:
            return True
        bucket = _get_alternate_bucket(bucket, tag)
    return False


def _delete_tag(table: list[list[int]], bucket: int, tag: int) -> None:
    for slots in (table[bucket], table[_get_alternate_bucket(bucket, tag)]):
        if tag in slots:
            slots[slots.index(tag)] = 0
            return


def _update_shard(stored: pa.Table, changes: pa.Table) -> pa.Table:
    buckets = stored["buckets"][0].as_py() if stored.num_rows else [0] * _BUCKETS
    overflowed = bool(stored.num_rows) and stored["overflowed"][0].as_py()
    table = np.array(buckets, "<i8").view("<u2").reshape(_BUCKETS, _SLOTS).tolist()
    rng = Random(0)
    columns = (changes[name].to_pylist() for name in ("present", "bucket", "tag"))
    for present, bucket, tag in sorted(zip(*columns)):
        if not present:
            _delete_tag(table, bucket, tag)
        elif not overflowed:
            overflowed = not _insert_tag(table, bucket, tag, rng)
    buckets = np.array(table, "<u2").view("<i8").ravel()
    return pa.table(
        {
            "shard": changes["shard"][:1],
            "buckets": [buckets],
            "overflowed": [overflowed],
        }
    )


def apply_filter_changes(
    filters: DataFrame, changes: DataFrame, shards: int
) -> DataFrame:
    """Apply inserts and deletes to the filters and return the updated shards.

    Each `key` in `changes` is inserted if `present` is true and deleted otherwise. Only delete keys
    that were previously inserted. A shard that runs out of space is marked `overflowed` and matches
    every key from then on, so there are no false negatives.
    """
    hashed = changes.select(*_locate_key(F.col("key"), shards), "present")
    hashed = hashed.toDF("shard", "bucket", "tag", "present")
    affected = filters.join(hashed.select("shard"), "shard", "left_semi").groupBy(
        "shard"
    )
    return affected.cogroup(hashed.groupBy("shard")).applyInArrow(
        _update_shard, FILTER_SCHEMA
    )


def might_contain(df: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Return rows whose `key` may be in the filters (false positive rate about 1 in 10,000)."""
    shard, bucket, tag = _locate_key(df["key"], shards)
    alt_bucket = bucket.bitwiseXOR(
        F.shiftright(tag * _TAG_HASH_MULTIPLIER, 8) % _BUCKETS
    )
    stored_tags = [
        F.shiftright(filters["buckets"][bucket_idx.cast("int")], 16 * slot).bitwiseAND(
            0xFFFF
        )
        for bucket_idx in (bucket, alt_bucket)
        for slot in range(_SLOTS)
    ]
    is_match = filters["overflowed"] | tag.isin(*stored_tags)
    return df.join(filters, (shard == filters["shard"]) & is_match, "left_semi")
