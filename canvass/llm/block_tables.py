"""Permuted block tables (Manku, Jain and Das Sarma, 2007) for bucketing similar fingerprints.

The 64 bits are split into `radius` + `key_blocks` blocks. Two fingerprints that differ in at most
`radius` bits match on at least `key_blocks` whole blocks. Each combination of that many blocks has
a table keyed by their bits, which is equivalent to permuting them to the front of a sorted table.
"""

from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.skew import skew_join

BUCKET_KEY_COLS = ["table_no", "key"]


def build_table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return the key bitmask of each table as a signed 64-bit integer."""
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > 64:
        raise ValueError(
            f"64 bits cannot serve radius {radius} with {key_blocks} key blocks"
        )
    boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = (sum(combination) for combination in combinations(block_masks, key_blocks))
    return [mask - (mask >> 63 << 64) for mask in masks]


def assign_tiled_buckets(df: DataFrame, masks: list[int], tile_size: int) -> DataFrame:
    """Explode rows with distinct `fingerprint`s per table, adding `BUCKET_KEY_COLS` and `tile`.

    Each bucket is salted into `tiles` parts of at most roughly `tile_size` rows, so that a skewed
    bucket can be searched in parallel, one pair of tiles at a time.
    """
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks)
    )
    entries = df.select("*", F.posexplode(keys).alias(*BUCKET_KEY_COLS))
    n_tiles = F.ceil(F.count("*") / tile_size).alias("tiles")
    skewed_buckets = entries.groupBy(*BUCKET_KEY_COLS).agg(n_tiles).filter("tiles > 1")
    with_tile_counts = skew_join(
        entries, skewed_buckets, BUCKET_KEY_COLS, "left"
    ).fillna({"tiles": 1})
    return with_tile_counts.withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    )
