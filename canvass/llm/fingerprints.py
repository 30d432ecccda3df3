"""Weighted SimHash fingerprints and near-neighbour search, using only DataFrame operations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.block_tables import (
    BUCKET_KEY_COLS,
    build_table_masks,
    assign_tiled_buckets,
)
from canvass.llm.corpus import version
from canvass.operators.skew import skew_join
from canvass.sources.files import delete_materialized, materialize


def simhash(docs: DataFrame, key_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return `key_cols` and the 64-bit SimHash `fingerprint` of each full `text`.

    A term is a lowercased word paired with the next word, if any. Each occurrence adds its weight
    to the bits set in its hash and subtracts it from the others. The weight is the term's length in
    bytes: long terms are rare, so this favours distinctive terms without making the fingerprint
    depend on the corpus. A fingerprint bit is set if its total is positive.

    A null, empty or blank text has fingerprint 0. The result has one row per distinct text for each
    value of `key_cols`, including null. Different texts with the same or a null id therefore remain
    separate, and duplicate rows count once. Other columns are ignored, and empty input returns no
    rows.
    """
    words = F.array_remove(F.split(F.lower("text"), r"\s+"), "")
    bigrams = "arrays_zip(words, slice(words, 2, size(words)))"
    group_cols = [*(f"key{i}" for i in range(len(key_cols))), "version"]
    terms = (
        docs.select(*key_cols, version(), words)
        .toDF(*group_cols, "words")
        .selectExpr(*group_cols, f"inline_outer({bigrams}) AS (word, next)")
        .selectExpr(
            *group_cols,
            "xxhash64(word, next) AS hash",
            "nvl(octet_length(word), 0) + nvl(octet_length(next), 0) AS weight",
        )
    )
    # Each sum accumulates the weights for two bits, one in each 32-bit half of a long.
    packed_sums = [
        f"sum((shiftright(hash, {bit}) & {1 << 32 | 1}) * weight)" for bit in range(32)
    ]
    bit_weights = [f"({packed} & {0xFFFFFFFF})" for packed in packed_sums]
    bit_weights += [f"shiftright({packed}, 32)" for packed in packed_sums]
    bit_exprs = [
        f"IF(2 * {bit_weight} > sum(weight), shiftleft(1L, {bit}), 0L)"
        for bit, bit_weight in enumerate(bit_weights)
    ]
    fingerprints = terms.groupBy(*group_cols).agg(F.expr(" | ".join(bit_exprs)))
    return fingerprints.drop("version").toDF(*key_cols, "fingerprint")


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / 64


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _build_neighbour_lists(
    distinct_fingerprints: DataFrame, radius: int, key_blocks: int, tile_size: int
) -> DataFrame:
    """Return rows of a `fingerprint` and an array `near` of neighbouring rows.

    A fingerprint may span several rows, but each of its neighbours appears exactly once.
    """
    masks = build_table_masks(radius, key_blocks)
    members = F.collect_list(F.struct(*distinct_fingerprints.columns)).alias("members")
    tiles = (
        assign_tiled_buckets(distinct_fingerprints, masks, tile_size)
        .groupBy(*BUCKET_KEY_COLS, "tile", "tiles")
        .agg(members)
    )
    single_tiles = tiles.filter("tiles = 1 AND size(members) > 1")
    left_tiles = tiles.filter("tiles > 1").selectExpr(
        "*", "explode(sequence(0, tiles - 1)) AS other"
    )
    right_tiles = left_tiles.selectExpr(
        *BUCKET_KEY_COLS, "other AS tile", "tile AS other", "members AS others"
    )
    tile_pairs = single_tiles.selectExpr(
        "table_no", "members", "members AS others"
    ).union(
        left_tiles.join(right_tiles, [*BUCKET_KEY_COLS, "tile", "other"]).select(
            "table_no", "members", "others"
        )
    )

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = candidate["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        first_matching_table = reduce(
            lambda acc, table_no: acc.when(
                diff_bits.bitwiseAND(masks[table_no]) == 0, table_no
            ),
            range(1, len(masks)),
            F.when(diff_bits.bitwiseAND(masks[0]) == 0, 0),
        )
        is_near = (F.bit_count(diff_bits) <= radius) & (diff_bits != 0)
        return is_near & (first_matching_table == F.col("table_no"))

    probes = tile_pairs.select(
        "*", F.explode("members.fingerprint").alias("fingerprint")
    )
    return probes.select(
        "fingerprint", F.filter("others", is_new_neighbour).alias("near")
    )


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, radius: int = 3, key_blocks: int = 2, tile_size: int = 256
) -> DataFrame:
    """Return each pair of distinct fingerprints within `radius` bits once, with its `distance`.

    The smaller value is `fingerprint` and the larger is `other`. Nulls are ignored. `key_blocks`
    and `tile_size` only affect how the work is partitioned; see `block_tables`.
    """
    distinct_fingerprints = fingerprints.select("fingerprint").dropna().distinct()
    neighbour_lists = _build_neighbour_lists(
        distinct_fingerprints, radius, key_blocks, tile_size
    )
    pairs = neighbour_lists.select(
        "fingerprint", F.explode("near.fingerprint").alias("other")
    )
    hamming_distance = distance(F.col("fingerprint"), F.col("other"))
    return pairs.filter("fingerprint < other").withColumn("distance", hamming_distance)


def count_neighbours(
    fingerprints: DataFrame, radius: int = 3, key_blocks: int = 2, tile_size: int = 256
) -> DataFrame:
    """Add neighbour statistics to rows of `doc_id` and `fingerprint`.

    `n_near` counts the other rows within `radius` bits, and `first_near_id` is the smallest
    `doc_id` within that radius, including the row's own. Fingerprints are deduplicated before the
    search, and individual pairs are never materialized. A null fingerprint gets nulls. The new
    columns replace existing columns with the same names. `fingerprints` is read twice, so persist
    it first if it is expensive to compute.
    """
    fingerprint_stats = materialize(
        fingerprints.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    )
    neighbour_stats = _build_neighbour_lists(
        fingerprint_stats, radius, key_blocks, tile_size
    ).selectExpr(
        "fingerprint",
        "aggregate(near.n, 0L, (sum, n) -> sum + n)",
        "array_min(near.first_id)",
    )
    totals = materialize(
        fingerprint_stats.union(neighbour_stats)
        .groupBy("fingerprint")
        .agg((F.sum("n") - 1).alias("n_near"), F.min("first_id").alias("first_near_id"))
    )
    delete_materialized(fingerprint_stats)
    base_df = fingerprints.drop("n_near", "first_near_id")
    keyed_df = base_df.select("fingerprint", F.struct("*").alias("row"))
    joined = skew_join(keyed_df, totals, "fingerprint", "left")
    return joined.select("row.*", "n_near", "first_near_id")
