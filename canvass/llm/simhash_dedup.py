"""Near-duplicate detection with SimHash (Charikar, 2002) and bit-sliced comparison.

Documents with identical fingerprints are grouped first. Distinct fingerprints are then bucketed by
`block_tables` and compared by `bit_slices`. Each task emits a spanning forest instead of all its
matching pairs, and the connected components of those forests are the near-duplicate groups.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from canvass.llm.bit_slices import find_pairs_within_radius
from canvass.llm.block_tables import (
    BUCKET_KEY_COLS,
    build_table_masks,
    assign_tiled_buckets,
)
from canvass.llm.corpus import DOCUMENT_KEY_COLS, version
from canvass.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    expand_ranges,
    make_text_udf,
)
from canvass.operators.components import find_component_roots
from canvass.operators.skew import bloom_semi_join, skew_join
from canvass.sources.files import delete_materialized, materialize

_HASH_SEED = 42


def _simhash(texts: pa.Array, shingle: int) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts))
    joined_words, offsets = words.spaced()
    shingle_lengths = np.minimum(words.counts, shingle)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    first_words = expand_ranges(words.firsts[:-1], shingle_counts)
    ends = offsets[first_words + np.repeat(shingle_lengths, shingle_counts)] - 1
    bounds = zip(offsets[first_words].tolist(), ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(joined_words[start:end], _HASH_SEED) for start, end in bounds],
        np.uint64,
    )

    # Count two bit positions per pass, using the low and high halves of a 64-bit integer.
    bit_counts = np.zeros((len(texts), 64), np.int64)
    non_empty = np.flatnonzero(shingle_counts)
    starts = sizes_to_offsets(shingle_counts)[non_empty]
    for bit in range(32):
        packed_counts = np.add.reduceat(hashes >> bit & np.uint64(1 << 32 | 1), starts)
        bit_counts[non_empty, bit], bit_counts[non_empty, bit + 32] = (
            packed_counts & 0xFFFFFFFF,
            packed_counts >> 32,
        )
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges (`left`, `right`) and return the updated root (lowest connected node) per node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _link_cells(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in find_pairs_within_radius(
            members, np.repeat(sizes_to_offsets(sizes)[1:], sizes), radius
        ):
            roots = _union_components(roots, node_indices[left], node_indices[right])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "root": nodes[roots[non_roots]]}
        )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, key_blocks: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Return edges (`node`, `root`) that connect distinct `fingerprint`s within `radius` bits.

    The edges have the same connected components as the full set of matching pairs. Comparisons run
    per cell: a single-tile bucket is one cell, and a larger bucket has one cell per pair of tiles.
    """
    tiled = assign_tiled_buckets(
        fingerprints, build_table_masks(radius, key_blocks), tile_size
    )
    cells = (
        tiled.selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .filter("other != tile OR tiles = 1")
        .groupBy(
            *BUCKET_KEY_COLS, F.least("tile", "other"), F.greatest("tile", "other")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    candidate_cells = cells.select("members").filter("size(members) > 1")
    return candidate_cells.mapInArrow(
        partial(_link_cells, radius=radius), "node long, root long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 4,
    radius: int = 4,
    key_blocks: int = 2,
    tile_size: int = 2048,
) -> DataFrame:
    """Return the `doc_id`, `version`, `fingerprint` and near-duplicate group of each input row.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the full text's
    shingles, so ties give 0. Words are split on ASCII whitespace, with A to Z lowercased. A text
    shorter than `shingle` words is a single shingle; null or wordless text has fingerprint 0.

    `component_id` is the smallest `doc_id` reachable through fingerprints within `radius` bits, and
    `leads` flags the group's representative row and its exact duplicates. A row with a null
    `doc_id` is grouped like any other, but is the representative only if all ids in its group are
    null.

    Args:
        docs: DataFrame with `doc_id` and `text` columns; other columns are ignored.
        shingle: Number of words per shingle.
        radius: Maximum Hamming distance between linked fingerprints.
        key_blocks: Higher values give more tables with smaller buckets. Does not affect the result.
        tile_size: About half the maximum fingerprints per cell. Does not affect the result.
    """
    simhash_udf = make_text_udf(partial(_simhash, shingle=shingle), "long")
    fingerprints = materialize(
        docs.select("doc_id", version(), simhash_udf("text").alias("fingerprint"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY_COLS)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    edges = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), radius, key_blocks, tile_size
    )
    roots = find_component_roots(edges).toDF("fingerprint", "root")

    components = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_leaders = components.groupBy("root").agg(F.min("leader").alias("leader"))
    fingerprint_leaders = materialize(
        skew_join(components.drop("leader"), component_leaders, "root").drop("root")
    )
    delete_materialized(distinct_fingerprints)
    return skew_join(fingerprints, fingerprint_leaders, "fingerprint").select(
        *DOCUMENT_KEY_COLS,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    Only the keys of non-representative rows and exact duplicates (same id and text) are joined back
    to the documents.
    """
    groups = near_duplicate_groups(docs, shingle, radius)
    key_counts = groups.groupBy(
        F.struct(*DOCUMENT_KEY_COLS).alias("document"), "leads"
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    keyed_docs = docs.select(
        F.struct("doc_id", version()).alias("document"), F.struct("*").alias("row")
    )
    # Rows with the same id and text all have `leads` set, so break ties on the other columns.
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    duplicate_leaders = duplicate_keys.filter("leads")
    ranked = bloom_semi_join(keyed_docs, duplicate_leaders, "document").withColumn(
        "repeat", row_number
    )
    deduplicated = (
        ranked.filter("repeat = 1")
        .drop("repeat")
        .join(duplicate_leaders, "document", "left_semi")
    )
    return (
        keyed_docs.join(duplicate_keys, "document", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )
