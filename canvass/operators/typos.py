"""Fuzzy join of ids by edit distance, using deletion neighbourhoods (Bocek et al., 2007).

Two ids within k edits become equal when at most k code points are deleted from each. An equi-join
on these deletion variants yields candidate pairs, and the distance is computed only for those.

Long ids would produce too many variants, but the same property holds for any window at the same
offsets in both ids. Ids are therefore indexed per window, and each is looked up by its most
selective window. This keeps the join efficient even when all ids share a prefix or suffix.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.skew import bloom_semi_join, skew_join, repartition_to_cores
from canvass.sources.files import materialize


def _build_deletion_neighbourhood(
    ids: DataFrame, within: Sequence[str], max_deletions: int, width: int, margin: int
) -> DataFrame:
    """Return a hash (`code`) for every deletion variant of each `window` of each id (`key`).

    Windows that start in an id's last `margin` code points are skipped, except for the first window.
    """
    windows_sql = f"posexplode(regexp_extract_all(id, '(?s).{{0,{width:d}}}', 0)) AS (window, rest)"
    variants = (
        repartition_to_cores(ids)
        .selectExpr(*within, "key", "id", "length(id) AS size")
        .selectExpr(*within, "key", "size", windows_sql, "1 AS at")
        .filter(f"window = 0 OR window * {width:d} < size - {margin:d}")
    )
    # Deletions are applied left to right; deleting one position past the end is a no-op.
    for _ in range(max_deletions):
        variants = variants.withColumn(
            "at", F.expr("explode(sequence(at, length(rest) + 1))")
        )
        variants = variants.withColumn("rest", F.expr("overlay(rest, '', at, 1)"))
    return variants.select(
        "key", "window", F.xxhash64(*within, "window", "rest").alias("code")
    )


def edit_distance_join(
    query_ids: DataFrame,
    reference_ids: DataFrame,
    max_distance: int = 2,
    within: Sequence[str] = (),
    width: int = 16,
) -> DataFrame:
    """Return every (`typed_id`, `match_id`) pair whose `distance` is at most `max_distance`.

    The Levenshtein distance counts insertions, deletions and substitutions of code points. Null ids
    are ignored, and both inputs are deduplicated.

    Args:
        query_ids: The ids to look up, in the column `id`. Pass the smaller table here: its variants
            form a Bloom filter that prunes the reference variants before the shuffle.
        reference_ids: The ids to match against, in the column `id`.
        max_distance: The maximum edit distance.
        within: Additional equi-join keys, which must be present and non-null in both tables.
        width: The window size in code points. It does not affect the result.
    """

    def deduplicate_and_add_key(ids: DataFrame) -> DataFrame:
        distinct_ids = ids.filter("id IS NOT NULL").select(*within, "id").distinct()
        return materialize(distinct_ids.withColumn("key", F.xxhash64(*within, "id")))

    query_ids = deduplicate_and_add_key(query_ids)
    reference_ids = deduplicate_and_add_key(reference_ids)
    probes = materialize(
        _build_deletion_neighbourhood(
            query_ids, within, max_distance, width, max_distance
        ).distinct()
    )
    reference_variants = _build_deletion_neighbourhood(
        reference_ids, within, max_distance, width, 0
    ).drop("window")
    index = materialize(
        bloom_semi_join(reference_variants, probes, "code")
        .distinct()
        .toDF("match", "code")
    )

    best_windows = (
        skew_join(probes, index.groupBy("code").count(), "code", "left")
        .groupBy("key", "window")
        .agg(F.expr("nvl(sum(count), 0) AS n_met"))
        .groupBy("key")
        .agg(F.expr("min(struct(n_met, window)).window AS window"))
    )
    candidate_pairs = (
        probes.join(best_windows, ["key", "window"])
        .join(index, "code")
        .select("key", "match")
    )
    return (
        candidate_pairs.distinct()
        .join(query_ids.withColumnRenamed("id", "typed_id"), "key")
        .join(reference_ids.toDF(*within, "match_id", "match"), [*within, "match"])
        .withColumn("distance", F.levenshtein("typed_id", "match_id", max_distance))
        .filter("distance >= 0")
        .select(*within, "typed_id", "match_id", "distance")
    )
