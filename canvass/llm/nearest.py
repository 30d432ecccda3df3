"""Batch approximate nearest neighbor search over a `VectorIndex`, and recall measurement.

A query probes the inverted lists whose centroid distance is within a ratio of its distance to the
nearest centroids. It therefore probes few lists where the data is clustered and many where it is
not. The ratio is calibrated by brute-force search on a sample of the queries.

The lists are concatenated and split into equal-sized shards, so a long list spans several shards.
A query is shuffled once to each shard it needs. Hot shards are replicated for each block of
queries, which bounds the number of both postings and queries per task.

Results have `query_id`, a one-based `rank`, `vec_id` and `score`: the double-precision inner
product of the original vectors, in descending order, with ties broken by the smaller id. A query
never matches its own id. Invalid rows (see `vector_index`) and searches of an empty index return no
results. Duplicate rows count once. Distinct vectors that share an id are treated as separate
queries and candidates.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.centroids import ANCHOR_RANK, distance, search_graph
from canvass.llm.vector_index import (
    MAX_BLOCK_CELLS,
    Batches,
    VectorIndex,
    to_matrix,
    split_batches,
    deduplicate_vectors,
    project_onto_sphere,
)
from canvass.llm.words import to_list_array, expand_ranges
from canvass.operators.ordered import top_k
from canvass.operators.skew import skew_join, repartition_to_cores
from canvass.sources.files import delete_materialized, materialize

# Minimum number of lists a query probes, which is also the beam width of its graph search.
_MIN_PROBED_LISTS = 8

# Minimum number of shards per core, even if the index would fit in fewer.
_SHARDS_PER_CORE = 3

_MATCH_SCHEMA = "query long, key long, first_id long, score double"


def _find_top_k_pairs(
    queries: pa.Table, candidates: pa.Table, blocks: Iterable[tuple], dim: int, k: int
) -> pa.Table:
    """Return each query's top `k` candidates, comparing only the rows paired in `blocks`."""
    query_matrix, candidate_matrix = (
        to_matrix(table["embedding"], dim) for table in (queries, candidates)
    )
    ids = candidates["first_id"].to_numpy()
    min_scores = np.full(len(query_matrix), -np.inf)
    _, first_indices, inverse = np.unique(
        candidates["key"], return_index=True, return_inverse=True
    )

    def prune_to_top_k(matches: list[tuple]) -> tuple:
        rows, columns, scores = map(np.concatenate, zip(*matches))
        unique_indices = np.unique(rows * len(candidates) + columns, return_index=True)[
            1
        ]
        order = unique_indices[
            np.lexsort(
                (
                    ids[columns[unique_indices]],
                    -scores[unique_indices],
                    rows[unique_indices],
                )
            )
        ]
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        kth_indices = order[ranks == k - 1]
        top_indices = order[ranks < k]
        min_scores[rows[kth_indices]] = scores[kth_indices]
        return rows[top_indices], columns[top_indices], scores[top_indices]

    matches, n_pending = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], 0
    for block_rows, columns in blocks:
        for rows in np.array_split(
            block_rows, len(block_rows) * len(columns) // MAX_BLOCK_CELLS + 1
        ):
            scores = query_matrix[rows] @ candidate_matrix[columns].T
            if len(columns) > k and (is_unset := np.isinf(min_scores[rows])).any():
                min_scores[rows[is_unset]] = np.partition(scores[is_unset], -k)[:, -k]
            hit_rows, hit_columns = np.nonzero(scores >= min_scores[rows, None])
            matches.append(
                (
                    rows[hit_rows],
                    first_indices[inverse[columns[hit_columns]]],
                    scores[hit_rows, hit_columns],
                )
            )
            if (n_pending := n_pending + len(hit_rows)) > 2 * k * len(query_matrix):
                matches, n_pending = [prune_to_top_k(matches)], 0

    # Recompute with a fixed summation order so a pair's score is the same wherever it was found.
    rows, columns, _ = prune_to_top_k(matches)
    scores = sum(
        query_matrix[rows, i] * candidate_matrix[columns, i] for i in range(dim)
    )
    keys = {"query": queries["key"].take(rows), "key": candidates["key"].take(columns)}
    return pa.table({**keys, "first_id": ids[columns], "score": scores})


def _expand_to_id_results(
    matches: DataFrame, query_ids: DataFrame, index: VectorIndex, k: int
) -> DataFrame:
    """Expand matches between deduplicated vectors into each query's top `k` ids and their `key`."""
    top_vectors = top_k(matches, ["query"], [F.desc("score"), "first_id"], k + 1).drop(
        "pos"
    )
    lowest_ids = top_k(index.members, ["key"], ["vec_id"], k + 1).drop("pos")
    sorted_hits_sql = (
        "sort_array(collect_list(struct(-score AS worse, vec_id, score, key)))"
    )
    hits_per_query = (
        skew_join(top_vectors, lowest_ids, "key")
        .groupBy("query")
        .agg(F.expr(f"slice({sorted_hits_sql}, 1, {k + 1:d}) AS best"))
    )
    non_self_hits_sql = f"slice(filter(best, hit -> hit.vec_id != query_id), 1, {k:d})"
    return (
        skew_join(
            query_ids.selectExpr("key AS query", "vec_id AS query_id"),
            hits_per_query,
            "query",
        )
        .selectExpr(
            "query", "query_id", f"posexplode({non_self_hits_sql}) AS (place, hit)"
        )
        .selectExpr(
            "query_id",
            "place + 1 AS rank",
            "hit.vec_id",
            "hit.score",
            "query",
            "hit.key",
        )
    )


def _brute_force_sample(
    index: VectorIndex,
    query_vectors: DataFrame,
    query_ids: DataFrame,
    k: int,
    sample_size: int,
) -> tuple[pa.Table, DataFrame]:
    """Sample up to `sample_size` queries by id hash and return them with their exact results."""
    sampled_ids = (
        query_ids.orderBy(F.xxhash64(F.lit(sample_size), "vec_id"), "key")
        .limit(sample_size)
        .toArrow()
    )
    query_ids = query_ids.sparkSession.createDataFrame(sampled_ids)
    is_sampled = F.col("key").isin(sampled_ids["key"].to_pylist())
    sample = query_vectors.filter(is_sampled).select("key", "embedding").toArrow()
    dim = index.width

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, dim):
            all_pairs = [(np.arange(len(sample)), np.arange(len(batch)))]
            yield from _find_top_k_pairs(
                sample, pa.table(batch), all_pairs, dim, k + 1
            ).to_batches()

    return sample, _expand_to_id_results(
        index.vectors.mapInArrow(score_batches, _MATCH_SCHEMA), query_ids, index, k
    )


def _calibrate_ratio(
    index: VectorIndex, sample: pa.Table, ground_truth: DataFrame, recall: float
) -> float:
    """Return the smallest distance ratio at which the sampled queries reach the target `recall`."""
    neighbor_postings = ground_truth.join(index.postings.select("key", "list"), "key")
    neighbors = (
        neighbor_postings.groupBy("query", "query_id", "rank")
        .agg(F.collect_list("list"))
        .collect()
    )
    ratios, centroids = {}, index.graph.centroids
    for key, point in zip(
        sample["key"].to_pylist(), project_onto_sphere(sample["embedding"], index.width)
    ):
        distances = distance(centroids @ point)
        nearest = np.sort(distances)[:_MIN_PROBED_LISTS]
        for _, *result_key, list_ids in (row for row in neighbors if row.query == key):
            min_distance = distances[list_ids].min()
            ratios[key, *result_key] = (
                min_distance / nearest[:ANCHOR_RANK][-1]
                if min_distance > nearest[-1]
                else 1
            )
    return float(np.quantile([1, *ratios.values()], recall, method="higher"))


def _route(
    batches: Batches, shared: Broadcast, beam: int, ratio: float, shard_size: int
) -> Batches:
    """Emit one row per query and `shard` that contains part of the `lists` the query probes."""
    centroids, links, list_offsets = shared.value
    dim = centroids.shape[1] - 1
    n_shards = list_offsets[-1] // shard_size + 1
    for batch in split_batches(batches, 4 * len(centroids) + dim):
        points = project_onto_sphere(batch["embedding"], dim)
        probe_counts, list_ids, _ = search_graph(centroids, links, points, beam, ratio)
        first_shards = list_offsets[list_ids] // shard_size
        shard_counts = (list_offsets[list_ids + 1] - 1) // shard_size - first_shards + 1
        rows = np.repeat(np.repeat(np.arange(len(batch)), probe_counts), shard_counts)
        route_keys = rows * n_shards + expand_ranges(first_shards, shard_counts)
        list_ids = np.repeat(list_ids, shard_counts)[np.argsort(route_keys)].astype(
            np.int32
        )
        route_keys, list_counts = np.unique(route_keys, return_counts=True)
        routes = {
            "row": route_keys // n_shards,
            "shard": route_keys % n_shards,
            "lists": to_list_array(list_ids, list_counts),
        }
        for route_batch in split_batches([pa.record_batch(routes)], dim):
            columns = [
                *batch.take(route_batch["row"]).columns,
                route_batch["shard"],
                route_batch["lists"],
            ]
            yield pa.record_batch(columns, [*batch.schema.names, "shard", "lists"])


def _search_tile(queries: pa.Table, postings: pa.Table, dim: int, k: int) -> pa.Table:
    """Score each list in a shard against the queries that probe it."""
    postings = postings.sort_by("list")
    probes = queries["lists"].combine_chunks()
    posting_list_ids = postings["list"].to_numpy()
    probed_list_ids = probes.flatten().to_numpy()
    order = np.argsort(probed_list_ids)
    list_ids, group_starts = np.unique(probed_list_ids[order], return_index=True)
    query_rows = np.split(
        pc.list_parent_indices(probes).to_numpy()[order], group_starts[1:]
    )
    posting_rows = map(
        np.arange,
        np.searchsorted(posting_list_ids, list_ids),
        np.searchsorted(posting_list_ids, list_ids, "right"),
    )
    return _find_top_k_pairs(queries, postings, zip(query_rows, posting_rows), dim, k)


def _shard_postings(index: VectorIndex, shard_size: int) -> DataFrame:
    """Assign each posting a `shard`, using a hash to determine its position within its list."""
    shared = index.shared

    @F.arrow_udf("long")
    def assign_shard(list_ids: pa.Array, hashes: pa.Array) -> pa.Array:
        start, end = (shared.value[-1][list_ids.to_numpy() + step] for step in (0, 1))
        return pa.array((start + hashes.to_numpy() % (end - start)) // shard_size)

    # Nondeterministic, so the optimizer does not run the UDF again for the join key's null check.
    sharded = index.postings.withColumn(
        "shard", assign_shard.asNondeterministic()("list", "draw")
    )
    return sharded.select("shard", "list", "key", "first_id", "embedding")


def _search_tiles(
    routed_queries: DataFrame, postings: DataFrame, block_size: int, dim: int, k: int
) -> DataFrame:
    """Cogroup each block of a shard's queries with a replica of the shard, and search it."""
    block_counts = routed_queries.groupBy("shard").agg(
        F.expr(f"ceil(count(*) / {block_size:d}) AS blocks")
    )
    salted_queries = skew_join(routed_queries, block_counts, "shard").selectExpr(
        *routed_queries.columns, "pmod(xxhash64(key), blocks) AS block"
    )
    replicated_postings = skew_join(postings, block_counts, "shard").selectExpr(
        *postings.columns, "explode(sequence(0, blocks - 1)) AS block"
    )
    tiles = salted_queries.groupBy("shard", "block").cogroup(
        replicated_postings.groupBy("shard", "block")
    )
    matches = tiles.applyInArrow(
        lambda queries, candidates: _search_tile(queries, candidates, dim, k),
        _MATCH_SCHEMA,
    )
    return matches.repartition("query").distinct()


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    ratio: float | None = None,
    sample_size: int = 256,
    tile_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbors, or all rows if there are fewer.

    Args:
        index: The index to search.
        queries: A DataFrame with `vec_id` and `embedding` columns.
        k: Number of results per query.
        recall: Target recall for the sampled queries.
        ratio: Squared distance ratio within which lists are probed. Calibrated to `recall` if None.
        sample_size: Maximum number of queries searched by brute force to calibrate the ratio.
        tile_bytes: Approximate per-task memory limit, applied separately to postings and queries.
    """
    query_vectors, query_ids = deduplicate_vectors(queries)
    if ratio is None:
        ratio = _calibrate_ratio(
            index,
            *_brute_force_sample(index, query_vectors, query_ids, k, sample_size),
            recall,
        )
    # Probe enough lists that a query gets a full result even if they are the smallest ones.
    beam = max(
        int(np.searchsorted(np.cumsum(np.sort(index.natives)), k + 1)) + 1,
        _MIN_PROBED_LISTS,
    )

    postings_per_core = (
        int(index.sizes.sum()) // queries.sparkSession.sparkContext.defaultParallelism
    )
    tile_size = max(tile_bytes // (8 * index.width), 1)
    query_embeddings = query_vectors.select("key", "embedding")
    shard_size = min(tile_size, postings_per_core // _SHARDS_PER_CORE + 1)
    route_fn = partial(
        _route, shared=index.shared, beam=beam, ratio=ratio, shard_size=shard_size
    )
    schema = f"{query_embeddings.schema.toDDL()}, shard long, lists array<int>"
    routed_queries = materialize(
        repartition_to_cores(query_embeddings).mapInArrow(route_fn, schema)
    )
    matches = _search_tiles(
        routed_queries,
        _shard_postings(index, shard_size),
        tile_size,
        index.width,
        k + 1,
    )
    results = materialize(
        _expand_to_id_results(matches, query_ids, index, k).drop("query", "key")
    )
    delete_materialized(routed_queries, query_ids)
    return results


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 20,
    sample_size: int = 1000,
) -> float:
    """Estimate the recall@k of `results` by brute-force search on a sample of the queries.

    Uses all queries if there are at most `sample_size`. Returns 1 if there are no exact results.
    """
    _, ground_truth = _brute_force_sample(
        index, *deduplicate_vectors(queries), k, sample_size
    )
    hits = results.select("query_id", "vec_id").distinct().withColumn("hit", F.lit(1))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("nvl(avg(nvl(hit, 0)), 1D)").first()[0]
