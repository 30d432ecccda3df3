"""Test the vector index and nearest-neighbour search against brute force on synthetic vectors."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from canvass.llm.centroids import (
    fit_balanced_centroids,
    build_graph_links,
    search_graph,
    l2_normalize,
)
from canvass.llm.nearest import measure_recall, search
from canvass.llm.queries import nearest_neighbours
from canvass.llm.vector_index import IndexSettings, VectorIndex
from tests.llm.samples import canonicalize_rows, add_conflicting_columns


def embeddings(spark, rows):
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def brute_force_recall(results, matrix, k=20):
    """Validate each query's ranked results and return recall@k against exact search."""
    results_by_query = defaultdict(list)
    matrix = matrix.astype(np.float64)
    hits = 0
    for query_id, rank, neighbour_id, score in sorted(results.collect()):
        results_by_query[query_id].append((-score, neighbour_id))
        assert rank == len(results_by_query[query_id]) and neighbour_id != query_id
        assert score == np.cumsum(matrix[query_id] * matrix[neighbour_id])[-1]
    assert list(results_by_query) == list(range(0, len(matrix), 20))
    for query_id, neighbours in results_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        exact_ranking = np.argsort(-(matrix * matrix[query_id]).sum(1), kind="stable")
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(exact_ranking[exact_ranking != query_id][:k].tolist())
        )
    return hits / (k * len(results_by_query))


@pytest.fixture(scope="module")
def mixed(spark):
    """Index clusters, noise with varying norms, and large groups of exact and near duplicates."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    noise = rng.normal(size=(4500, 16))
    groups = [
        centres[rng.integers(10, size=1500)] + noise[:1500] / 3,
        noise[1500:2500] * rng.lognormal(0, 0.4, (1000, 1)),
        2 * centres[10] + noise[2500:3000] / 1000,
        np.tile(2 * centres[11], (1500, 1)),
    ]
    matrix = rng.permutation(np.vstack(groups)).astype(np.float32)
    df = embeddings(spark, list(enumerate(matrix.tolist())))
    return (
        matrix,
        VectorIndex.build(df, IndexSettings(list_size=5)),
        df.filter("vec_id % 20 = 0"),
    )


def test_search_recall_is_at_least_90_percent_and_measured_correctly(mixed):
    matrix, index, queries = mixed
    results = search(index, queries)
    recall = brute_force_recall(results, matrix)
    assert recall >= 0.9 and measure_recall(index, queries, results) == pytest.approx(
        recall
    )


def test_exhaustive_search_of_saved_index_with_small_tiles_matches_brute_force(
    spark, mixed, output
):
    matrix, index, queries = mixed
    index.save(output)
    results = search(
        VectorIndex.load(spark, output), queries, ratio=math.inf, tile_bytes=12_800
    )
    assert brute_force_recall(results, matrix) == 1


def test_every_row_is_indexed_and_boundary_vectors_are_replicated(mixed):
    matrix, index, _ = mixed
    assert index.members.count() == len(matrix)
    assert index.natives.sum() == len(np.unique(matrix, axis=0)) < index.sizes.sum()
    assert (
        index.postings.selectExpr("max(replica)").first()[0] < IndexSettings().replicas
    )


def test_report_recall_is_at_least_90_percent(spark, given):
    table = pq.read_table(f"{given}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    assert brute_force_recall(nearest_neighbours(spark, given), matrix) >= 0.9


def test_clusters_are_balanced_on_skewed_data():
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(6000, 24))
    points = l2_normalize(
        np.vstack([noise[:4000], noise[0] + noise[4000:] / 20])
    ).astype(np.float32)
    sizes = np.bincount(
        np.argmax(points @ fit_balanced_centroids(points, 60).T, axis=1)
    )
    assert len(sizes) == 60 and sizes.max() < 2 * sizes.mean()


def test_graph_search_finds_nearest_centroids_and_prunes_by_distance_ratio():
    rng = np.random.default_rng(3)
    centroids, points = (
        l2_normalize(rng.normal(size=(n, 12))).astype(np.float32) for n in (2000, 50)
    )
    links = build_graph_links(centroids, np.arange(2000))
    counts, nodes, _ = search_graph(centroids, links, points, beam=8, ratio=1.5)
    distances = 2 - 2 * points @ centroids.T
    within_ratio = distances <= 1.5 * np.sort(distances)[:, 3:4]
    assert (
        within_ratio[np.repeat(np.arange(50), counts), nodes].sum()
        >= 0.99 * within_ratio.sum()
    )
    assert counts.sum() <= 1.01 * within_ratio.sum() < distances.size / 20


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1, 0]),
        (3, [1, 5]),
        (4, [-2]),
        (5, [3e38, -0.0, 1]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [math.nan, 1], [1, -math.inf]]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 6), (None, [9, 9])]
    )
    df = add_conflicting_columns(df, "key", "score", "draw", "list")
    vectors = {
        id_: np.float32([*vector, 0, 0][:3]).astype(float) for id_, vector in valid_rows
    }
    expected = [
        (query_id, rank, neighbour_id, -neg_score + 0.0)
        for query_id, vector in vectors.items()
        for rank, (neg_score, neighbour_id) in enumerate(
            sorted(
                (-float(vector @ v), id_)
                for id_, v in vectors.items()
                if id_ != query_id
            ),
            1,
        )
    ]
    assert canonicalize_rows(
        search(VectorIndex.build(df), df).collect()
    ) == canonicalize_rows(expected)


def test_empty_index_or_queries_return_no_rows(spark, mixed):
    _, index, queries = mixed
    empty_df = embeddings(spark, [])
    assert search(index, empty_df).collect() == []
    assert search(VectorIndex.build(empty_df), queries).collect() == []
