"""An inverted vector index with balanced posting lists, based on SPANN (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid. Vectors near a cluster boundary
are also replicated to neighboring lists. Only the centroids and their graph are held in memory.

Similarity is the inner product. An extra coordinate projects all vectors onto a sphere (Bachrach et
al., 2014), which reduces maximum inner product search to nearest neighbor search.

Input rows have `vec_id` and `embedding`; other columns are ignored. A row is skipped if its id is
null or its vector is null, empty, zero or has a null or non-finite component. Vectors with fewer
dimensions are zero-padded. Duplicate vectors are stored once, with a mapping to all their ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.centroids import (
    GRAPH_DEGREE,
    fit_balanced_centroids,
    distance,
    build_graph_links,
    search_graph,
    l2_normalize,
)
from canvass.llm.words import to_list_array, sizes_to_offsets
from canvass.operators.skew import skew_join, repartition_to_cores
from canvass.sources.files import materialize
from canvass.sources.store import StoredBundle

Batches = Iterator[pa.RecordBatch]

# Maximum number of matrix elements that a task allocates at once.
MAX_BLOCK_CELLS = 1 << 21

# Approximate maximum number of centroids into which one task splits a cluster.
_BRANCHING_FACTOR = 512

# Number of nearest centroids considered when assigning a vector to posting lists.
_NUM_CANDIDATE_LISTS = 24

# The sphere's radius is the largest norm in a sample this size. Larger vectors map to its equator.
_RADIUS_SAMPLE_SIZE = 1000

_TABLE_NAMES = ("vectors", "members", "postings", "lists")


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building an index.

    Attributes:
        list_size: The target number of vectors per centroid, subject to `graph_bytes`.
        graph_bytes: The approximate memory limit for the broadcast centroids and their links.
        sample_per_list: The approximate number of training vectors sampled per centroid.
        replicas: The maximum number of posting lists that contain the same vector.
        boundary_ratio: A vector is near a boundary if its squared distance to another centroid is
            at most this multiple of its squared distance to the nearest one.
    """

    list_size: int = 32
    graph_bytes: int = 64 << 20
    sample_per_list: int = 64
    replicas: int = 4
    boundary_ratio: float = 1.5


class CentroidGraph(NamedTuple):
    """Centroids on a sphere of `radius`, normalized to unit length, and their adjacency lists."""

    centroids: np.ndarray
    links: np.ndarray
    radius: float


def deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid vectors (`key`, `first_id`, `draw`, `embedding`) and ids per key.

    `draw` is a hash of the vector, used for deterministic sampling regardless of row order.
    """
    is_finite_sql = "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE)"
    valid = df.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(embedding, x -> x != 0)"
    )
    hashed = valid.selectExpr(
        "bigint(vec_id)",
        "embedding",
        "xxhash64(embedding) AS draw",
        "xxhash64(1, embedding) AS more",
    )
    deduplicated = hashed.groupBy("draw", "more").agg(
        F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding")
    )
    vectors = materialize(
        deduplicated.withColumn("key", F.monotonically_increasing_id())
    )
    ids = hashed.drop("embedding").distinct()
    members = skew_join(ids, vectors.select("draw", "more", "key"), ["draw", "more"])
    return vectors.drop("more"), materialize(members.select("key", "vec_id"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each to `width`."""
    truncated = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(truncated), width))
    has_value = np.arange(width) < pc.list_value_length(truncated).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(truncated).to_numpy()
    return matrix


def project_onto_sphere(
    vectors: pa.Array | pa.ChunkedArray, width: int, radius: float = 0
) -> np.ndarray:
    """Project vectors onto a sphere by adding a coordinate, then normalize them to unit length.

    Omit `radius` for queries, so that their extra coordinate is zero.
    """
    matrix = to_matrix(vectors, width)
    scales = np.maximum(
        np.abs(matrix).max(1, keepdims=True), max(radius, np.finfo(float).tiny)
    )
    scaled = matrix / scales
    extra_coord = np.sqrt(
        np.maximum((radius / scales) ** 2 - (scaled**2).sum(1, keepdims=True), 0)
    )
    return l2_normalize(np.hstack([scaled, extra_coord])).astype(np.float32)


def split_batches(batches: Batches, n_columns: int) -> Batches:
    """Split batches so that a matrix with `n_columns` per row fits in `MAX_BLOCK_CELLS`."""
    max_rows = max(MAX_BLOCK_CELLS // n_columns, 1)
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _list_array_to_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def _sample_vectors(vectors: DataFrame, n_vectors: int, sample_size: int) -> DataFrame:
    return vectors.filter(F.pmod("draw", F.lit(n_vectors)) < sample_size)


def _split_clusters(
    sample: DataFrame, parents: np.ndarray, radius: float, cluster_size: float
) -> np.ndarray:
    """Group the sample by nearest parent and fit subclusters of `cluster_size`, in parallel."""
    width = parents.shape[1] - 1
    parents_bc = sample.sparkSession.sparkContext.broadcast(parents)

    def assign_parents(batches: Batches) -> Batches:
        for batch in split_batches(batches, len(parents_bc.value) + width):
            points = project_onto_sphere(batch["embedding"], width, radius)
            parent_ids = np.argmax(points @ parents_bc.value.T, axis=1)
            yield pa.record_batch(
                {
                    "parent": parent_ids,
                    "draw": batch["draw"],
                    "point": _matrix_to_list_array(points),
                }
            )

    def split_cluster(cluster: pa.Table) -> pa.Table:
        points = _list_array_to_matrix(cluster.sort_by("draw")["point"])
        centroids = fit_balanced_centroids(
            points, max(round(len(points) / cluster_size), 1)
        )
        parent_ids = cluster["parent"][: len(centroids)]
        child_indices = np.arange(len(centroids))
        return pa.table(
            {
                "parent": parent_ids,
                "draw": child_indices,
                "point": _matrix_to_list_array(centroids),
            }
        )

    schema = "parent long, draw long, point array<float>"
    children = (
        sample.mapInArrow(assign_parents, schema)
        .groupBy("parent")
        .applyInArrow(split_cluster, schema)
    )
    children_table = children.toArrow().sort_by(
        [("parent", "ascending"), ("draw", "ascending")]
    )
    parents_bc.destroy()
    return (
        _list_array_to_matrix(children_table["point"])
        if len(children_table)
        else parents
    )


def _link_centroids(spark: SparkSession, centroids: np.ndarray) -> np.ndarray:
    centroids_bc = spark.sparkContext.broadcast(centroids)

    def add_links(batches: Batches) -> Batches:
        for batch in split_batches(batches, len(centroids_bc.value)):
            links = build_graph_links(centroids_bc.value, batch["id"].to_numpy())
            yield batch.append_column("links", _matrix_to_list_array(links))

    links_table = (
        spark.range(len(centroids))
        .mapInArrow(add_links, "id long, links array<int>")
        .toArrow()
    )
    centroids_bc.destroy()
    return _list_array_to_matrix(links_table.sort_by("id")["links"])


def fit_graph(vectors: DataFrame, settings: IndexSettings) -> CentroidGraph:
    """Hierarchically cluster a bounded sample of distinct vectors and link the leaf centroids."""
    n_vectors, width = vectors.selectExpr(
        "greatest(count(*), 1)", "nvl(max(size(embedding)), 1)"
    ).first()
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    max_norm = (
        _sample_vectors(vectors, n_vectors, _RADIUS_SAMPLE_SIZE)
        .agg(F.max(norm))
        .first()[0]
    )
    radius = min(max_norm or 1.0, np.finfo(float).max)

    max_centroids = settings.graph_bytes // (4 * (width + 1 + GRAPH_DEGREE))
    level_sizes = [max(min(n_vectors // settings.list_size, max_centroids), 1)]
    while level_sizes[0] > _BRANCHING_FACTOR:
        level_sizes.insert(0, level_sizes[0] // _BRANCHING_FACTOR + 1)
    centroids = l2_normalize(np.ones((1, width + 1), np.float32))
    for n_centroids in level_sizes:
        sample_size = min(
            max(n_centroids, _BRANCHING_FACTOR) * settings.sample_per_list, n_vectors
        )
        sample = _sample_vectors(vectors, n_vectors, sample_size).select(
            "draw", "embedding"
        )
        centroids = _split_clusters(
            sample, centroids, radius, sample_size / n_centroids
        )
    return CentroidGraph(
        centroids, _link_centroids(vectors.sparkSession, centroids), radius
    )


def _assign_posting_lists(
    batches: Batches, shared: Broadcast, settings: IndexSettings
) -> Batches:
    """Add a `lists` column with each vector's nearest centroid and those across nearby boundaries.

    A centroid is pruned if it is closer to an already selected centroid than to the vector. The two
    lists would be searched together anyway, so a replica is more useful in another direction.
    """
    centroids, links, radius = shared.value
    width = centroids.shape[1] - 1
    n_candidates = min(_NUM_CANDIDATE_LISTS, len(centroids))
    for batch in split_batches(
        batches, len(centroids) // 8 + n_candidates * (width + n_candidates)
    ):
        points = project_onto_sphere(batch["embedding"], width, radius)
        counts, nodes, distances = search_graph(centroids, links, points, n_candidates)
        nearest = sizes_to_offsets(counts)[:-1, None] + np.arange(n_candidates)
        nodes = nodes[nearest]
        distances = distances[nearest]
        pairwise_distances = distance(
            centroids[nodes] @ centroids[nodes].transpose(0, 2, 1)
        )
        selected = distances <= settings.boundary_ratio * distances[:, :1]
        for rank in range(1, n_candidates):
            pruned_by = selected[:, :rank] & (
                pairwise_distances[:, rank, :rank] < distances[:, rank, None]
            )
            selected[:, rank] &= ~pruned_by.any(1) & (
                selected[:, :rank].sum(1) < settings.replicas
            )
        yield batch.append_column(
            "lists", to_list_array(nodes[selected].astype(np.int32), selected.sum(1))
        )


@dataclass(frozen=True)
class VectorIndex:
    """An index over the valid rows of a table. Query it with `nearest.search`.

    Attributes:
        graph: The centroid graph, indexed by posting list id.
        sizes: The length of each posting list.
        natives: The number of primary (non-replica) vectors in each posting list.
        vectors, members: See `deduplicate_vectors`.
        postings: One row per vector and `list` containing it, with a zero-based `replica` number.
    """

    graph: CentroidGraph
    sizes: np.ndarray
    natives: np.ndarray
    vectors: DataFrame
    members: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, df: DataFrame, settings: IndexSettings = IndexSettings()) -> Self:
        """Index all valid rows. If there are none, the index has one empty posting list."""
        vectors, members = deduplicate_vectors(df)
        graph = fit_graph(vectors, settings)
        graph_bc = df.sparkSession.sparkContext.broadcast(tuple(graph))
        assign_lists = partial(
            _assign_posting_lists, shared=graph_bc, settings=settings
        )
        assigned = repartition_to_cores(vectors).mapInArrow(
            assign_lists, f"{vectors.schema.toDDL()}, lists array<int>"
        )
        exploded_lists = F.posexplode("lists").alias("replica", "list")
        postings = materialize(assigned.select(*vectors.columns, exploded_lists))
        graph_bc.destroy()

        list_stats = postings.groupBy("list").agg(
            F.count("*"), F.expr("count_if(replica = 0)")
        )
        list_ids, *counts = (
            column.to_numpy() for column in list_stats.toArrow().columns
        )
        sizes = np.zeros((2, len(graph.links)), np.int64)
        sizes[:, list_ids] = counts
        return cls(graph, *sizes, vectors, members, postings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the index most recently saved at `path`."""
        tables = StoredBundle(spark, path).read(dict.fromkeys(_TABLE_NAMES))
        lists = tables.pop("lists").toArrow().sort_by("list")
        radius = lists["radius"][0].as_py()
        graph = CentroidGraph(
            _list_array_to_matrix(lists["centroid"]),
            _list_array_to_matrix(lists["links"]),
            radius,
        )
        return cls(
            graph, lists["size"].to_numpy(), lists["natives"].to_numpy(), **tables
        )

    def save(self, path: str) -> None:
        """Save the index, replacing any previous version only once the write is complete."""
        spark = self.vectors.sparkSession
        n_lists = len(self.sizes)
        lists = {
            "list": np.arange(n_lists),
            "size": self.sizes,
            "natives": self.natives,
            "centroid": _matrix_to_list_array(self.graph.centroids),
            "links": _matrix_to_list_array(self.graph.links),
            "radius": np.full(n_lists, self.graph.radius),
        }
        tables = (
            self.vectors,
            self.members,
            self.postings,
            spark.createDataFrame(pa.table(lists)),
        )
        StoredBundle(spark, path).replace(**dict(zip(_TABLE_NAMES, tables)))

    @property
    def width(self) -> int:
        """The maximum number of dimensions of any indexed vector."""
        return self.graph.centroids.shape[1] - 1

    @cached_property
    def shared(self) -> Broadcast:
        """A broadcast variable holding the centroids, their links and the posting list offsets."""
        arrays = (self.graph.centroids, self.graph.links, sizes_to_offsets(self.sizes))
        return self.vectors.sparkSession.sparkContext.broadcast(arrays)
