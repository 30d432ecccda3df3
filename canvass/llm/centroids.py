"""Balanced centroids on the unit sphere, and a graph for task-local nearest-centroid search.

All distances are squared Euclidean and lie between 0 and 4.
"""

from math import isqrt

import numpy as np

from canvass.llm.words import sizes_to_offsets

# Each centroid links to this many nearest neighbors, plus a few long-range ones.
NUM_NEAR_LINKS = 24
_LONG_RANGE_STRIDES = (1, 7, 61, 509, 4093, 32749)
GRAPH_DEGREE = NUM_NEAR_LINKS + len(_LONG_RANGE_STRIDES)

# Distance ratios are relative to the centroid of this rank. The nearest centroid is often close by
# chance, and using it as the anchor would assign those points to too few posting lists.
ANCHOR_RANK = 4

_KMEANS_ITERATIONS = 6
_SIZE_PENALTY = 0.1

# Distances below this are rounding noise.
_MIN_DISTANCE = 1e-6


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def distance(cosines: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to squared Euclidean distances."""
    return np.clip(2 - 2 * cosines, _MIN_DISTANCE, 4)


def _bisect_into_equal_groups(points: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Recursively bisect the points into equal-sized groups using size-constrained 2-means."""
    if n_groups == 1:
        return [points]
    split_index = len(points) * (n_groups // 2) // n_groups
    axis = points[0] - points.mean(0)
    for _ in range(_KMEANS_ITERATIONS):
        low, high = np.split(
            points[np.argsort(points @ axis, kind="stable")], [split_index]
        )
        axis = high.mean(0) - low.mean(0)
    return _bisect_into_equal_groups(low, n_groups // 2) + _bisect_into_equal_groups(
        high, n_groups - n_groups // 2
    )


def fit_balanced_centroids(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit `n_centroids` centroids, at most one per point, with roughly equal cluster sizes.

    They are initialized from equal-sized groups and refined by k-means with a cluster size penalty.
    """
    groups = _bisect_into_equal_groups(points, min(n_centroids, len(points)))
    centroids = l2_normalize(np.stack([group.mean(0) for group in groups]))
    log_penalties = np.zeros(len(centroids), points.dtype)
    for _ in range(_KMEANS_ITERATIONS):
        distances = distance(points @ centroids.T)
        assignments = np.argmin(distances * np.exp(log_penalties), axis=1)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        centroids = np.where(sizes[:, None] > 0, l2_normalize(sums), centroids)
        log_penalties += _SIZE_PENALTY * np.log((sizes + 1) / (sizes.mean() + 1))
    return centroids


def build_graph_links(centroids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Build adjacency lists for `nodes`. Stride-1 links form a ring, so the graph is connected."""
    cosines = centroids[nodes] @ centroids.T
    cosines[np.arange(len(nodes)), nodes] = -np.inf
    n_neighbors = min(NUM_NEAR_LINKS, len(centroids))
    neighbors = np.argpartition(cosines, -n_neighbors, axis=1)[:, -n_neighbors:]
    return np.hstack(
        [neighbors, (nodes[:, None] + _LONG_RANGE_STRIDES) % len(centroids)]
    ).astype(np.int32)


def search_graph(
    centroids: np.ndarray,
    links: np.ndarray,
    points: np.ndarray,
    beam: int,
    ratio: float = 1,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each point's `beam` nearest centroids and all within `ratio` times the anchor distance.

    Runs a beam search for all points at once. Each point expands the links of its candidates until
    no new centroid qualifies. Returns the result count per point, followed by the centroid indices
    and distances, ordered by point and then by ascending distance.
    """
    n_nodes = len(centroids)
    visited = np.zeros(len(points) * n_nodes, bool)
    entry_nodes = np.arange(0, n_nodes, isqrt(n_nodes))
    # Each (point, node) pair is encoded as point_index * n_nodes + node_index.
    frontier = (np.arange(len(points))[:, None] * n_nodes + entry_nodes).ravel()
    candidates, distances = np.zeros(0, np.int64), np.zeros(0, np.float32)
    while len(frontier):
        visited[frontier] = True
        n_previous = len(candidates)
        pair_ids = np.concatenate([candidates, frontier])
        distances = np.concatenate([distances, _measure(centroids, points, frontier)])
        order = np.argsort(
            pair_ids // n_nodes * 8 + distances.astype(np.float64), kind="stable"
        )
        pair_ids, distances = pair_ids[order], distances[order]

        counts = np.bincount(pair_ids // n_nodes)
        rank_offsets = sizes_to_offsets(counts)[:-1] - 1
        beam_dist, anchor_dist = (
            distances[rank_offsets + np.minimum(counts, n)] for n in (beam, ANCHOR_RANK)
        )
        in_range = distances <= np.repeat(
            np.maximum(beam_dist, anchor_dist * ratio), counts
        )
        candidates, distances = pair_ids[in_range], distances[in_range]

        rows, nodes = np.divmod(pair_ids[in_range & (order >= n_previous)], n_nodes)
        neighbors = (rows[:, None] * n_nodes + links[nodes]).ravel()
        neighbors = np.sort(neighbors[~visited[neighbors]])
        frontier = neighbors[np.diff(neighbors, prepend=-1) > 0]
    return np.bincount(candidates // n_nodes), candidates % n_nodes, distances


def _measure(
    centroids: np.ndarray, points: np.ndarray, pair_ids: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(pair_ids, len(pair_ids) * centroids.shape[1] // 2**17 + 1)
    pairs = (np.divmod(chunk, len(centroids)) for chunk in chunks)
    cosines = [
        np.einsum("ij,ij->i", points[rows], centroids[nodes]) for rows, nodes in pairs
    ]
    return distance(np.concatenate(cosines))
