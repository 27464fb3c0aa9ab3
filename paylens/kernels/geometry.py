"""Distance computations over the points in one or two spatial cells."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np

# Distances are rounded so that ties compare equal; bounding-box checks allow this tolerance for the rounding.
DISTANCE_TOLERANCE = 1e-9
_DISTANCE_DECIMALS = 12
_PAIRS_PER_BATCH = 100_000


def _squared_distances(points: np.ndarray, coords: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances from ``points`` to the points in ``coords``, which has one row per axis."""
    return sum((points[:, [axis]] - values) ** 2 for axis, values in enumerate(coords))


def _rounded_sqrt(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared).round(_DISTANCE_DECIMALS)


def min_box_distance(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance between bounding boxes; pass equal corners for a single point."""
    return (
        np.linalg.norm(
            np.maximum(np.maximum(other_low - high, low - other_high), 0), axis=-1
        )
        - DISTANCE_TOLERANCE
    )


def find_nearest_neighbors(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and distances of each point's ``k`` nearest ``candidates``, nearest first."""
    k = min(k, len(candidates))
    coords = np.ascontiguousarray(candidates.T)
    indexes, sq_dists = [], []
    for batch in np.array_split(
        points, -(-len(points) * len(candidates) // _PAIRS_PER_BATCH)
    ):
        batch_sq_dists = _squared_distances(batch, coords)
        indexes.append(np.argpartition(batch_sq_dists, k - 1, axis=1)[:, :k].copy())
        sq_dists.append(np.take_along_axis(batch_sq_dists, indexes[-1], axis=1))
    indexes = np.concatenate(indexes)
    sq_dists = np.concatenate(sq_dists)
    return np.take_along_axis(
        indexes, np.argsort(sq_dists, axis=1), axis=1
    ), _rounded_sqrt(np.sort(sq_dists, axis=1))


def build_minimum_spanning_tree(
    points: np.ndarray, core_dist: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the mutual-reachability minimum spanning tree with Prim's algorithm, starting from the densest point.

    Returns the point indexes in insertion order, each point's parent, and the weight of the edge between them.
    The first point is its own parent, with its core distance as the weight.
    """
    size = len(points)
    coords = np.array(points.T, order="C")
    order = np.empty(size, dtype=np.int64)
    parents = np.empty(size, dtype=np.int64)
    weights = np.empty(size)
    root = int(core_dist.argmin())
    best_dist = np.full(size, np.inf)
    best_parent = np.full(size, root)
    best_dist[root] = core_dist[root]
    for step in range(size):
        current = int(best_dist.argmin())
        order[step], parents[step], weights[step] = (
            current,
            best_parent[current],
            best_dist[current],
        )
        best_dist[current] = coords[0, current] = np.inf
        reachability = _rounded_sqrt(
            ((coords - points[current, :, None]) ** 2).sum(axis=0)
        )
        np.maximum(
            reachability, np.maximum(core_dist, core_dist[current]), out=reachability
        )
        best_parent[reachability < best_dist] = current
        np.minimum(best_dist, reachability, out=best_dist)
    return order, parents, weights


def bottleneck_order(
    n_nodes: int, edges: list[tuple[int, int, float]]
) -> tuple[np.ndarray, np.ndarray]:
    """Order the nodes of a connected graph, returning each node's position and the gap before each position.

    The minimax (bottleneck) distance between two nodes equals the largest gap between their positions.
    """
    adjacency = defaultdict(list)
    for a, b, weight in edges:
        adjacency[a].append((weight, b))
        adjacency[b].append((weight, a))
    position = np.full(n_nodes, -1)
    gaps = []
    frontier = [(0.0, 0)]
    while frontier:
        gap, node = heapq.heappop(frontier)
        if position[node] < 0:
            position[node] = len(gaps)
            gaps.append(gap)
            for edge in adjacency[node]:
                heapq.heappush(frontier, edge)
    return position, np.array(gaps)
