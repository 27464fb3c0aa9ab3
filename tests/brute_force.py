"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np


def _find_connected_components(adjacency: np.ndarray) -> list[np.ndarray]:
    unvisited = np.ones(len(adjacency), dtype=bool)
    components = []
    while unvisited.any():
        visited = frontier = np.arange(len(adjacency)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~visited
            visited = visited | frontier
        components.append(np.flatnonzero(visited))
        unvisited &= ~visited
    return components


def _find_bottleneck_distance(distances: np.ndarray) -> float:
    thresholds = np.unique(distances)
    low, high = 0, len(thresholds) - 1
    while low < high:
        mid = (low + high) // 2
        low, high = (
            (low, mid)
            if len(_find_connected_components(distances <= thresholds[mid])) == 1
            else (mid + 1, high)
        )
    return thresholds[low]


def brute_force_clusters(
    points: np.ndarray, min_cluster_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute core distances and HDBSCAN labels by repeatedly removing the longest edges of the complete graph."""
    distances = np.linalg.norm(points[:, None] - points, axis=2).round(12)
    core_distances = np.sort(distances, axis=1)[:, min_cluster_size]
    reachability = np.maximum(
        distances, np.maximum.outer(core_distances, core_distances)
    )

    def select_clusters(
        members: np.ndarray, birth_density: float | None
    ) -> tuple[float, list[np.ndarray]]:
        stability, children = 0.0, [members]
        while len(children) == 1:
            remaining = children[0]
            edge_weights = reachability[np.ix_(remaining, remaining)]
            threshold = _find_bottleneck_distance(edge_weights)
            density = 1 / threshold if threshold else np.inf
            children = [
                remaining[component]
                for component in _find_connected_components(edge_weights < threshold)
                if len(component) >= min_cluster_size
            ]
            num_removed = len(remaining) - (
                len(children[0]) if len(children) == 1 else 0
            )
            stability += num_removed * (density - (birth_density or 0))
        child_results = [select_clusters(child, density) for child in children]
        if birth_density is not None and stability >= sum(
            score for score, _ in child_results
        ):
            return stability, [members]
        return sum(score for score, _ in child_results), [
            cluster for _, clusters in child_results for cluster in clusters
        ]

    labels = np.full(len(points), -1)
    for label, members in enumerate(
        sorted(select_clusters(np.arange(len(points)), None)[1], key=min)
    ):
        labels[members] = label
    return core_distances, labels
