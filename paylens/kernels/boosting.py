"""Gradient-boosted regression trees (Friedman, 2001) for a single daily time series.

Trees use a full binary heap layout: node k has children 2k and 2k + 1, and an unsplit node sends all rows left.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Shrinks the values of leaves with few samples towards zero.
_L2_REGULARIZATION = 1.0
# Splits within this relative tolerance of the best gain are tied, so floating-point noise cannot change a tree.
_TIE_TOLERANCE = 1e-9


class _SplitCandidates(NamedTuple):
    """Candidate splits, one after each distinct value of each feature, and the bin index of each entry of ``x``."""

    feature: np.ndarray
    cut: np.ndarray
    of_cell: np.ndarray


def _candidates(x: np.ndarray) -> _SplitCandidates:
    values, ranks = zip(*(np.unique(column, return_inverse=True) for column in x.T))
    sizes = np.array([len(distinct) for distinct in values])
    midpoints = [
        (distinct + np.append(distinct[1:], np.inf)) / 2 for distinct in values
    ]
    feature = np.repeat(np.arange(len(sizes)), sizes)
    return _SplitCandidates(
        feature,
        np.concatenate(midpoints),
        np.column_stack(ranks) + sizes.cumsum() - sizes,
    )


def _leaf_gain(residual_sum: np.ndarray, count: np.ndarray) -> np.ndarray:
    return residual_sum * residual_sum / (count + _L2_REGULARIZATION)


def _find_best_splits(
    candidates: _SplitCandidates, node: np.ndarray, n_nodes: int, residual: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and threshold for each node of one level; ``node`` maps each row to its node."""
    n_bins = len(candidates.cut)
    bins = (candidates.of_cell + node[:, None] * n_bins).ravel()

    def sum_left_and_total(row_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        node_total = np.bincount(node, row_weights, n_nodes)[:, None]
        entry_weights = np.repeat(row_weights, candidates.of_cell.shape[1])
        cumulative = (
            np.bincount(bins, entry_weights, n_nodes * n_bins)
            .reshape(n_nodes, n_bins)
            .cumsum(axis=1)
        )
        # The cumulative sum includes the node total once for each preceding feature.
        return cumulative - node_total * candidates.feature, node_total

    (left_count, node_count), (left_sum, node_sum) = sum_left_and_total(
        np.ones(len(node))
    ), sum_left_and_total(residual)
    gain = _leaf_gain(left_sum, left_count) + _leaf_gain(
        node_sum - left_sum, node_count - left_count
    )
    best_gain = gain.max(axis=1, keepdims=True) * (1 - _TIE_TOLERANCE)
    best_split = (gain >= best_gain).argmax(axis=1)
    should_split = (
        best_gain > _leaf_gain(node_sum, node_count) + _TIE_TOLERANCE
    ).ravel()
    return candidates.feature[best_split], np.where(
        should_split, candidates.cut[best_split], np.inf
    )


def fit_boosted(
    x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float
) -> dict[str, np.ndarray]:
    """Fit boosted trees with squared-error loss and exact greedy splits."""
    candidates = _candidates(x)
    residual = y - y.mean()
    rows = np.arange(len(y))
    features, thresholds, leaves = np.zeros((3, trees, 1 << depth))
    for tree in range(trees):
        node = np.zeros(len(y), dtype=np.int64)
        for n_nodes in 1 << np.arange(depth):
            feature, threshold = _find_best_splits(candidates, node, n_nodes, residual)
            (
                features[tree, n_nodes : 2 * n_nodes],
                thresholds[tree, n_nodes : 2 * n_nodes],
            ) = (feature, threshold)
            node = 2 * node + (x[rows, feature[node]] >= threshold[node])
        count = np.bincount(node, None, 1 << depth)
        residual_sum = np.bincount(node, residual, 1 << depth)
        leaves[tree] = rate * residual_sum / (count + _L2_REGULARIZATION)
        residual = residual - leaves[tree, node]
    base = y.mean(keepdims=True)
    return {
        "base": base,
        "features": features.ravel(),
        "cuts": thresholds.ravel(),
        "leaves": leaves.ravel(),
    }


def predict_boosted(
    model: dict[str, np.ndarray], x: np.ndarray, depth: int
) -> np.ndarray:
    """Predict with a model returned by :func:`fit_boosted`."""
    first_leaf = 1 << depth
    offsets = np.arange(0, len(model["leaves"]), first_leaf)
    features = model["features"].astype(np.int64)
    node = np.ones((len(x), len(offsets)), dtype=np.int64)
    for _ in range(depth):
        node = 2 * node + (
            np.take_along_axis(x, features[offsets + node], axis=1)
            >= model["cuts"][offsets + node]
        )
    return model["base"] + model["leaves"][offsets + node - first_leaf].sum(axis=1)
