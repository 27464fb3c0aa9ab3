"""Isolation trees (Liu, Ting and Zhou, 2008), built level by level and vectorised across trees.

Nodes use binary heap numbering: the root is 1, and node k sends smaller values to 2k and the rest to 2k + 1.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

LEAF = -1
_ROWS_PER_BATCH = 128
_TREES_PER_BATCH = 100
_BOX_POINT_THRESHOLD = 24
# A box is bisected while its point count times the number of splits crossing its widest axis exceeds this.
_CROSSINGS_PER_BOX = 5_000


def build_trees(
    points: np.ndarray, tree_ids: np.ndarray, max_depth: int, seed: int
) -> pd.DataFrame:
    """Build trees from ``points`` grouped by sorted ``tree_ids``; one row per node, with ``axis == LEAF`` in leaves."""
    rng = np.random.default_rng(seed)
    stride = 2 << max_depth
    node_ids = tree_ids.astype(np.int64) * stride + 1
    levels = []
    while len(node_ids):
        starts = np.flatnonzero(np.diff(node_ids, prepend=-1))
        counts = np.diff(starts, append=len(node_ids))
        low = np.minimum.reduceat(points, starts)
        high = np.maximum.reduceat(points, starts)
        can_split = (low < high) & (len(levels) < max_depth)
        is_split = can_split.any(axis=1)
        axis = (can_split * (1 + rng.random(low.shape))).argmax(axis=1)
        low = low[np.arange(len(axis)), axis]
        high = high[np.arange(len(axis)), axis]
        fraction = rng.random(len(axis))
        threshold = np.clip(
            low * (1 - fraction) + high * fraction, np.nextafter(low, np.inf), high
        )
        tree, node = np.divmod(node_ids[starts], stride)
        levels.append(
            (
                tree,
                node,
                np.where(is_split, axis, LEAF),
                np.where(is_split, threshold, np.nan),
                counts,
            )
        )

        goes_right = points[
            np.arange(len(node_ids)), np.repeat(axis, counts)
        ] >= np.repeat(threshold, counts)
        node_ids = node_ids + node_ids % stride + goes_right
        active_rows = np.flatnonzero(np.repeat(is_split, counts))
        active_rows = active_rows[np.argsort(node_ids[active_rows], kind="stable")]
        node_ids = node_ids[active_rows]
        points = points[active_rows]
    columns = map(np.concatenate, zip(*levels))
    return pd.DataFrame(
        dict(zip(("tree", "node", "axis", "split_value", "sample_count"), columns))
    )


def average_path_length(n_samples: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` points."""
    clamped = np.maximum(n_samples, 3)
    return np.where(
        n_samples > 2,
        2 * (np.log(clamped - 1) + np.euler_gamma - (clamped - 1) / clamped),
        n_samples - 1,
    )


def make_scorer(
    nodes: pd.DataFrame, of_boxes: bool = False
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps points to anomaly scores between 0 and 1; shorter paths score higher.

    With ``of_boxes``, it takes boxes from :func:`build_bounding_boxes` and returns an upper bound on each box's scores.
    """
    path_fns = [
        _make_path_length_fn(batch, of_boxes)
        for _, batch in nodes.groupby(nodes["tree"] // _TREES_PER_BATCH)
    ]
    expected_total = float(average_path_length(nodes["sample_count"].max())) * (
        nodes["tree"].max() + 1
    )
    if not expected_total:
        return lambda points: np.full(len(points), 0.5)
    return lambda points: 2 ** (
        -sum(path_fn(points) for path_fn in path_fns) / expected_total
    )


def build_bounding_boxes(
    points: np.ndarray, nodes: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Partition points into bounding boxes that contain few points or are crossed by few of a typical forest's splits.

    Returns the boxes and each point's box index. A box stores two values per axis: the minimum and the negated maximum.
    """
    thresholds = [
        np.sort(nodes["split_value"][nodes["axis"] == axis])
        for axis in range(points.shape[1])
    ]
    ranks = np.stack(
        [
            edges.searchsorted(values, "right").astype(np.int32)
            for edges, values in zip(thresholds, points.T)
        ]
    )
    pending = [np.arange(len(points))]
    boxes = []
    box_ids = np.empty(len(points), np.int32)
    while pending:
        members = pending.pop()
        box_ranks = ranks.take(members, axis=1)
        low = box_ranks.min(axis=1)
        high = box_ranks.max(axis=1)
        widest = (high - low).argmax()
        if len(members) > _BOX_POINT_THRESHOLD and high[widest] - low[
            widest
        ] > _CROSSINGS_PER_BOX / len(members):
            is_low = box_ranks[widest] <= (low[widest] + high[widest]) // 2
            pending += [members[is_low], members[~is_low]]
        else:
            box_ids[members], box_points = len(boxes), points[members]
            boxes.append(
                np.column_stack(
                    [box_points.min(axis=0), -box_points.max(axis=0)]
                ).ravel()
            )
    return np.array(boxes), box_ids


def _make_path_length_fn(
    nodes: pd.DataFrame, of_boxes: bool
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sums each point's path lengths over the trees without traversing them.

    Going right at a split eliminates the leaves of its left subtree, and the point's exit leaf is the first
    one remaining (Lucchese et al., "QuickScorer", 2015). For each axis, a lookup table stores bitmasks of the
    eliminated leaves for every interval between thresholds, so one lookup per axis covers all trees.

    A box eliminates leaves using both its bounds, and takes the shortest path among the remaining leaves.
    """
    tree, node, axis, counts = (
        nodes[c].to_numpy(np.int64) for c in ("tree", "node", "axis", "sample_count")
    )
    tree = tree - tree.min()
    thresholds = nodes["split_value"].to_numpy()
    is_leaf = axis == LEAF
    depth = np.frexp(node)[1] - 1
    width = 1 << (depth.max() - depth)
    left_edge = (tree << depth.max()) + (node - (1 << depth)) * width
    leaves = np.flatnonzero(is_leaf)[np.argsort(left_edge[is_leaf])]
    path_lengths = (depth + average_path_length(counts))[leaves]
    first_leaf = np.flatnonzero(np.diff(tree[leaves], prepend=-1))

    leaf_order = (
        np.lexsort((path_lengths, tree[leaves])) if of_boxes else np.arange(len(leaves))
    )
    path_lengths = path_lengths[leaf_order]
    leaf_word, leaf_bit = np.divmod(
        np.arange(len(leaves)) - first_leaf[tree[leaves]], 64
    )
    n_words = leaf_word.max() + 1
    leaf_masks = np.zeros((len(leaves) + 1, n_words), dtype=np.uint64)
    leaf_masks[leaf_order + 1, leaf_word] = np.uint64(1) << leaf_bit.astype(np.uint64)
    leaf_offsets = np.searchsorted(
        left_edge[leaves], [left_edge, left_edge + width // 2, left_edge + width]
    )
    start, middle, end = np.bitwise_xor.accumulate(leaf_masks)[leaf_offsets]
    sides = [(thresholds, start ^ middle)]
    if of_boxes:
        sides.append((np.nextafter(-thresholds, np.inf), middle ^ end))
    lookup_tables = {}
    for split_axis in np.unique(axis[~is_leaf]):
        for side, (bounds, subtree_masks) in enumerate(sides):
            splits = np.flatnonzero(axis == split_axis)[
                np.argsort(bounds[axis == split_axis])
            ]
            masks = np.zeros(
                (len(splits) + 1, n_words, len(first_leaf)), dtype=np.uint64
            )
            masks[np.arange(len(splits)) + 1, :, tree[splits]] = subtree_masks[splits]
            lookup_tables[split_axis * len(sides) + side] = bounds[
                splits
            ], np.bitwise_or.accumulate(masks, out=masks)

    def sum_path_lengths(points: np.ndarray) -> np.ndarray:
        result = np.empty(len(points))
        for row in range(0, len(points), _ROWS_PER_BATCH):
            batch = points[row : row + _ROWS_PER_BATCH]
            eliminated = np.zeros(
                (len(batch), n_words, len(first_leaf)), dtype=np.uint64
            )
            for column, (values, table) in lookup_tables.items():
                eliminated |= table.take(
                    values.searchsorted(batch[:, column], "right"), axis=0
                )
            trailing_ones = np.bitwise_count(eliminated & ~(eliminated + 1))
            leaf = trailing_ones[:, -1].astype(np.int32)
            for word in reversed(range(n_words - 1)):
                leaf = trailing_ones[:, word] + (trailing_ones[:, word] == 64) * leaf
            result[row : row + len(batch)] = path_lengths.take(first_leaf + leaf).sum(
                axis=1
            )
        return result

    return sum_path_lengths
