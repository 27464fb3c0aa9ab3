"""Distributed, histogram-based gradient-boosted regression trees.

Spark bins the features, aggregates rows with identical bins into one weighted row, and caches those on the executors
in packed blocks. Each tree level takes one aggregation over all blocks, and only its histogram is sent to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pandas_udf, struct, xxhash64

from paylens.session import collect_sample, get_shared_dir

# Boosting runs hundreds of short stages, so each task needs enough rows to amortise its startup overhead.
_MIN_ROWS_PER_TASK = 500_000
_MAX_ROWS_PER_TASK = 20_000_000
_BATCHES_PER_BLOCK = 6
_TREES_PER_CHECKPOINT = 15
_MAX_DIRECT_REDUCE_PARTITIONS = 64
# Quantise the target to integers whose total fits in this many bits, so sums of doubles are exact in any order.
_TARGET_BITS = 50


class Tree(NamedTuple):
    """A perfect binary tree in 0-based heap layout. Rows go right if the split feature exceeds the node's threshold."""

    axes: list[int]
    cuts: list[float]
    leaves: list[float]


class _Block(NamedTuple):
    """Aggregated rows: bin indices per feature (``codes``), row counts (``size``) and residual sums (``mass``)."""

    codes: np.ndarray
    size: np.ndarray
    mass: np.ndarray


def compute_bin_edges(sample_df: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Compute the edges of up to ``max_bins`` roughly equal-frequency bins for each column of a bounded sample."""
    return [
        _compute_feature_bin_edges(column, max_bins)
        for column in _to_column_arrays(collect_sample(sample_df).to_pandas())
    ]


def fit_trees(
    rows: DataFrame, edges: dict[str, np.ndarray], trees: int, depth: int, rate: float
) -> list[Tree]:
    """Fit boosted trees to ``y`` over all ``rows`` with squared-error loss, splitting features only at ``edges``.

    The first tree is unscaled; each later tree fits the residuals and is scaled by the learning rate, ``rate``.
    """
    row_count, abs_target_sum = rows.agg(count("*"), F.sum(F.abs("y"))).first()
    target_scale = 2.0 ** (math.frexp(abs_target_sum)[1] - _TARGET_BITS)
    cuts = [np.append(e, np.inf) for e in edges.values()]
    num_bins, fitted_trees = max(map(len, cuts)), []
    get_shared_dir(rows.sparkSession)
    blocks = previous_blocks = _build_binned_blocks(
        rows, row_count, edges, target_scale
    ).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        counts = _sum_over_blocks(
            blocks, lambda block: _build_histograms(block.codes, block.size, num_bins)
        )
        for iteration in range(1, trees + 1):
            residual_sums = _sum_over_blocks(
                blocks,
                lambda block: _build_histograms(block.codes, block.mass, num_bins),
            )
            if previous_blocks is not blocks:
                previous_blocks.unpersist()
            tree = _grow(
                blocks,
                np.stack([counts, residual_sums]),
                depth,
                rate if fitted_trees else 1.0,
            )
            thresholds = [
                float(cuts[feature_index].take(bin_index, mode="clip"))
                for feature_index, bin_index in zip(tree.axes, tree.cuts)
            ]
            fitted_trees.append(
                Tree(
                    tree.axes, thresholds, [leaf * target_scale for leaf in tree.leaves]
                )
            )
            previous_blocks, blocks = blocks, blocks.map(
                partial(_update_residuals, tree)
            ).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
    return fitted_trees


def prediction(trees: Sequence[Tree], features: Sequence[str]) -> Column:
    """Predict from ``features`` by summing each row's leaf values across all trees."""

    @pandas_udf("double")
    def predict(batch: pd.DataFrame) -> pd.Series:
        columns = _to_column_arrays(batch)
        return pd.Series(
            sum(
                np.take(tree.leaves, _route_to_nodes(columns, tree.axes, tree.cuts))
                for tree in trees
            )
        )

    return predict(struct(*features))


def _to_column_arrays(rows: pd.DataFrame) -> np.ndarray:
    columns = np.ascontiguousarray(rows.to_numpy(float).T)
    if np.isnan(columns).any():
        raise ValueError("Boosted trees take neither nulls nor NaN")
    return columns


def _round_values(values: np.ndarray) -> np.ndarray:
    """Round values so that run-to-run floating-point noise in monetary sums does not change the fit."""
    return values.round(6)


def _compute_feature_bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    values, counts = np.unique(_round_values(sample), return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    rows_per_bin = len(sample) / max_bins
    edges = []
    if len(values) <= max_bins:
        return midpoints
    for midpoint, next_midrank in zip(midpoints, (counts.cumsum() - counts / 2)[1:]):
        if next_midrank > rows_per_bin * (len(edges) + 1):
            edges.append(midpoint)
    return np.array(edges)


def _build_binned_blocks(
    rows: DataFrame, row_count: int, edges: dict[str, np.ndarray], target_scale: float
) -> RDD[_Block]:
    code_dtype = np.min_scalar_type(max(map(len, edges.values())))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y, *columns = _round_values(_to_column_arrays(batch.to_pandas()))
            codes = np.column_stack(
                [
                    e.searchsorted(x).astype(code_dtype)
                    for e, x in zip(edges.values(), columns)
                ]
            )
            record_type = pa.binary(len(edges) * code_dtype.itemsize)
            packed_codes = pa.Array.from_buffers(
                record_type, len(codes), [None, pa.py_buffer(codes.tobytes())]
            )
            yield pa.record_batch(
                {
                    "codes": packed_codes.cast(pa.binary()),
                    "units": np.rint(y / target_scale),
                }
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
            table = pa.Table.from_batches(block_batches)
            sums = {
                name: [table[name].to_numpy().astype(float).tobytes()]
                for name in ("size", "mass")
            }
            yield pa.record_batch(
                {"codes": [b"".join(table["codes"].to_numpy())], **sums}
            )

    def unpack(row: Row) -> _Block:
        codes = np.frombuffer(row.codes, code_dtype).reshape(-1, len(edges))
        counts = np.frombuffer(row.size)
        return _Block(
            codes.T.copy(),
            counts.astype(np.min_scalar_type(int(counts.max()))),
            np.frombuffer(row.mass),
        )

    min_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _MIN_ROWS_PER_TASK),
    )
    return (
        rows.select("y", *edges)
        .mapInArrow(encode, "codes binary, units double")
        .groupBy("codes")
        .agg(count("*").alias("size"), F.sum("units").alias("mass"))
        .repartition(
            max(min_partitions, math.ceil(row_count / _MAX_ROWS_PER_TASK)),
            xxhash64("codes"),
        )
        .mapInArrow(pack, "codes binary, size binary, mass binary")
        .rdd.map(unpack)
    )


def _sum_over_blocks(
    blocks: RDD[_Block], map_func: Callable[[_Block], np.ndarray]
) -> np.ndarray:
    return blocks.map(map_func).treeReduce(
        np.add,
        depth=1 if blocks.getNumPartitions() <= _MAX_DIRECT_REDUCE_PARTITIONS else 2,
    )


def _build_histograms(
    codes: np.ndarray, weights: np.ndarray, num_bins: int
) -> np.ndarray:
    weights = np.asarray(weights, float)
    return np.stack(
        [np.bincount(feature_codes, weights, num_bins) for feature_codes in codes]
    )


def _route_to_nodes(
    columns: np.ndarray, split_features: Sequence[int], cuts: Sequence[float]
) -> np.ndarray:
    """Return each row's node index within the level below the last splits in ``split_features`` and ``cuts``."""
    node_indices = np.zeros(columns.shape[1], np.min_scalar_type(len(split_features)))
    for level in range(len(split_features).bit_length()):
        level_offset = (1 << level) - 1
        goes_right = np.zeros(len(node_indices), bool)
        for node in range(1 << level):
            goes_right |= (node_indices == node) & (
                columns[split_features[level_offset + node]] > cuts[level_offset + node]
            )
        node_indices = node_indices + node_indices + goes_right
    return node_indices


def _update_residuals(tree: Tree, block: _Block) -> _Block:
    predictions = np.take(
        tree.leaves, _route_to_nodes(block.codes, tree.axes, tree.cuts)
    )
    return block._replace(mass=block.mass - block.size * predictions)


def _grow(blocks: RDD[_Block], root_hist: np.ndarray, depth: int, rate: float) -> Tree:
    """Grow one tree with bin indices as thresholds. Histogram axes are (count or residual sum, feature, node, bin)."""
    split_features = []
    cuts = []
    histogram = root_hist[:, :, None]
    means = root_hist[1, 0].sum() / root_hist[0, 0].sum()
    for level in range(1, depth + 1):
        best_features, best_bins, (counts, residual_sums) = _find_best_splits(histogram)
        split_features = split_features + best_features.tolist()
        cuts = cuts + best_bins.tolist()
        means = residual_sums / np.maximum(counts, 1)
        if level < depth:
            # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
            is_right_smaller = counts[:, 1] < counts[:, 0]
            smaller_hist = _sum_over_blocks(
                blocks,
                partial(
                    _build_child_histograms,
                    split_features,
                    cuts,
                    is_right_smaller,
                    root_hist.shape[-1],
                ),
            )
            left_hist = np.where(
                is_right_smaller[:, None], histogram - smaller_hist, smaller_hist
            )
            histogram = np.stack([left_hist, histogram - left_hist], axis=3).reshape(
                *root_hist.shape[:2], -1, root_hist.shape[-1]
            )
    return Tree(split_features, cuts, np.rint(rate * means).ravel().tolist())


def _build_child_histograms(
    split_features: list[int],
    cuts: list[int],
    is_right_smaller: np.ndarray,
    num_bins: int,
    block: _Block,
) -> np.ndarray:
    node_indices = _route_to_nodes(block.codes, split_features, cuts)
    row_indices = np.flatnonzero(
        np.column_stack([~is_right_smaller, is_right_smaller])
        .ravel()
        .take(node_indices)
    )
    flat_bins = (
        block.codes.take(row_indices, axis=1)
        + (node_indices[row_indices] >> 1).astype(
            np.min_scalar_type(len(is_right_smaller) * num_bins)
        )
        * num_bins
    )
    histograms = [
        _build_histograms(
            flat_bins, weights[row_indices], len(is_right_smaller) * num_bins
        )
        for weights in (block.size, block.mass)
    ]
    return np.stack(histograms).reshape(
        2, len(flat_bins), len(is_right_smaller), num_bins
    )


def _find_best_splits(
    histogram: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split feature, last left bin and child totals. With no gain, all rows go left."""
    _, _, num_nodes, num_bins = histogram.shape
    left_totals = histogram.cumsum(axis=3).swapaxes(1, 2).reshape(2, num_nodes, -1)
    counts, residual_sums = child_totals = np.stack(
        [left_totals, left_totals[..., -1:] - left_totals], axis=3
    )
    gain = (
        counts.prod(axis=2)
        * np.diff(residual_sums / np.maximum(counts, 1))[..., 0] ** 2
    )
    best_splits = np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), num_bins - 1)
    return (
        *np.divmod(best_splits, num_bins),
        child_totals[:, np.arange(num_nodes), best_splits],
    )
