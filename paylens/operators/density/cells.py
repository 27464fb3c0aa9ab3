"""Spatial partitioning into cells of about a thousand points, and routing of points between neighbouring cells.

A cell is packed into one row of array columns, with one entry per point. A *query batch* is a packed row holding
only those points of its source cell (``home``) that must be compared against a target ``cell``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    flatten,
    inline,
    monotonically_increasing_id,
    pandas_udf,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paylens.kernels.geometry import DISTANCE_TOLERANCE, min_box_distance
from paylens.session import CELL_POINTS, checkpoint, collect_sample

# Limits the size of the sample and of the bounding box index sent to every task. Larger inputs get larger cells.
MAX_CELLS = 16_384
_SAMPLES_PER_CELL = 32

Record = dict[str, np.ndarray]


def assign_cells(points: DataFrame, point_count: int) -> DataFrame:
    """Assign each distinct ``place`` a ``cell`` and a ``point`` ID. Point IDs are consecutive within a cell."""
    partitioned_df = points.withColumn(
        "cell", _build_cell_id_expr(points, point_count)
    ).repartition("cell")
    sorted_df = partitioned_df.sortWithinPartitions("cell", "place")
    return checkpoint(sorted_df.withColumn("point", monotonically_increasing_id()))


def _build_cell_id_expr(points: DataFrame, point_count: int) -> Column:
    """Build an expression mapping ``place`` to a cell ID, using a k-d tree balanced on a sample."""
    points_per_cell = max(
        CELL_POINTS.of(points.sparkSession), math.ceil(point_count / MAX_CELLS)
    )
    leaf_size = min(_SAMPLES_PER_CELL, points_per_cell)
    sample = collect_sample(
        points.select("place").sample(fraction=leaf_size / points_per_cell, seed=0)
    )["place"]
    axes, thresholds, children = _build_kd_tree(np.array(sample.to_pylist()), leaf_size)

    @pandas_udf("int")
    def find_leaf(vectors: pd.Series) -> pd.Series:
        coords = np.stack(vectors)
        node = np.zeros(len(vectors), dtype=np.int64)
        while len(active := np.flatnonzero(children[node])):
            parent = node[active]
            node[active] = children[parent] + (
                coords[active, axes[parent]] >= thresholds[parent]
            )
        return pd.Series(node)

    return find_leaf("place")


def _build_kd_tree(sample: np.ndarray, leaf_size: int) -> tuple[np.ndarray, ...]:
    """Build a k-d tree as arrays of each node's split axis, threshold and left child index (0 for a leaf)."""
    regions, nodes = [sample], []
    for region in regions:
        if len(region) <= leaf_size:
            nodes.append((0, 0.0, 0))
            continue
        axis = int(np.argmax(region.std(axis=0) + (np.ptp(region, axis=0) > 0)))
        values, counts_below = np.unique(np.sort(region[:, axis]), return_index=True)
        threshold = values[1 + np.abs(counts_below[1:] - len(region) / 2).argmin()]
        nodes.append((axis, threshold, len(regions)))
        regions += [
            region[region[:, axis] < threshold],
            region[region[:, axis] >= threshold],
        ]
    return tuple(np.array(column) for column in zip(*nodes))


def pack_cells(points: DataFrame) -> DataFrame:
    """Pack points into one row of arrays per ``cell``, flattening all coordinates into a single array."""
    names = [name for name in points.columns if name != "cell"]
    grouped_df = points.groupBy("cell").agg(
        collect_list(struct(*names)).alias("members")
    )
    packed_df = grouped_df.select(
        "cell", *[col("members")[name].alias(name) for name in names]
    )
    return packed_df.withColumn("place", flatten("place"))


def get_coordinates(record: Record, prefix: str = "") -> np.ndarray:
    """Return a packed record's coordinates as a 2D array with one row per point."""
    return record[f"{prefix}place"].reshape(len(record[f"{prefix}point"]), -1)


def flat_map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply ``func`` to each packed row, producing zero or more packed rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_scalar(value: pa.Scalar):
        return (
            value.values.to_numpy()
            if isinstance(value, pa.ListScalar)
            else value.as_py()
        )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                results = list(
                    func(dict(zip(batch.schema.names, map(convert_scalar, row))))
                )
                if results:
                    yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def explode_arrays(df: DataFrame) -> DataFrame:
    """Zip the array columns and explode them into one row per element."""
    return df.select(inline(arrays_zip(*df.columns)))


@dataclass(frozen=True, eq=False)
class CellIndex:
    """Spatial index of each cell's bounding box and total weight, sorted by cell ID."""

    cells: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, packed_df: DataFrame) -> CellIndex:
        def compute_bounds(cell: Record) -> Iterator[Record]:
            coords = get_coordinates(cell)
            weight = cell["weight"].sum()
            yield {
                "cell": cell["cell"],
                "low": coords.min(axis=0),
                "high": coords.max(axis=0),
                "weight": weight,
            }

        bounds_df = flat_map_records(
            packed_df,
            compute_bounds,
            "cell int, low array<double>, high array<double>, weight long",
        )
        return cls(*map(np.array, zip(*sorted(bounds_df.collect()))))

    def index(self, cell_id):
        """Return the array index of a cell ID, or the indexes of an array of cell IDs."""
        return np.searchsorted(self.cells, cell_id)

    def radius_holding(self, cell_id: int, min_weight: int) -> float:
        """Return a radius guaranteed to enclose at least ``min_weight`` around every point in the cell."""
        idx = self.index(cell_id)
        max_distances = np.linalg.norm(
            np.maximum(self.high - self.low[idx], self.high[idx] - self.low), axis=1
        )
        order = np.argsort(max_distances)
        return (
            max_distances[
                order[np.searchsorted(np.cumsum(self.weight[order]), min_weight)]
            ]
            + DISTANCE_TOLERANCE
        )

    def visits(
        self,
        coords: np.ndarray,
        point_radius: np.ndarray | float = np.inf,
        cell_radius: np.ndarray | float = np.inf,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(cell ID, point indexes, search radii)`` for the points within range of each cell's bounding box.

        The search radius is the smaller of the point's radius and the cell's radius.
        """
        point_radius = np.broadcast_to(point_radius, len(coords))
        cell_radius = np.broadcast_to(cell_radius, len(self.cells))
        box_distances = min_box_distance(
            coords.min(axis=0), coords.max(axis=0), self.low, self.high
        )
        for idx in np.flatnonzero(
            box_distances <= np.minimum(cell_radius, point_radius.max())
        ):
            candidates = np.flatnonzero(point_radius >= box_distances[idx])
            radius = np.minimum(point_radius[candidates], cell_radius[idx])
            in_range = (
                min_box_distance(
                    coords[candidates],
                    coords[candidates],
                    self.low[idx],
                    self.high[idx],
                )
                <= radius
            )
            if in_range.any():
                yield int(self.cells[idx]), candidates[in_range], radius[in_range]

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys`` so Spark does not coalesce by size: packed rows are small but compute-heavy."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(min(len(self.cells), 2 * parallelism), *keys)

    def deliver(self, query_batches: DataFrame, packed_df: DataFrame) -> DataFrame:
        """Join each query batch to its target cell, prefixing the target's columns with ``host_``.

        A joined row never holds more than two cells, regardless of how many batches target the same cell.
        """
        target_cells = packed_df.withColumnsRenamed(
            {name: f"host_{name}" for name in packed_df.columns if name != "cell"}
        )
        return self.spread(query_batches.join(target_cells, "cell"), "cell", "home")
