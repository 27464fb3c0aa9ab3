"""Compute core distances and a sparse equivalent of the complete mutual-reachability graph.

Clusters depend only on the connected components at each edge-length threshold. An edge can be pruned if its
endpoints are connected by a path with no longer edge. Three bounds prove this for nearly all edges:

* Within a cell, the minimum spanning tree replaces all other edges. Each point's *reach* is the longest edge
  on its tree path to the cell's densest point, the *hub*.
* Each point queries other cells for neighbours within its reach. This is the first pass.
* Any remaining edge is longer than the reach of both endpoints, so it matters only if it is shorter than
  the best known bottleneck distance between their hubs. The second pass uses that distance as its radius.

The number of shuffles is fixed, and only points near a boundary or in sparse regions are sent to other cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, row_number, size

from paylens.kernels.geometry import (
    bottleneck_order,
    min_box_distance,
    find_nearest_neighbors,
    build_minimum_spanning_tree,
)
from paylens.operators.density.cells import (
    CellIndex,
    Record,
    flat_map_records,
    pack_cells,
    get_coordinates,
    explode_arrays,
)
from paylens.session import checkpoint

_POINTS_SCHEMA = "point array<long>, place array<double>"
_NEIGHBOUR_QUERY_SCHEMA = f"cell int, home int, {_POINTS_SCHEMA}, radius array<double>"
_TREE_DISTANCES_SCHEMA = "core array<double>, reach array<double>"

# Number of best cross-cell edges per cell used to estimate bottleneck distances between hubs. A lower value
# would widen the second pass's search radius, but could not change its result.
_CROSS_EDGES_PER_CELL = 8


def build_reachability_graph(
    points: DataFrame, num_neighbours: int, min_core_distance: float = 0.0
) -> tuple[DataFrame, DataFrame]:
    """Build vertices ``(point, weight, core)`` and edges ``(a, b, length)`` from ``(point, place, weight, cell)``.

    The total weight must exceed ``num_neighbours``. Core distances are clamped to at least ``min_core_distance``.
    """
    points_df = points.select("point", "place", "weight", "cell")
    packed_cells = checkpoint(pack_cells(points_df))
    cell_index = CellIndex.of(packed_cells)
    cells_with_core = pack_cells(
        points_df.join(
            _compute_core_distances(packed_cells, cell_index, num_neighbours), "point"
        )
    )
    trees = checkpoint(
        _build_cell_spanning_trees(
            cell_index.spread(cells_with_core, "cell"), min_core_distance
        )
    )

    intra_cell_edges = explode_arrays(
        trees.select(col("point").alias("a"), col("parent").alias("b"), "length")
    )
    edges = intra_cell_edges.unionByName(
        _build_cross_cell_edges(trees.drop("parent", "length", "weight"), cell_index)
    )
    return explode_arrays(trees.select("point", "weight", "core")), edges.filter(
        col("a") != col("b")
    )


def _compute_core_upper_bounds(cell: Record, num_neighbours: int) -> np.ndarray:
    """Compute core distances using only this cell's points; infinite if their total weight is too low."""
    indexes, distances = find_nearest_neighbors(
        get_coordinates(cell), get_coordinates(cell), num_neighbours + 1
    )
    return np.where(
        cell["weight"][indexes].cumsum(axis=1) > num_neighbours, distances, np.inf
    ).min(axis=1)


def _build_neighbour_queries(
    cell: Record, targets: Iterator[tuple], *extra_columns: str
) -> Iterator[Record]:
    for target_cell, selected, radius in targets:
        query = {
            "cell": target_cell,
            "home": cell["cell"],
            "radius": radius,
            "place": get_coordinates(cell)[selected].ravel(),
        }
        yield query | {name: cell[name][selected] for name in ("point", *extra_columns)}


def _compute_core_distances(
    packed_cells: DataFrame, cell_index: CellIndex, num_neighbours: int
) -> DataFrame:
    """Compute core distances by taking an upper bound from each point's own cell, then querying the cells within it."""
    required_weight = num_neighbours + 1

    def build_queries(cell: Record) -> Iterator[Record]:
        upper_bounds = np.minimum(
            _compute_core_upper_bounds(cell, num_neighbours),
            cell_index.radius_holding(cell["cell"], required_weight),
        )
        return _build_neighbour_queries(
            cell, cell_index.visits(get_coordinates(cell), upper_bounds)
        )

    def find_candidates(query: Record) -> Iterator[Record]:
        indexes, distances = find_nearest_neighbors(
            get_coordinates(query), get_coordinates(query, "host_"), required_weight
        )
        in_radius = distances <= query["radius"][:, None]
        point_ids = np.repeat(query["point"], in_radius.sum(axis=1))
        yield {
            "point": point_ids,
            "distance": distances[in_radius],
            "weight": query["host_weight"][indexes[in_radius]],
        }

    queries = cell_index.deliver(
        flat_map_records(
            cell_index.spread(packed_cells, "cell"),
            build_queries,
            _NEIGHBOUR_QUERY_SCHEMA,
        ),
        packed_cells,
    )
    candidates = explode_arrays(
        flat_map_records(
            queries,
            find_candidates,
            "point array<long>, distance array<double>, weight array<long>",
        )
    )
    return (
        candidates.withColumn(
            "within",
            F.sum("weight").over(Window.partitionBy("point").orderBy("distance")),
        )
        .filter(col("within") >= required_weight)
        .groupBy("point")
        .agg(F.min("distance").alias("core"))
    )


def _build_cell_spanning_trees(
    packed_cells: DataFrame, min_core_distance: float
) -> DataFrame:
    """Build each cell's minimum spanning tree, with points in traversal order starting from the hub."""

    def build_tree(cell: Record) -> Iterator[Record]:
        core = np.maximum(cell["core"], min_core_distance)
        order, parents, lengths = build_minimum_spanning_tree(
            get_coordinates(cell), core
        )
        yield {
            "cell": cell["cell"],
            "point": cell["point"][order],
            "weight": cell["weight"][order],
            "core": core[order],
            "place": get_coordinates(cell)[order].ravel(),
            "parent": cell["point"][parents],
            "length": lengths,
            "reach": np.maximum.accumulate(lengths),
        }

    tree_schema = "weight array<long>, parent array<long>, length array<double>"
    return flat_map_records(
        packed_cells,
        build_tree,
        f"cell int, {_POINTS_SCHEMA}, {_TREE_DISTANCES_SCHEMA}, {tree_schema}",
    )


def _build_cross_cell_edges(trees: DataFrame, cell_index: CellIndex) -> DataFrame:
    def find_targets_within_reach(cell: Record) -> Iterator[tuple]:
        return cell_index.visits(
            get_coordinates(cell),
            cell["reach"],
            np.where(cell_index.cells == cell["cell"], -np.inf, np.inf),
        )

    first_pass = _query_neighbour_cells(trees, cell_index, find_targets_within_reach)
    hub_edges = _build_hub_spanning_tree(trees)
    positions, gaps = _compute_hub_bottleneck_order(first_pass, hub_edges, cell_index)

    def find_targets_within_bottleneck(cell: Record) -> Iterator[tuple]:
        # Query only cells later in the order, so that each pair of cells is processed once.
        cell_position = positions[cell_index.index(cell["cell"])]
        bottlenecks = np.concatenate(
            [
                np.full(cell_position + 1, -np.inf),
                np.maximum.accumulate(gaps[cell_position + 1 :]),
            ]
        )
        return cell_index.visits(
            get_coordinates(cell), cell_radius=bottlenecks[positions]
        )

    second_pass = _query_neighbour_cells(
        trees, cell_index, find_targets_within_bottleneck
    )
    hub_edges_df = trees.sparkSession.createDataFrame(
        hub_edges.select(["a", "b", "length"])
    )
    return explode_arrays(
        first_pass.unionByName(second_pass).select("a", "b", "length")
    ).unionByName(hub_edges_df)


def _query_neighbour_cells(
    trees: DataFrame,
    cell_index: CellIndex,
    find_targets: Callable[[Record], Iterator[tuple]],
) -> DataFrame:
    """Query other cells and return each query's cross-cell edges and hub-to-hub bottleneck distance (``path``)."""

    def build_queries(cell: Record) -> Iterator[Record]:
        return _build_neighbour_queries(cell, find_targets(cell), "core", "reach")

    def find_cross_edges(query: Record) -> Iterator[Record]:
        query_indexes, host_indexes = _filter_within_radius(
            get_coordinates(query), query["radius"], get_coordinates(query, "host_")
        )
        if not len(query_indexes):
            return
        point_ids, core, reach = (
            np.concatenate(
                [query[name][query_indexes], query[f"host_{name}"][host_indexes]]
            )
            for name in ("point", "core", "reach")
        )
        a, b, lengths = build_minimum_spanning_tree(
            np.concatenate(
                [
                    get_coordinates(query)[query_indexes],
                    get_coordinates(query, "host_")[host_indexes],
                ]
            ),
            core,
        )
        is_cross_edge = (a < len(query_indexes)) != (b < len(query_indexes))
        a = a[is_cross_edge]
        b = b[is_cross_edge]
        lengths = lengths[is_cross_edge]
        bottleneck = np.max([lengths, reach[a], reach[b]], axis=0).min()
        edges = {"a": point_ids[a], "b": point_ids[b], "length": lengths}
        yield {
            "cell": query["cell"],
            "home": query["home"],
            "path": bottleneck,
            **edges,
        }

    queries = flat_map_records(
        trees, build_queries, f"{_NEIGHBOUR_QUERY_SCHEMA}, {_TREE_DISTANCES_SCHEMA}"
    )
    output_schema = "cell int, home int, path double, a array<long>, b array<long>, length array<double>"
    return checkpoint(
        flat_map_records(
            cell_index.deliver(queries, trees), find_cross_edges, output_schema
        )
    )


def _filter_within_radius(
    query_coords: np.ndarray, radius: np.ndarray, host_coords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of query points with a host-cell point within their radius, and of host points near them."""
    host_indexes = np.flatnonzero(
        min_box_distance(
            host_coords, host_coords, query_coords.min(axis=0), query_coords.max(axis=0)
        )
        <= radius.max()
    )
    if not len(host_indexes):
        return host_indexes, host_indexes
    query_indexes = np.flatnonzero(
        find_nearest_neighbors(query_coords, host_coords[host_indexes], 1)[1].ravel()
        <= radius
    )
    if len(query_indexes):
        host_indexes = host_indexes[
            find_nearest_neighbors(
                host_coords[host_indexes], query_coords[query_indexes], 1
            )[1].ravel()
            <= radius[query_indexes].max()
        ]
    return query_indexes, host_indexes


def _build_hub_spanning_tree(trees: DataFrame) -> pa.Table:
    """Build a spanning tree over the hubs (one per cell) to guarantee that the graph is connected."""
    hub_coords = F.slice("place", 1, (size("place") / size("point")).cast("int"))
    hubs = trees.select("cell", get("point", 0), get("core", 0), hub_coords).collect()
    cell_ids, point_ids, core, coords = map(np.array, zip(*hubs))
    a, b, lengths = (column[1:] for column in build_minimum_spanning_tree(coords, core))
    return pa.table(
        {
            "home": cell_ids[a],
            "cell": cell_ids[b],
            "a": point_ids[a],
            "b": point_ids[b],
            "length": lengths,
        }
    )


def _compute_hub_bottleneck_order(
    cross_edges: DataFrame, hub_edges: pa.Table, cell_index: CellIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the :func:`bottleneck_order` of the cells from the hub-to-hub paths found so far."""
    rank = row_number().over(Window.partitionBy("home").orderBy("path"))
    ranked = cross_edges.select(
        "home", "cell", col("path").alias("length"), rank.alias("rank")
    )
    known_edges = [
        *ranked.filter(col("rank") <= _CROSS_EDGES_PER_CELL).collect(),
        *hub_edges.to_pylist(),
    ]
    indexed_edges = [
        (cell_index.index(edge["home"]), cell_index.index(edge["cell"]), edge["length"])
        for edge in known_edges
    ]
    return bottleneck_order(len(cell_index.cells), indexed_edges)
