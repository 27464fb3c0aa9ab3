"""Tests for density clustering against a top-down, brute-force reference that uses the full distance matrix."""

from functools import partial

import numpy as np
import pytest

from paylens.kernels.geometry import build_minimum_spanning_tree
from paylens.operators.density import NOISE, with_density_clusters
from paylens.operators.density.hierarchy import label_points
from paylens.session import (
    BLOCK_ROWS,
    CELL_POINTS,
    run_concurrently,
    temporary_settings,
)
from tests.brute_force import brute_force_clusters
from tests.builders import make_df
from tests.compare import to_pandas

AXES = ["x", "y", "z"]


def blobs(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    sizes = (90, 60, 40, 25, 8)
    clusters = [
        rng.normal(rng.uniform(-6, 6, 3), rng.uniform(0.1, 1), (size, 3))
        for size in sizes
    ]
    return np.concatenate([*clusters, rng.uniform(-12, 12, (40, 3))])


def lattice_with_copies(seed: int) -> np.ndarray:
    """Generate lattice points with many tied distances. A third of the rows are duplicates of one point."""
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [rng.integers(0, 9, (200, 3)) * [1, 2, 0], np.full((100, 3), 4)]
    ).astype(float)


def strings(seed: int) -> np.ndarray:
    """Generate points along dense parallel lines, mimicking profiles with integer features."""
    rng = np.random.default_rng(seed)
    return np.column_stack(
        [rng.integers(0, 3, 300), rng.integers(0, 2, 300) * 1.5, rng.normal(size=300)]
    )


def run_clustering(spark, points: np.ndarray, **options):
    rows = [
        {"key": index, **dict(zip(AXES, point))} for index, point in enumerate(points)
    ]
    result = with_density_clusters(
        make_df(spark, rows, "key long, x double, y double, z double"),
        "key",
        AXES,
        **options,
    )
    return to_pandas(result).sort_values("key")


def assert_matches_brute_force(
    spark, points: np.ndarray, min_cluster_size: int = 5
) -> None:
    core_distances, labels = brute_force_clusters(points, min_cluster_size)
    result = run_clustering(spark, points, min_cluster_size=min_cluster_size)
    np.testing.assert_allclose(result["core_distance"], core_distances, atol=1e-9)
    assert result["cluster"].tolist() == labels.tolist()


def test_clusters_match_brute_force_across_cell_and_block_sizes(spark):
    def check_case(
        make_points, seed: int, min_cluster_size: int, settings: dict
    ) -> None:
        session = spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting.key, value)
        assert_matches_brute_force(session, make_points(seed), min_cluster_size)

    cell_size_cases = [
        (blobs, 63, 5),
        (blobs, 10, 5),
        (blobs, 1, 5),
        (lattice_with_copies, 3, 5),
        (strings, 7, 2),
        (strings, 50, 5),
    ]
    cases = [
        (make_points, 1, 5, {}) for make_points in (blobs, lattice_with_copies, strings)
    ]
    cases += [
        (make_points, 2, size, {CELL_POINTS: cell_points})
        for make_points, cell_points, size in cell_size_cases
    ]
    cases += [
        (make_points, 3, size, {BLOCK_ROWS: 30})
        for make_points, size in [(blobs, 3), (lattice_with_copies, 5), (strings, 5)]
    ]
    run_concurrently(spark, *(partial(check_case, *case) for case in cases))


@pytest.mark.parametrize(("size", "batch_rows"), [(2, 10_000), (4, 10_000), (3, 7)])
def test_cluster_selection_matches_brute_force_with_tied_edge_lengths(
    spark, size, batch_rows
):
    rng = np.random.default_rng(size)
    points = []
    edges = []
    expected = []
    for graph_id in range(200):
        coords = rng.integers(0, [13, 5], (rng.integers(6, 60), 2)).astype(float)
        core_distances, labels = brute_force_clusters(coords, size)
        unique_idx, weights = np.unique(
            coords, axis=0, return_index=True, return_counts=True
        )[1:]
        point_ids = 100 * graph_id + unique_idx
        a, b, length = (
            column[1:]
            for column in build_minimum_spanning_tree(
                coords[unique_idx], core_distances[unique_idx]
            )
        )
        points += zip(
            point_ids.tolist(), weights.tolist(), core_distances[unique_idx].tolist()
        )
        edges += zip(point_ids[a].tolist(), point_ids[b].tolist(), length.tolist())
        expected += [
            sorted(point_ids[labels[unique_idx] == label])
            for label in range(labels.max() + 1)
        ]
    nodes = spark.createDataFrame(points, ["point", "weight", "core"])
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = to_pandas(
            label_points(
                nodes, spark.createDataFrame(edges, ["a", "b", "length"]), size
            )
        )
    assert sorted(
        sorted(group) for _, group in actual.groupby("label")["point"]
    ) == sorted(expected)


def test_entire_dataset_is_never_a_single_cluster(spark):
    result = run_clustering(spark, np.ones((20, 3)))
    assert set(result["cluster"]) == {NOISE}
    assert set(result["core_distance"]) == {0}


def test_too_few_rows_yield_noise_with_null_core_distance(spark):
    result = run_clustering(spark, blobs(4)[:5])
    assert result["cluster"].tolist() == [NOISE] * 5
    assert result["core_distance"].isna().all()


def test_grid_approximation_recovers_known_clusters(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(centre, 0.2, (700, 3)) for centre in (0, 3, 6)])
    labels = run_clustering(
        spark, points, min_cluster_size=50, neighbours=10, resolution=0.2
    )["cluster"].to_numpy()
    assert (labels == np.repeat([0, 1, 2], 700)).mean() > 0.99
