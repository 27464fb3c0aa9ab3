"""Test the executor-side kernels against their mathematical definitions. No Spark session is required."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paylens.kernels.boosting import fit_boosted, predict_boosted
from paylens.kernels.counting import count_preceding_smaller
from paylens.kernels.isolation import (
    LEAF,
    build_bounding_boxes,
    average_path_length,
    build_trees,
    make_scorer,
)
from paylens.kernels.seasonal import fit_seasonal, predict_seasonal

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
numbers = st.sampled_from([-1e300, -2.5, -0.0, 0.0, 1.0, 500.0]) | st.floats(-10, 10)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(numbers, st.integers(0, 3), st.booleans()), min_size=1, max_size=60
    )
)
def test_count_preceding_smaller_matches_brute_force(rows):
    values, weights, group_starts = map(np.array, zip(*rows))
    group_ids = np.cumsum(group_starts)
    expected = [
        weights[:i][(values[:i] < values[i]) & (group_ids[:i] == group_ids[i])].sum()
        for i in range(len(rows))
    ]
    assert count_preceding_smaller(values, weights, group_starts).tolist() == expected


@pytest.mark.parametrize("trees, sample_size", [(7, 256), (103, 16), (3, 2_000)])
def test_isolation_forest_scores_match_naive_tree_traversal(trees, sample_size):
    rng = np.random.default_rng(1)
    population = np.column_stack(
        [
            rng.random(3_000),
            rng.integers(0, 3, 3_000),
            np.ones(3_000),
            rng.random(3_000),
        ]
    )
    samples = np.concatenate(
        [rng.permutation(population)[:sample_size] for _ in range(trees)]
    )
    nodes = build_trees(
        samples,
        np.repeat(np.arange(trees), sample_size),
        (sample_size - 1).bit_length(),
        seed=3,
    )
    nodes_by_id = {(row.tree, row.node): row for row in nodes.itertuples()}
    boundary_point = np.full((1, 4), nodes["split_value"].iloc[0])
    points = np.concatenate([population[:40], boundary_point, [[9, 9, 9, -9]]])

    def compute_path_length(tree: int, point: np.ndarray) -> float:
        node, depth = nodes_by_id[tree, 1], 0
        while node.axis != LEAF:
            node = nodes_by_id[
                tree, 2 * node.node + (point[node.axis] >= node.split_value)
            ]
            depth = depth + 1
        return depth + average_path_length(node.sample_count)

    mean_lengths = np.array(
        [
            np.mean([compute_path_length(tree, point) for tree in range(trees)])
            for point in points
        ]
    )
    np.testing.assert_allclose(
        make_scorer(nodes)(points),
        2 ** (-mean_lengths / average_path_length(sample_size)),
    )
    assert 2 not in set(nodes["axis"])


def test_bounding_box_upper_bounds_are_tight_enough_to_prune_most_points():
    rng, size = np.random.default_rng(5), 100_000
    points = np.column_stack(
        [rng.poisson(0.3, size), rng.random(size), rng.lognormal(8, 1, size).round()]
    )
    nodes = build_trees(points[:25_600], np.repeat(np.arange(100), 256), 8, seed=3)
    (boxes, box_indices), scores, bound_scorer = (
        build_bounding_boxes(points, nodes),
        make_scorer(nodes)(points),
        make_scorer(nodes, True),
    )
    upper_bounds = bound_scorer(boxes)[box_indices]
    assert (upper_bounds >= scores).all() and (
        upper_bounds >= np.quantile(scores, 0.99)
    ).mean() < 0.1
    assert np.array_equal(
        bound_scorer(np.repeat(points[:500], 2, axis=1) * np.tile([1, -1], 3)),
        scores[:500],
    )


def test_boosted_trees_learn_feature_interaction():
    x = np.random.default_rng(2).random((400, 5))
    y = 100 * (x[:, 0] > 0.5) * (x[:, 1] > 0.3) + 20 * x[:, 2]
    model = fit_boosted(x[:300], y[:300], trees=100, depth=4, rate=0.1)
    assert np.abs(predict_boosted(model, x[300:], depth=4) - y[300:]).mean() < 3


def test_boosted_trees_are_stable_under_floating_point_noise():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 30, (60, 14)).astype(float)
    y = rng.lognormal(15, 1, 60)
    baseline, perturbed = (
        predict_boosted(
            fit_boosted(
                x[:40], y[:40] * (1 + noise * rng.normal(size=40)), 100, 4, 0.1
            ),
            x[40:],
            4,
        )
        for noise in (0, 1e-15)
    )
    np.testing.assert_allclose(baseline, perturbed, rtol=1e-9)


def test_seasonal_model_recovers_trend_seasonality_and_regressor():
    rng = np.random.default_rng(4)
    days = np.arange(20_000, 20_140)
    x = rng.poisson(20, (140, 1)).astype(float)
    y_true = (
        500
        + 2 * np.arange(140)
        + 4 * np.maximum(np.arange(140) - 50, 0)
        + 90 * (days % 7 == 2)
        + 7 * x[:, 0]
    )
    model = fit_seasonal(days[:120], x[:120], y_true[:120] + rng.normal(0, 5, 120))
    np.testing.assert_allclose(
        predict_seasonal(model, days[120:], x[120:]), y_true[120:], rtol=0.02
    )


@pytest.mark.parametrize("level", [0.0, 0.1, 1e9])
def test_seasonal_and_boosted_models_predict_constant_series(level):
    days = np.arange(4)
    x = np.full((4, 2), 0.1)
    y = np.full(4, level)
    x_test = np.array([[5.0, -5.0]])
    assert predict_seasonal(
        fit_seasonal(days, x, y), np.array([30]), x_test
    ) == pytest.approx(level)
    assert predict_boosted(fit_boosted(x, y, 10, 4, 0.1), x_test, 4) == pytest.approx(
        level
    )
