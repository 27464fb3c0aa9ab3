"""An additive model for one daily series: piecewise-linear trend, weekly seasonality and linear regressors.

It follows Taylor and Letham, "Forecasting at Scale" (2018), with Gaussian priors throughout, which makes the
fit a ridge regression. The intercept is never penalised, so the fit is no worse than the training mean.
"""

from __future__ import annotations

import numpy as np

_CHANGEPOINTS = 25
_CHANGEPOINT_RANGE = 0.8
_WEEKLY_ORDER = 3

# Prior standard deviations, for a series scaled to a maximum absolute value of 1 and a time span of 1.
_SLOPE_PRIOR = 5.0
_CHANGEPOINT_PRIOR = 0.07
_EFFECT_PRIOR = 10.0


def _build_design_matrix(
    days: np.ndarray, x: np.ndarray, knots: np.ndarray
) -> np.ndarray:
    """Stack days since the first knot, a hinge feature per changepoint, weekly Fourier terms and regressors."""
    angles = np.outer(days % 7, np.arange(1, _WEEKLY_ORDER + 1)) * (2 * np.pi / 7)
    hinge_features = np.maximum(days[:, None] - knots[1:], 0)
    return np.column_stack(
        [days - knots[0], hinge_features, np.sin(angles), np.cos(angles), x]
    )


def fit_seasonal(
    days: np.ndarray, x: np.ndarray, y: np.ndarray
) -> dict[str, np.ndarray]:
    """Fit ``y`` on day numbers and regressors, and return the model parameters in the units of the inputs."""
    span = max(np.ptp(days), 1)
    n_changepoints = min(_CHANGEPOINTS, len(days) // 2)
    knots = days.min() + np.linspace(0, _CHANGEPOINT_RANGE * span, n_changepoints + 1)
    design = _build_design_matrix(days, x, knots)
    x_std = x.std(axis=0)
    has_variance = x_std > 1e-9 * np.abs(x).max(axis=0)
    priors = np.concatenate(
        [
            [_SLOPE_PRIOR / span],
            np.full(n_changepoints, _CHANGEPOINT_PRIOR / span),
            np.full(2 * _WEEKLY_ORDER, _EFFECT_PRIOR),
            np.divide(
                _EFFECT_PRIOR, x_std, out=np.zeros_like(x_std), where=has_variance
            ),
        ]
    )
    feature_means = design.mean(axis=0)
    y_scale = np.abs(y).max() or 1.0
    features = (design - feature_means) * priors
    target = (y - y.mean()) / y_scale
    gram = features.T @ features
    moments = features.T @ target

    # The noise variance is the ridge penalty. Start from the total variance, then re-estimate it from the residuals.
    weights = np.zeros(len(priors))
    for _ in range(2):
        noise_variance = max(
            np.var(target - features @ weights), 0.01 * np.var(target), 1e-6
        )
        weights = np.linalg.solve(gram + noise_variance * np.eye(len(priors)), moments)
    effects = weights * priors * y_scale
    return {
        "level": np.array([y.mean() - feature_means @ effects]),
        "knots": knots,
        "effects": effects,
    }


def predict_seasonal(
    model: dict[str, np.ndarray], days: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Predict values for the given days and regressors using a model from :func:`fit_seasonal`."""
    return (
        model["level"]
        + _build_design_matrix(days, x, model["knots"]) @ model["effects"]
    )
