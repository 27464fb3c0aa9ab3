"""Daily revenue forecasters. ``fit`` returns a fitted copy, and ``predict`` adds a column named after the model.

A single series has one row per calendar day, far too few for distributed training. Spark therefore parallelises
across series and fits each within a single task. The pooled model covers many series and uses distributed training.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, when, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from paylens.errors import NotFittedError
from paylens.files import exists
from paylens.kernels.boosting import fit_boosted, predict_boosted
from paylens.kernels.seasonal import fit_seasonal, predict_seasonal
from paylens.operators.daily_series import FORECAST_FEATURES
from paylens.operators.pooled_boosting import (
    Tree,
    compute_bin_edges,
    fit_trees,
    prediction,
)
from paylens.session import group_for_compute
from paylens.sources.storage import publish

SEASONAL_REGRESSORS = (
    "education_txn_count",
    "foreign_card_count",
    "y_lag_1",
    "y_lag_7",
)

_SERIES_KEY = "series"

_MIN_ROWS_FOR_BIN_EDGES = 10_000
_TREE_SCHEMA = (
    "tree int, features array<string>, cuts array<double>, leaves array<double>"
)

# Floating-point sums of amounts vary slightly between runs. Round model inputs to keep fits reproducible.
_DECIMALS = 6

Parameters = dict[str, np.ndarray]


class Forecaster(Protocol):
    """Interface that members of an :class:`Ensemble` must implement."""

    name: str

    def fit(self, train_df: DataFrame, keys: Sequence[str] = ()) -> Self: ...

    def predict(self, df: DataFrame) -> DataFrame: ...

    def save(self, model_dir: str) -> None: ...

    def load(self, spark: SparkSession, model_dir: str) -> Self: ...


def _stored(spark: SparkSession, model_dir: str, name: str) -> str:
    if not exists(spark, f"{model_dir}/{name}"):
        raise NotFittedError(f"There is no {name} model in {model_dir}")
    return f"{model_dir}/{name}"


@dataclass(frozen=True, eq=False, kw_only=True)
class SeriesForecaster(ABC):
    """Base class for per-series models. ``table`` holds one row per series with its keys and parameter arrays."""

    parameter_names: ClassVar[tuple[str, ...]]

    name: str
    features: tuple[str, ...]
    table: DataFrame | None = None

    @abstractmethod
    def _fit(self, days: np.ndarray, x: np.ndarray, y: np.ndarray) -> Parameters: ...

    @abstractmethod
    def _predict(
        self, params: Parameters, days: np.ndarray, x: np.ndarray
    ) -> np.ndarray: ...

    def fit(self, train_df: DataFrame, keys: Sequence[str] = ()) -> Self:
        """Fit a model of ``y`` for each group of ``keys``. Without keys, ``train_df`` is treated as one series."""
        model = replace(self, table=None)

        def fit_series(series: pa.Table) -> pa.Table:
            series = series.sort_by("ds")
            params = model._fit(*model._inputs(series), series["y"].to_numpy())
            return pa.table(
                {key: series[key][:1] for key in keys}
                | {name: [params[name]] for name in params}
            )

        param_fields = [
            StructField(name, ArrayType(DoubleType())) for name in self.parameter_names
        ]
        schema = StructType([*(train_df.schema[key] for key in keys), *param_fields])
        grouped = _group_by_series(
            train_df.select(*keys, "ds", "y", *self.features), keys
        )
        return replace(self, table=grouped.applyInArrow(fit_series, schema))

    def predict(self, df: DataFrame) -> DataFrame:
        """Score each row with the model for its series. The prediction is null if the series has no model."""
        model = replace(self, table=None)
        params_df = self._fitted_table()

        def predict_series(series: pa.Table, params_table: pa.Table) -> pa.Table:
            predictions = pa.nulls(len(series), pa.float64())
            if len(params_table) and len(series):
                params = {
                    name: params_table[name][0].values.to_numpy()
                    for name in model.parameter_names
                }
                predictions = pa.array(model._predict(params, *model._inputs(series)))
            return series.drop_columns(_SERIES_KEY).append_column(
                model.name, predictions
            )

        keys = tuple(
            name for name in params_df.columns if name not in self.parameter_names
        )
        schema = StructType([*df.schema, StructField(self.name, DoubleType())])
        return (
            _group_by_series(df, keys)
            .cogroup(_group_by_series(params_df, keys))
            .applyInArrow(predict_series, schema)
        )

    def save(self, model_dir: str) -> None:
        """Write the parameter table to ``model_dir`` under the model's name."""
        publish(self._fitted_table(), model_dir, self.name)

    def load(self, spark: SparkSession, model_dir: str) -> Self:
        """Return a copy of this model with the parameters saved by an identically configured model."""
        return replace(
            self, table=spark.read.parquet(_stored(spark, model_dir, self.name))
        )

    def _fitted_table(self) -> DataFrame:
        if self.table is None:
            raise NotFittedError(f"The {self.name} model has not been fitted")
        return self.table

    def _inputs(self, series: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        x = (
            np.column_stack([series[name].to_numpy() for name in self.features])
            .astype(float)
            .round(_DECIMALS)
        )
        return series["ds"].cast(pa.int32()).to_numpy(), x


def _group_by_series(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by the series keys. Aliasing every column lets two DataFrames with shared lineage be cogrouped."""
    series_key = struct(lit(True).alias("is_series"), *keys).alias(_SERIES_KEY)
    keyed_df = df.select(series_key, *[col(name).alias(name) for name in df.columns])
    return (
        group_for_compute(keyed_df, _SERIES_KEY)
        if keys
        else keyed_df.groupBy(_SERIES_KEY)
    )


@dataclass(frozen=True, eq=False, kw_only=True)
class BoostedForecaster(SeriesForecaster):
    """Gradient-boosted trees per series.

    The default features include same-day counts and charges, which introduces look-ahead bias in backtests.
    Exclude them from ``features`` to evaluate a forecast made before the day begins.
    """

    parameter_names = ("base", "features", "cuts", "leaves")

    name: str = "boosted"
    features: tuple[str, ...] = FORECAST_FEATURES
    trees: int = 100
    depth: int = 4
    rate: float = 0.1

    def _fit(self, days: np.ndarray, x: np.ndarray, y: np.ndarray) -> Parameters:
        return fit_boosted(x, y, self.trees, self.depth, self.rate)

    def _predict(
        self, params: Parameters, days: np.ndarray, x: np.ndarray
    ) -> np.ndarray:
        return predict_boosted(params, x, self.depth)


@dataclass(frozen=True, eq=False, kw_only=True)
class SeasonalForecaster(SeriesForecaster):
    """Piecewise-linear trend, weekly seasonality and linear regressors per series."""

    parameter_names = ("level", "knots", "effects")

    name: str = "seasonal"
    features: tuple[str, ...] = SEASONAL_REGRESSORS

    def _fit(self, days: np.ndarray, x: np.ndarray, y: np.ndarray) -> Parameters:
        return fit_seasonal(days, x, y)

    def _predict(
        self, params: Parameters, days: np.ndarray, x: np.ndarray
    ) -> np.ndarray:
        return predict_seasonal(params, days, x)


@dataclass(frozen=True, eq=False, kw_only=True)
class PooledBoostedForecaster:
    """A single gradient-boosted tree model for all series, trained across the cluster."""

    name: str = "pooled"
    features: tuple[str, ...] = FORECAST_FEATURES
    trees: int = 100
    depth: int = 4
    rate: float = 0.1
    bins: int = 256
    seed: int = 42
    model: list[Tree] | None = None

    def fit(self, train_df: DataFrame, keys: Sequence[str] = ()) -> Self:
        """Fit ``y`` on all rows. ``keys`` are not features; they are hashed with ``ds`` to sample rows for binning."""
        row_count = train_df.count()
        if not row_count:
            raise NotFittedError(f"There are no rows to train the {self.name} model on")
        uniform_hash = shiftrightunsigned(
            xxhash64(*keys, "ds", lit(self.seed)), 11
        ) / float(2**53)
        sample_df = train_df.filter(
            uniform_hash < max(self.bins**2, _MIN_ROWS_FOR_BIN_EDGES) / row_count
        ).select(*self.features)
        bin_edges = dict(zip(self.features, compute_bin_edges(sample_df, self.bins)))
        return replace(
            self,
            model=fit_trees(train_df, bin_edges, self.trees, self.depth, self.rate),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Score any rows that have the feature columns, including rows from unseen series."""
        return df.withColumn(self.name, prediction(self._fitted_model(), self.features))

    def save(self, model_dir: str) -> None:
        """Write the model to ``model_dir`` under its name, with one row per tree."""
        rows = [
            (
                tree_index,
                [self.features[feature_index] for feature_index in tree.axes],
                tree.cuts,
                tree.leaves,
            )
            for tree_index, tree in enumerate(self._fitted_model())
        ]
        publish(
            SparkSession.active().createDataFrame(rows, _TREE_SCHEMA).repartition(1),
            model_dir,
            self.name,
        )

    def load(self, spark: SparkSession, model_dir: str) -> Self:
        """Load the model written by :meth:`save`."""
        rows = sorted(
            spark.read.parquet(_stored(spark, model_dir, self.name)).collect()
        )
        trees = [
            Tree(
                [self.features.index(name) for name in row.features],
                row.cuts,
                row.leaves,
            )
            for row in rows
        ]
        return replace(self, model=trees)

    def _fitted_model(self) -> list[Tree]:
        if self.model is None:
            raise NotFittedError(f"The {self.name} model has not been fitted")
        return self.model


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A weighted sum of forecasters. Revenue cannot be negative, so the sum (but not its members) is clipped at 0."""

    members: tuple[Forecaster, ...] = (BoostedForecaster(), SeasonalForecaster())
    weights: tuple[float, ...] = (0.6, 0.4)
    name: str = "ensemble"

    @property
    def columns(self) -> list[str]:
        """The columns that :meth:`predict` adds."""
        return [*(member.name for member in self.members), self.name]

    def fit(self, train_df: DataFrame, keys: Sequence[str] = ()) -> Self:
        """Fit every member on the same training data."""
        return replace(
            self, members=tuple(member.fit(train_df, keys) for member in self.members)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each member's prediction and their weighted sum."""
        for member in self.members:
            df = member.predict(df)
        weighted_sum = sum(
            weight * col(member.name)
            for member, weight in zip(self.members, self.weights, strict=True)
        )
        return df.withColumn(
            self.name, when(weighted_sum < 0, 0.0).otherwise(weighted_sum)
        )

    def save(self, model_dir: str) -> None:
        """Save every member to ``model_dir``."""
        for member in self.members:
            member.save(model_dir)

    def load(self, spark: SparkSession, model_dir: str) -> Self:
        """Load the members written by :meth:`save`."""
        return replace(
            self,
            members=tuple(member.load(spark, model_dir) for member in self.members),
        )
