"""Isolation forests that train on a bounded sample drawn in Spark, score every row, and are stored as tables.

Each tree samples ``sample_size`` rows from the full dataset by hashing the row ``id`` and the tree index, so
the model is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from io import BytesIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    floor,
    inline,
    lit,
    pandas_udf,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from paylens.errors import NotFittedError
from paylens.functions.times import explode_following_days
from paylens.kernels.isolation import build_bounding_boxes, build_trees, make_scorer
from paylens.session import BLOCK_ROWS, collect_sample, group_for_compute, scratch_table
from paylens.sources.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from paylens.sources.storage import publish, read_table

# Risk is the anomaly score shifted so that the model's threshold maps to this value.
RISK_CUTOFF = 0.5

TRAINING_DAYS = 90
MIN_TRAINING_ROWS = 50

NODE_SCHEMA = build_schema(
    tree=IntegerType(),
    node=IntegerType(),
    feature=TEXT,
    split_value=DOUBLE,
    sample_count=IntegerType(),
    train_rows=LONG,
    threshold=DOUBLE,
)
DAILY_NODE_SCHEMA = StructType([*NODE_SCHEMA, StructField("ds", DATE)])

_SCORE_BINS = 100_000
_DAYS_PER_PERIOD = 32
_PARTITIONS_PER_BLOCK = 2
_SCORE_FLOOR_ROWS = 8_192


def _axes_to_feature_names(
    nodes: pd.DataFrame, features: Sequence[str]
) -> pd.DataFrame:
    return nodes.assign(feature=np.array([*features, None])[nodes["axis"]]).drop(
        columns="axis"
    )


def _feature_names_to_axes(
    nodes: pd.DataFrame, features: Sequence[str]
) -> pd.DataFrame:
    return nodes.assign(axis=pd.Index(features).get_indexer(nodes["feature"]))


def _build_scorer(
    nodes: pd.DataFrame, features: Sequence[str]
) -> Callable[[np.ndarray], np.ndarray]:
    return make_scorer(_feature_names_to_axes(nodes, features))


def _deserialize_nodes(nodes: bytes) -> pd.DataFrame:
    return pd.read_parquet(BytesIO(nodes), use_threads=False)


@dataclass(frozen=True, eq=False)
class ForestModel:
    """A fitted isolation forest. Its size depends on the number and depth of the trees, not on the data volume."""

    nodes: pd.DataFrame
    train_rows: int
    threshold: float

    def anomaly_score(self) -> Column:
        """Compute a score between 0 and 1 from the feature columns. Supports batch and streaming DataFrames."""
        nodes = self.nodes
        features = sorted(self.nodes["feature"].dropna().unique())
        if not features:
            return lit(0.5)

        @pandas_udf(DOUBLE)
        def anomaly_score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            scorer = _build_scorer(nodes, features)
            return (pd.Series(scorer(batch.to_numpy())) for batch in batches)

        return anomaly_score(
            struct(*[col(name).cast(DOUBLE).alias(name) for name in features])
        )

    def risk(self) -> Column:
        """Return the risk score, which exceeds ``RISK_CUTOFF`` if and only if the row is classified as an anomaly."""
        return self.anomaly_score() - self.threshold + RISK_CUTOFF

    def save(self, spark: SparkSession, model_dir: str) -> DataFrame:
        """Save the model to ``model_dir`` with one row per node, and return that table."""
        rows = self.nodes.assign(train_rows=self.train_rows, threshold=self.threshold)[
            NODE_SCHEMA.names
        ]
        table = spark.createDataFrame(
            pa.Table.from_pandas(rows, preserve_index=False), NODE_SCHEMA
        )
        return publish(table.coalesce(1), model_dir, "forest")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ForestModel:
        """Load a model written by :meth:`save`."""
        return cls.from_table(read_table(spark, f"{model_dir}/forest", NODE_SCHEMA))

    @classmethod
    def from_table(cls, table: DataFrame) -> ForestModel:
        """Rebuild a model from the node rows of one forest."""
        nodes = table.select(*NODE_SCHEMA.names).toArrow().to_pandas()
        if nodes.empty:
            raise NotFittedError("No fitted anomaly model was found")
        return cls(
            nodes, int(nodes["train_rows"].iloc[0]), float(nodes["threshold"].iloc[0])
        )


@dataclass(frozen=True)
class IsolationForest:
    """Isolation forest estimator. Input rows must have a unique ``id`` and non-null ``features``.

    ``contamination`` is the fraction of training rows that should score above the threshold.
    """

    features: tuple[str, ...]
    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.01
    seed: int = 42

    def fit(self, rows: DataFrame) -> ForestModel:
        """Train one forest and set its threshold from the scores of all rows. Scans ``rows`` three times."""
        return self.fit_each(rows, [self.contamination])[0]

    def fit_each(
        self, rows: DataFrame, contaminations: Sequence[float]
    ) -> list[ForestModel]:
        """Train the forest once and return one model per contamination value, differing only in threshold."""
        train_rows = rows.count()
        if not train_rows:
            raise NotFittedError("There are no rows to train the anomaly model on")
        candidates = collect_sample(
            self._drawn(rows).where(col("draw") < self._ample_size / train_rows)
        ).to_pandas()
        model = ForestModel(self._grow(candidates), train_rows, threshold=float("nan"))
        scores = rows.select(model.anomaly_score().alias("score"))
        bins = scores.groupBy(floor(col("score") * _SCORE_BINS))
        bins = bins.agg(
            F.min("score").alias("low"),
            F.max("score").alias("high"),
            count("*").alias("rows"),
        )
        histogram = bins.toArrow().to_pandas()
        return [
            replace(model, threshold=_compute_threshold(histogram, train_rows, rate))
            for rate in contaminations
        ]

    def fit_daily(
        self, rows: DataFrame, days: DataFrame, history_days: int = TRAINING_DAYS
    ) -> DataFrame:
        """Train one forest per day from :func:`find_trainable_days`, in parallel. Return ``DAILY_NODE_SCHEMA`` rows.

        Each forest and its threshold match the result of calling :meth:`fit` on that day's training rows.
        """
        schema = StructType([*NODE_SCHEMA, StructField("day", IntegerType())])

        def train_forest(candidates: pd.DataFrame) -> pd.DataFrame:
            nodes = self._grow(candidates)
            forest = candidates[["day", "train_rows"]].head(1)
            return forest.assign(
                floor=self._floor(nodes, candidates), nodes=[nodes.to_parquet()]
            )

        def attach_threshold(
            forest: pd.DataFrame, histogram: pd.DataFrame
        ) -> pd.DataFrame:
            day, train_rows, nodes = forest[["day", "train_rows", "nodes"]].iloc[0]
            threshold = _compute_threshold(histogram, train_rows, self.contamination)
            return _deserialize_nodes(nodes).assign(
                train_rows=train_rows, threshold=threshold, day=day
            )

        sample_fraction = (self._ample_size / col("train_rows")).alias("share")
        days = days.select("ds", unix_date("ds").alias("day"), "train_rows")
        # One row per calendar day, listing the models (at most `history_days`) that train on its data.
        models_by_day = (
            days.select(
                struct("day", "train_rows", sample_fraction).alias("model"), "ds"
            )
            .withColumn("ds", explode_following_days("ds", -history_days, -1))
            .groupBy("ds")
            .agg(
                collect_list("model").alias("models"),
                F.max("model.share").alias("widest"),
            )
        )
        samples = (
            self._drawn(rows.join(broadcast(models_by_day), "ds"), "models", "widest")
            .where(col("draw") < col("widest"))
            .select("tree", "draw", *self.features, inline("models"))
            .where(col("draw") < col("share"))
            .drop("share")
        )
        forest_schema = "day int, train_rows long, floor double, nodes binary"
        forests = scratch_table(
            group_for_compute(samples, "day").applyInPandas(train_forest, forest_schema)
        )
        histograms = scratch_table(self._top_scores(rows, forests, history_days))
        # If too few rows reach a day's score floor, the floor was too high, so rescore that day without one.
        row_counts = forests.join(
            histograms.groupBy("day").agg(F.sum("rows").alias("rows")), "day", "left"
        )
        too_few_rows = zeroifnull("rows") < self.contamination * col("train_rows") + 2
        to_rescore = (
            row_counts.where((col("floor") > 0) & too_few_rows)
            .drop("rows")
            .withColumn("floor", lit(0.0))
        )
        if to_rescore.count():
            rescored_histograms = self._top_scores(rows, to_rescore, history_days)
            histograms = histograms.join(to_rescore, "day", "anti").unionByName(
                rescored_histograms
            )
        cogrouped = group_for_compute(forests, "day").cogroup(
            group_for_compute(histograms, "day")
        )
        daily_nodes = cogrouped.applyInPandas(attach_threshold, schema)
        return daily_nodes.select(
            *NODE_SCHEMA.names, date_from_unix_date("day").alias("ds")
        )

    def _floor(self, nodes: pd.DataFrame, candidates: pd.DataFrame) -> float:
        """Estimate a score bin almost certainly below the threshold. Used only for pruning; never affects results."""
        if candidates["train_rows"].iloc[0] <= _SCORE_FLOOR_ROWS:
            return 0.0
        points = candidates.nsmallest(_SCORE_FLOOR_ROWS, "draw")[
            list(self.features)
        ].to_numpy()
        tail_fraction = min(
            1.0, self.contamination + 5 * math.sqrt(self.contamination / len(points))
        )
        return np.floor(
            np.quantile(_build_scorer(nodes, self.features)(points), 1 - tail_fraction)
            * _SCORE_BINS
        )

    def _top_scores(
        self, rows: DataFrame, forests: DataFrame, history_days: int
    ) -> DataFrame:
        """Compute the upper tail of each ``day``'s training-window score histogram, down to its threshold or floor.

        Each period's rows are shuffled once into bounded-size partitions, and each partition is cogrouped with all
        forests that train on that period. Its rows are grouped into bounding boxes, and only boxes that can reach
        the score floor are scored row by row.
        """

        def score_partition(
            partition: pd.DataFrame, partition_forests: pd.DataFrame
        ) -> pd.DataFrame:
            points = partition[list(self.features)].to_numpy(float)
            days = partition["day"].to_numpy()
            boxes, histograms = None, []
            for forest in partition_forests.itertuples():
                nodes = _feature_names_to_axes(
                    _deserialize_nodes(forest.nodes), self.features
                )
                row_mask = (days >= forest.day - history_days) & (days < forest.day)
                if forest.floor and row_mask.sum() > _SCORE_FLOOR_ROWS:
                    if boxes is None:
                        boxes, box_idx = build_bounding_boxes(points, nodes)
                    row_mask &= (
                        make_scorer(nodes, of_boxes=True)(boxes) * _SCORE_BINS
                        >= forest.floor - 1
                    )[box_idx]
                scores = np.sort(make_scorer(nodes)(points[row_mask]))
                bins, starts, counts = np.unique(
                    np.floor(scores * _SCORE_BINS),
                    return_index=True,
                    return_counts=True,
                )
                rows_above = len(scores) - starts - counts
                bin_stats = {
                    "day": forest.day,
                    "bin": bins,
                    "low": scores[starts],
                    "high": scores[starts + counts - 1],
                }
                in_tail = (bins >= forest.floor) & (
                    rows_above <= self.contamination * forest.train_rows + 1
                )
                histograms.append(pd.DataFrame(bin_stats | {"rows": counts})[in_tail])
            return pd.concat(histograms)

        def get_period(days_before: int) -> Column:
            return floor((col("day") - days_before) / _DAYS_PER_PERIOD)

        period_rows = rows.withColumn("day", unix_date("ds")).withColumn(
            "period", get_period(0)
        )
        period_forests = forests.withColumn(
            "period", explode(sequence(get_period(history_days), get_period(1)))
        )
        num_partitions = ceil(
            count("*") * _PARTITIONS_PER_BLOCK / BLOCK_ROWS.of(rows.sparkSession)
        ).alias("parts")
        partition_counts = broadcast(
            period_rows.groupBy("period")
            .agg(num_partitions)
            .join(period_forests, "period", "semi")
        )
        partition_id = pmod(xxhash64("id"), "parts").alias("part")
        partitioned_rows = period_rows.join(partition_counts, "period").select(
            "period", partition_id, "day", *self.features
        )
        replicated_forests = period_forests.join(partition_counts, "period").withColumn(
            "part", _explode_partition_ids()
        )
        cogrouped = group_for_compute(partitioned_rows, "period", "part").cogroup(
            group_for_compute(replicated_forests, "period", "part")
        )
        bins = cogrouped.applyInPandas(
            score_partition, "day int, bin double, low double, high double, rows long"
        )
        aggregates = (
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("rows").alias("rows"),
        )
        return bins.groupBy("day", "bin").agg(*aggregates)

    @property
    def _ample_size(self) -> float:
        """Expected rows drawn per tree, oversampled so the probability of fewer than ``sample_size`` is below 1e-9."""
        return self.sample_size + 6 * math.sqrt(self.sample_size) + 16

    def _drawn(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Replicate each row once per ``tree`` and give each copy a deterministic, uniformly distributed ``draw``."""
        draw = shiftrightunsigned(xxhash64("id", lit(self.seed), "tree"), 11) / float(
            2**53
        )
        replicated_rows = rows.withColumn(
            "tree", explode(sequence(lit(0), lit(self.trees - 1)))
        )
        features = [col(name).cast(DOUBLE) for name in self.features]
        return replicated_rows.select(
            "tree", draw.alias("draw"), *features, *extra_columns
        )

    def _grow(self, candidates: pd.DataFrame) -> pd.DataFrame:
        sample = (
            candidates.take(np.lexsort((candidates["draw"], candidates["tree"])))
            .groupby("tree")
            .head(self.sample_size)
        )
        points = sample[list(self.features)].to_numpy()
        max_depth = (self.sample_size - 1).bit_length()
        return _axes_to_feature_names(
            build_trees(points, sample["tree"].to_numpy(), max_depth, self.seed),
            self.features,
        )


def _compute_threshold(
    histogram: pd.DataFrame, train_rows: int, contamination: float
) -> float:
    """Compute the ``1 - contamination`` score quantile to within 1e-5. Unlike a quantile sketch, it is deterministic.

    The histogram may omit its lower bins.
    """
    bins = histogram.sort_values("low")
    end_ranks = bins["rows"].cumsum() + train_rows - bins["rows"].sum()
    ranks = np.column_stack([end_ranks - bins["rows"], end_ranks - 1]).ravel()
    return float(
        np.interp(
            (1 - contamination) * (train_rows - 1),
            ranks,
            bins[["low", "high"]].to_numpy().ravel(),
        )
    )


def _explode_partition_ids() -> Column:
    return explode(sequence(lit(0), col("parts") - 1))


def find_trainable_days(
    rows: DataFrame,
    history_days: int = TRAINING_DAYS,
    min_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Return each day ``ds`` with enough history to train a model, with its ``train_rows`` and ``day_rows`` counts."""
    is_same_day = col("source") == col("ds")
    return (
        rows.groupBy(col("ds").alias("source"))
        .count()
        .withColumn("ds", explode_following_days("source", 0, history_days))
        .groupBy("ds")
        .agg(
            F.sum(when(~is_same_day, col("count"))).alias("train_rows"),
            F.sum(when(is_same_day, col("count")).otherwise(0)).alias("day_rows"),
        )
        .where(col("train_rows") >= min_rows)
    )


def score_daily(
    rows: DataFrame, models: DataFrame, days: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Score each row with the forest for its day ``ds``, dropping rows whose day has no forest.

    High-volume days are split into bounded-size partitions, and the forest is replicated to each partition.
    """

    def score_partition(partition: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if nodes.empty:
            return pd.DataFrame()
        scores = _build_scorer(nodes, features)(
            partition[list(features)].to_numpy(float)
        )
        train_rows = nodes["train_rows"].iloc[0]
        threshold = nodes["threshold"].iloc[0]
        risk = scores - threshold + RISK_CUTOFF
        return partition[["id", "day"]].assign(
            train_rows=train_rows, threshold=threshold, risk_score=risk
        )

    num_partitions = ceil(
        col("day_rows") * _PARTITIONS_PER_BLOCK / BLOCK_ROWS.of(rows.sparkSession)
    )
    partition_counts = days.where(col("day_rows") > 0).select(
        "ds", num_partitions.alias("parts")
    )

    def group_by_partition(
        df: DataFrame, partition_id: Column, columns: Sequence[str]
    ) -> GroupedData:
        keyed_df = df.join(partition_counts, "ds").select(
            unix_date("ds").alias("day"), partition_id.alias("part"), *columns
        )
        return group_for_compute(keyed_df, "day", "part")

    return (
        group_by_partition(rows, pmod(xxhash64("id"), "parts"), ["id", *features])
        .cogroup(
            group_by_partition(models, _explode_partition_ids(), NODE_SCHEMA.names)
        )
        .applyInPandas(
            score_partition,
            "id long, day int, train_rows long, threshold double, risk_score double",
        )
        .select(
            "id",
            date_from_unix_date("day").alias("ds"),
            "train_rows",
            "threshold",
            "risk_score",
        )
        .withColumn("is_anomaly", col("risk_score") > RISK_CUTOFF)
    )
