"""Tests for physical plan properties that affect query scalability."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from paylens.operators.benchmarks import with_deviations
from paylens.operators.chronology import take_earliest
from paylens.operators.density import with_density_clusters
from paylens.operators.feature_views import PAN_VELOCITY
from paylens.operators.fraud import with_amount_percentile, with_prefix_velocity
from paylens.operators.profiling import compute_box_plot_stats
from paylens.operators.routing import recommend, compute_routing_stats
from paylens.operators.segmentation import with_personas
from paylens.queries import (
    business,
    features,
    forecast,
    fraud,
    monitoring,
    routing,
    segmentation,
)
from paylens.session import checkpoint, temporary_settings
from paylens.sources.catalog import read_payments
from tests.builders import at


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query, columns",
    [
        (fraud.card_prefix_velocity, {"id", "transaction_time", "pan"}),
        (
            fraud.merchant_amount_percentile,
            {"id", "transaction_time", "merchant_id", "transaction_amount"},
        ),
        (monitoring.chronological_split, {"id", "transaction_time"}),
        (business.merchant_onboarding, {"transaction_time", "merchant_id"}),
        (business.arpu, {"pan", "transaction_amount"}),
    ],
    ids=lambda value: getattr(value, "__name__", "columns"),
)
def test_unused_columns_are_pruned(spark, data_dir, plan_of, query, columns):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(query(spark, data_dir)))
    assert set(re.findall(r"(\w+):", "".join(schemas))) == columns


@pytest.mark.parametrize(
    "query",
    [
        fraud.card_prefix_velocity,
        fraud.benchmark_deviation,
        fraud.deviation_rule_alerts,
        fraud.merchant_amount_thresholds,
        features.card_velocity_asof,
        monitoring.daily_amount_drift,
        monitoring.daily_category_drift,
        routing.route_candidate_scores,
        business.period_kpis,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, data_dir, plan_of, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Pandas|Arrow",
        plan_of(query(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        forecast.owner_forecast_features,
        segmentation.merchant_rfm,
        business.churn_labels,
    ],
)
def test_latest_timestamp_is_added_without_join(spark, data_dir, plan_of, query):
    assert "Join" not in plan_of(query(spark, data_dir))


def test_row_limit_is_pushed_down_as_scan_filter(spark, data_dir, plan_of):
    plan = plan_of(take_earliest(read_payments(spark, data_dir), 100))
    assert "LessThanOrEqual(transaction_time" in plan and "Exchange" not in plan


def with_own_velocity_looked_up(txns):
    velocity_df = PAN_VELOCITY.compute(txns)
    return PAN_VELOCITY.lookup(velocity_df.drop(*PAN_VELOCITY.features), velocity_df)


@pytest.mark.parametrize(
    "operator",
    [with_prefix_velocity, with_amount_percentile, with_own_velocity_looked_up],
)
def test_duplicate_payments_are_distributed_across_partitions(spark, operator):
    payment = {
        "transaction_time": at(),
        "pan": "1",
        "merchant_id": "M",
        "transaction_amount": 5.0,
    }
    duplicates_df = spark.range(60_000).withColumns(
        {name: lit(value) for name, value in payment.items()}
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        partition_sizes = [
            row["count"]
            for row in operator(duplicates_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 24_000


@pytest.mark.parametrize(
    "operator",
    [
        with_deviations,
        with_personas,
        lambda df: compute_box_plot_stats(df, "cluster", ["monetary"]),
        lambda df: recommend(df, checkpoint(compute_routing_stats(df))),
        lambda df: with_density_clusters(
            df.withColumnRenamed("cluster", "spot"), "id", ["spot"]
        ),
    ],
    ids=["deviations", "personas", "box plots", "routes", "clusters"],
)
def test_hot_key_triggers_skew_join_optimisation(spark, plan_of, operator):
    skewed_key = greatest("id", lit(9_900))
    numeric_value = F.hash("id").cast("double")
    string_cols = [
        "merchant_id",
        "scheme",
        "issuer_id",
        "issuer_institution_id",
        "acquirer_institution_id",
        "status",
    ]
    numeric_cols = [
        "transaction_amount",
        "msc",
        "monetary",
        "frequency",
        "recency_days",
    ]
    columns = dict.fromkeys(
        [*string_cols, "primary_department"], skewed_key.cast("string")
    ) | dict.fromkeys(numeric_cols, numeric_value)
    event_time = when(col("id") == 0, at()).otherwise(at(days=7))
    skewed_df = spark.range(10_000).withColumns(
        {**columns, "cluster": skewed_key, "transaction_time": event_time}
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
    }
    with temporary_settings(spark, skew_join_conf):
        result_df = operator(skewed_df)
        result_df.collect()
    assert "skew=true" in plan_of(result_df)
