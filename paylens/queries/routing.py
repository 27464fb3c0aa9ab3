"""Queries for routing payments to acquirers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import routing
from paylens.plans.routing import run_routing
from paylens.session import checkpoint, scratch_folder
from paylens.sources.catalog import read_input, read_payments


def routing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate and mean merchant service charge per acquirer, issuer and scheme."""
    return routing.compute_routing_stats(read_payments(spark, data_dir))


def route_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the router on the payment history and recommend the best acquirer for each request."""
    requests = read_input(spark, data_dir, "route_requests")
    recommendations = run_routing(
        read_payments(spark, data_dir), requests, scratch_folder(spark, "router")
    )
    return recommendations.select(
        "request_id", "matched", *routing.RECOMMENDATION_COLUMNS, "error"
    )


def route_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an acquirer for each request using only the 90 days of history preceding it."""
    requests = read_input(spark, data_dir, "route_requests").distinct()
    recommendations = routing.recommend_point_in_time(
        requests, read_payments(spark, data_dir)
    )
    return recommendations.select(
        "request_id", "matched", *routing.RECOMMENDATION_COLUMNS
    )


def route_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and score of every candidate route for each requested issuer and scheme."""
    requests = read_input(spark, data_dir, "route_requests")
    return routing.score_candidates(
        requests, checkpoint(routing_stats(spark, data_dir))
    )


def routing_alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best acquirer at each alpha as the weighting shifts from cost to success rate."""
    return routing.sweep_alpha(routing_stats(spark, data_dir))


def routing_gain_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gain from using the recommended routes instead of the actual routes."""
    return routing.estimate_routing_gain(read_payments(spark, data_dir))
