"""Recommend an acquirer for each issuer and scheme based on historical success rate and cost.

A *route* is an (acquirer, issuer, scheme) triplet. A *pool* is the set of candidate routes for a request:
those matching its issuer and scheme or, if there are none, all routes of its scheme. The best route is computed
once per pool and alpha, regardless of how many requests share them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    lower,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
)

from paylens.functions.numbers import safe_divide, total, zero_below
from paylens.functions.payments import (
    is_success,
    has_event_time,
    fill_unknown,
    payment_day,
)
from paylens.functions.times import utc_day
from paylens.session import checkpoint, scratch_table

ACQUIRER = "acquirer_institution_id"
ISSUER = "issuer_institution_id"
ROUTE_KEYS = (ACQUIRER, ISSUER, "scheme")
TOTAL_COLUMNS = ("total_txns", "success_count", "msc_count", "msc_sum")
RECOMMENDATION_COLUMNS = (
    "recommended_acquirer",
    "expected_success_rate",
    "avg_msc",
    "score",
)

# Weight of the success rate in the routing score; cost is weighted by 1 - alpha.
DEFAULT_ALPHA = 0.7
HISTORY_DAYS = 90

# Scores or average charges that differ by less than this are treated as equal.
_TIE_TOLERANCE = 1e-9


def aggregate_route_totals(
    txns: DataFrame, by: Sequence[Column] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate additive totals per route, skipping payments with a null acquirer or status. Supports streaming."""
    return (
        txns.dropna(subset=[ACQUIRER, "status"])
        .groupBy(
            ACQUIRER,
            fill_unknown(ISSUER).alias(ISSUER),
            fill_unknown("scheme").alias("scheme"),
            *by,
        )
        .agg(
            count("*").alias("total_txns"),
            count_if(is_success()).alias("success_count"),
            count("msc").alias("msc_count"),
            total("msc").alias("msc_sum"),
            *extra,
        )
    )


def sum_route_totals() -> list[Column]:
    """Return aggregate expressions that merge partial route totals."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def with_rates(tallies: DataFrame) -> DataFrame:
    """Add ``success_rate`` and ``avg_msc``. Routes with no recorded charge get an ``avg_msc`` of 0."""
    rates = {
        "success_rate": safe_divide("success_count", "total_txns"),
        "avg_msc": safe_divide("msc_sum", "msc_count"),
    }
    return tallies.withColumns(rates)


def compute_routing_stats(txns: DataFrame) -> DataFrame:
    """Build the routing table: payment count, success count, success rate and average charge per route."""
    return with_rates(aggregate_route_totals(txns)).drop("msc_count", "msc_sum")


def compute_trailing_routing_stats(
    txns: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute each route's rates over the trailing ``days``, valid from ``since`` to ``until`` inclusive.

    Rates change only on the day after a day with payments, and when such a day leaves the window.
    """
    daily_totals = aggregate_route_totals(
        txns.filter(has_event_time()), by=[payment_day()]
    )
    changes = daily_totals.select(
        "*", posexplode(array(date_add("ds", 1), date_add("ds", days + 1)))
    )
    window = Window.partitionBy(*ROUTE_KEYS).orderBy("day")
    increments = {name: when(col("pos") == 0, col(name)) for name in TOTAL_COLUMNS}
    return (
        changes.withColumn("day", unix_date("col"))
        .select(
            *ROUTE_KEYS,
            col("col").alias("since"),
            date_sub(lead("col").over(window), 1).alias("until"),
            *[
                F.sum(expr).over(window.rangeBetween(1 - days, 0)).alias(name)
                for name, expr in increments.items()
            ],
        )
        .filter((col("since") <= col("until")) & (col("total_txns") > 0))
        .transform(with_rates)
        .drop(*TOTAL_COLUMNS)
    )


def _with_normalised_cost(routes: DataFrame, pool_keys: Sequence[str]) -> DataFrame:
    """Min-max scale the charge within each pool, using 0 for a single route and 0.5 if all charges are equal."""
    pool_window = Window.partitionBy(*pool_keys)
    min_msc = F.min("avg_msc").over(pool_window)
    msc_range = F.max("avg_msc").over(pool_window) - min_msc
    cost = (
        when(count("*").over(pool_window) == 1, 0.0)
        .when(msc_range < _TIE_TOLERANCE, 0.5)
        .otherwise((col("avg_msc") - min_msc) / msc_range)
    )
    return routes.withColumn("norm_cost", cost)


def _score(alpha: Column | float) -> Column:
    return alpha * col("success_rate") - (1 - alpha) * col("norm_cost")


def _select_best_routes(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Select the highest-scoring candidate per group, breaking ties by lowest acquirer ID, then issuer ID."""
    is_best = (
        col("score")
        >= F.max("score").over(Window.partitionBy(*group_keys)) - _TIE_TOLERANCE
    )
    route_struct = struct(
        col(ACQUIRER).alias("recommended_acquirer"),
        col(ISSUER).alias("via_issuer"),
        col("success_rate").alias("expected_success_rate"),
        "avg_msc",
        "score",
    )
    top_candidates = candidates.withColumn("is_best", is_best).filter("is_best")
    best_routes = top_candidates.groupBy(*group_keys).agg(
        F.min(route_struct).alias("winner")
    )
    return best_routes.select(
        *group_keys, *[f"winner.{name}" for name in RECOMMENDATION_COLUMNS]
    )


def _pool_key(issuer_col: str | None) -> Column:
    """Build the key of an issuer's pool within a scheme, or of the fallback pool if ``issuer_col`` is None."""
    issuer = col(issuer_col) if issuer_col else lit("")
    return struct(lit(issuer_col is None).alias("is_fallback"), issuer.alias("issuer"))


def _candidates(
    requested_pools: DataFrame, stats: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each pool's routes with normalised cost. A route belongs to both its issuer and fallback pools."""
    routes = stats.select(*scope, *ROUTE_KEYS, "success_rate", "avg_msc")
    pooled = routes.withColumn(
        "pool", explode(array(_pool_key(ISSUER), _pool_key(None)))
    )
    return _with_normalised_cost(
        pooled.join(requested_pools, [*scope, "scheme", "pool"]),
        requested_pools.columns,
    )


def _with_pool_key(
    requests: DataFrame, stats: DataFrame, scope: Sequence[str]
) -> DataFrame:
    known_issuers = stats.select(
        *scope, "scheme", col(ISSUER).alias("issuer_id")
    ).distinct()
    joined = requests.join(
        known_issuers.withColumn("pool", _pool_key("issuer_id")),
        known_issuers.columns,
        "left",
    )
    return joined.withColumn("pool", coalesce("pool", _pool_key(None)))


def _normalise_requests(requests: DataFrame, alpha: float) -> DataFrame:
    keys = {
        name: fill_unknown(when(lower(name) != "nan", col(name)))
        for name in ("issuer_id", "scheme")
    }
    weight = (
        coalesce("alpha", lit(alpha)) if "alpha" in requests.columns else lit(alpha)
    )
    return requests.withColumns({**keys, "alpha": weight})


def recommend(
    requests: DataFrame,
    stats: DataFrame,
    alpha: float = DEFAULT_ALPHA,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Recommend an acquirer for each request (``issuer_id``, ``scheme``, optional ``alpha``) from a routing table.

    Adds ``RECOMMENDATION_COLUMNS``, ``matched`` (issuer, scheme or none) and an ``error`` if there is no
    candidate. ``scope`` lists additional join keys between ``requests`` and ``stats``. ``stats`` is read
    several times, so pass a stored or checkpointed table.
    """
    requests = _normalise_requests(requests, alpha)
    request_keys = [*scope, "scheme", "issuer_id", "alpha"]
    pool_keys = [*scope, "scheme", "pool"]
    distinct_requests = _with_pool_key(
        requests.select(*request_keys).distinct(), stats, scope
    )
    candidates = _candidates(
        distinct_requests.select(*pool_keys, "alpha").distinct(), stats, scope
    )
    best_routes = _select_best_routes(
        candidates.withColumn("score", _score(col("alpha"))), [*pool_keys, "alpha"]
    )

    is_unmatched = col("recommended_acquirer").isNull()
    match_type = (
        when(is_unmatched, "none")
        .when(col("pool.is_fallback"), "scheme")
        .otherwise("issuer")
    )
    error = when(is_unmatched, concat(lit("No data found for scheme "), "scheme"))
    recommendations = distinct_requests.join(
        best_routes, [*pool_keys, "alpha"], "left"
    ).withColumns({"matched": match_type, "error": error})
    # Materialise the recommendations so Spark knows their size and can broadcast them instead of shuffling requests.
    return requests.join(
        scratch_table(
            recommendations.select(
                *request_keys, "matched", *RECOMMENDATION_COLUMNS, "error"
            )
        ),
        request_keys,
    )


def recommend_point_in_time(
    requests: DataFrame, txns: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Recommend an acquirer for each request using only payments from the days before its ``requested_at``."""
    stats = checkpoint(compute_trailing_routing_stats(txns, days)).withColumn(
        "ds", explode(sequence("since", "until"))
    )
    return recommend(
        requests.withColumn("ds", utc_day("requested_at")), stats, scope=["ds"]
    )


def score_candidates(
    requests: DataFrame, stats: DataFrame, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Return all candidate routes, with cost and score, for each requested issuer and scheme."""
    pairs = (
        _normalise_requests(requests, alpha).select("issuer_id", "scheme").distinct()
    )
    return _candidates(_with_pool_key(pairs, stats, []), stats, []).select(
        "issuer_id",
        "scheme",
        col(ACQUIRER).alias("acquirer"),
        col(ISSUER).alias("candidate_issuer"),
        "pool.is_fallback",
        "success_rate",
        "avg_msc",
        "norm_cost",
        zero_below(_score(alpha), 1e-12).alias("routing_score"),
    )


def sweep_alpha(stats: DataFrame, step_pct: int = 10) -> DataFrame:
    """Select the best route per issuer and scheme for each alpha from 0% (cost only) to 100% (success only)."""
    candidates = (
        _with_normalised_cost(stats, [ISSUER, "scheme"])
        .withColumn("alpha_pct", explode(sequence(lit(0), lit(100), lit(step_pct))))
        .withColumn("score", _score(col("alpha_pct") / 100))
    )
    return _select_best_routes(
        candidates, [ISSUER, "scheme", "alpha_pct"]
    ).withColumnRenamed(ISSUER, "issuer_id")


def estimate_routing_gain(txns: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Compare observed rates with the best acquirer's per issuer and scheme, and total the volume to reroute."""
    pool_keys = [ISSUER, "scheme"]
    routes = checkpoint(
        with_rates(
            aggregate_route_totals(
                txns, extra=[total("transaction_amount").alias("value")]
            )
        )
    )
    best_routes = _select_best_routes(
        _with_normalised_cost(routes, pool_keys).withColumn("score", _score(alpha)),
        pool_keys,
    )
    is_rerouted = col(ACQUIRER) != col("recommended_acquirer")
    return (
        routes.drop("avg_msc")
        .join(best_routes, pool_keys)
        .groupBy(col(ISSUER).alias("issuer_id"), "scheme", "recommended_acquirer")
        .agg(
            F.sum("total_txns").alias("total_txns"),
            safe_divide(F.sum("success_count"), F.sum("total_txns")).alias(
                "observed_success_rate"
            ),
            F.max("expected_success_rate").alias("expected_success_rate"),
            safe_divide(F.sum("msc_sum"), F.sum("msc_count")).alias("observed_msc"),
            F.max("avg_msc").alias("expected_msc"),
            F.sum(when(is_rerouted, col("total_txns")).otherwise(0)).alias(
                "moved_txns"
            ),
            total(when(is_rerouted, col("value"))).alias("moved_value"),
        )
    )
