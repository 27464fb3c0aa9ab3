"""Test clusters, personas and their summaries against a brute-force reference built from SQL profiles."""

from functools import cache, partial

import numpy as np
import pandas as pd
import pytest

from paylens.operators.segmentation import (
    adaptive_cluster_size,
    cluster_profiles,
    build_rfm_profiles,
    with_personas,
    with_scaled_features,
)
from paylens.plans.segmentation import publish_segments, run_segmentation
from paylens.queries import segmentation, segmentation_sql
from paylens.session import run_concurrently
from paylens.sources.catalog import input_path, read_payments
from tests.brute_force import brute_force_clusters
from tests.builders import at, collect_column, make_df, payments
from tests.compare import run_sql, to_pandas

METRICS = ["recency_days", "frequency", "monetary"]


def expected_members(
    profiles_sql: str, folder: str, cluster_size_fn=lambda entity_count: 5
) -> pd.DataFrame:
    table = run_sql(profiles_sql, folder)
    members = to_pandas(table.sort_by(table.column_names[0]))
    log_features = np.log1p(members[["frequency", "monetary"]].clip(lower=0).round(6))
    raw = np.column_stack(
        [members["recency_days"], log_features, members["dispute_rate"]]
    )
    scaled = (raw - raw.mean(axis=0)) / np.where(
        np.ptp(raw, axis=0) > 0, raw.std(axis=0), np.inf
    )
    members["core_distance"], members["cluster"] = brute_force_clusters(
        scaled, cluster_size_fn(len(members))
    )
    personas = {
        cluster_id: expected_persona(cluster_id, group)
        for cluster_id, group in members.groupby("cluster")
    }
    return members.assign(persona=members["cluster"].map(personas))


def expected_persona(cluster_id: int, members: pd.DataFrame) -> str:
    recency, frequency, monetary = members[METRICS].mean()
    rules = {
        "Outliers & Noise": cluster_id == -1,
        "High-Freq Micro-Transactors": frequency > 10 and monetary < 5_000,
        "Exam-fee Bulk Payers": members["primary_department"].mode()[0] == "cipa"
        and monetary > 10_000,
        "Churn-Risk / Dormant": recency > 14,
        "Whales / VIPs": monetary > 50_000,
    }
    return next(
        (persona for persona, matches in rules.items() if matches),
        f"Standard Cluster {cluster_id}",
    )


def assert_matches(result_df, expected: pd.DataFrame, *sort_keys: str) -> None:
    actual = to_pandas(result_df).sort_values(list(sort_keys), ignore_index=True)
    expected = expected.sort_values(list(sort_keys), ignore_index=True)[actual.columns]
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=1e-8
    )


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def merchants(folder):
    """Yield the expected cluster members, caching the clustering per folder so the five merchant queries share it."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            segmentation,
            "_clustered_merchants",
            cache(segmentation._clustered_merchants),
        )
        yield expected_members(segmentation_sql.MERCHANT_PROFILES, folder)


def test_merchant_clusters(spark, folder, merchants):
    assert_matches(
        segmentation.merchant_density_clusters(spark, folder), merchants, "merchant_id"
    )


def test_persona_summary(spark, folder, merchants):
    summary = merchants.groupby("persona", as_index=False).agg(
        merchant_count=("cluster", "size"),
        avg_revenue=("monetary", "mean"),
        avg_freq=("frequency", "mean"),
    )
    summary["position"] = summary["merchant_count"].rank(
        method="first", ascending=False
    )
    assert_matches(
        segmentation.merchant_persona_summary(spark, folder), summary, "persona"
    )


def test_centroids(spark, folder, merchants):
    centroids = (
        merchants.query("cluster >= 0")
        .groupby("cluster", as_index=False)
        .agg(
            members=("persona", "size"),
            **{metric: (metric, "mean") for metric in METRICS},
            primary_department=(
                "primary_department",
                lambda departments: departments.mode()[0],
            ),
        )
    )
    assert_matches(
        segmentation.merchant_cluster_centroids(spark, folder), centroids, "cluster"
    )


def test_plot_coordinates(spark, folder, merchants):
    log_features = np.log1p(
        merchants[["frequency", "monetary"]].clip(lower=0)
    ).add_prefix("log_")
    assert_matches(
        segmentation.merchant_cluster_coordinates(spark, folder),
        merchants.join(log_features),
        "merchant_id",
    )


def test_box_plots(spark, folder, merchants):
    def compute_box_stats(cluster_id: int, metric: str, values: pd.Series) -> dict:
        q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
        inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        return {
            "cluster": cluster_id,
            "metric": metric,
            "members": len(values),
            "cluster_count": merchants["cluster"].max() + 1,
            "mean": values.mean(),
            "q1": q1,
            "median": median,
            "q3": q3,
            "whisker_low": inliers.min(),
            "whisker_high": inliers.max(),
            "outliers": len(values) - len(inliers),
        }

    stats = [
        compute_box_stats(cluster_id, metric, group[metric])
        for cluster_id, group in merchants.groupby("cluster")
        for metric in METRICS
    ]
    assert_matches(
        segmentation.merchant_segment_profiles(spark, folder),
        pd.DataFrame(stats),
        "cluster",
        "metric",
    )


def test_owner_segmentation_matches_brute_force_and_writes_reports(
    spark, folder, output
):
    owners = expected_members(
        segmentation_sql.OWNER_PROFILES, folder, adaptive_cluster_size
    )
    members_df = run_segmentation(spark, input_path(folder, "card_txns"), output)
    assert_matches(members_df.select(*owners.columns), owners, "terminal_owner")
    row_counts = [
        spark.read.parquet(f"{output}/{name}").count()
        for name in ("centroids", "personas", "coordinates")
    ]
    assert row_counts == [
        owners["cluster"].max() + 1,
        owners["persona"].nunique(),
        len(owners),
    ]


def adjusted_rand_index(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    table = pd.crosstab(labels_a, labels_b).to_numpy()
    shared_pairs, pairs_a, pairs_b, total_pairs = (
        (n * (n - 1) / 2).sum()
        for n in (table, table.sum(1), table.sum(0), table.sum())
    )
    expected_pairs = pairs_a * pairs_b / total_pairs
    return (shared_pairs - expected_pairs) / ((pairs_a + pairs_b) / 2 - expected_pairs)


@pytest.mark.parametrize("tables", ["data_dir", "planted_dir"])
def test_approximate_card_segmentation_agrees_with_exact_clustering(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    profiles_df = build_rfm_profiles(read_payments(spark, folder), "pan")
    methods = partial(segmentation.card_segmentation_approx, spark, folder), partial(
        cluster_profiles, profiles_df, "pan"
    )
    approx, exact = (
        to_pandas(df).sort_values("pan") for df in run_concurrently(spark, *methods)
    )
    assert approx["pan"].tolist() == sorted(
        to_pandas(run_sql(segmentation_sql.SCALED_CARD_PROFILES, folder))["pan"]
    )
    assert (
        adjusted_rand_index(approx["cluster"].to_numpy(), exact["cluster"].to_numpy())
        >= 0.9
    )
    for cluster_id, group in approx.groupby("cluster"):
        assert set(group["persona"]) == {expected_persona(cluster_id, group)}
    if tables == "planted_dir":
        assert set(
            zip(
                approx["pan"].str.extract("([a-z]+)")[0],
                approx["cluster"],
                approx["persona"],
            )
        ) == {
            ("gone", 0, "Churn-Risk / Dormant"),
            ("new", 1, "Standard Cluster 1"),
            ("regular", 2, "Standard Cluster 2"),
        }


def test_assigns_first_matching_persona(spark):
    cases = [
        (11, 4_999, 20, "cipa", "High-Freq Micro-Transactors"),
        (5, 60_000, 20, "cipa", "Exam-fee Bulk Payers"),
        (5, 60_000, 15, "retail", "Churn-Risk / Dormant"),
        (5, 60_000, 14, "retail", "Whales / VIPs"),
        (10, 4_999, 14, "retail", "Standard Cluster 4"),
    ]
    columns = ("frequency", "monetary", "recency_days", "primary_department")
    rows = [
        {"cluster": cluster_id, **dict(zip(columns, case))}
        for cluster_id, case in enumerate(cases)
    ]
    schema = "cluster int, frequency long, monetary double, recency_days long, primary_department string"
    assert collect_column(
        with_personas(make_df(spark, rows, schema)), "persona", "cluster"
    ) == [case[4] for case in cases]


def test_constant_feature_scales_to_zero(spark):
    txns_df = payments(
        spark,
        [{"merchant_id": name} for name in "abc"],
        transaction_amount=0.1,
        transaction_time=at(),
    )
    assert collect_column(
        with_scaled_features(build_rfm_profiles(txns_df)), "z_monetary", "merchant_id"
    ) == [0, 0, 0]


@pytest.mark.parametrize("owners, expected", [(4, 0), (5, 5)])
def test_fewer_than_five_owners_are_not_segmented(spark, output, owners, expected):
    txns_df = payments(
        spark, [{"terminal_owner": str(owner_id)} for owner_id in range(owners)]
    )
    assert publish_segments(txns_df, output).count() == expected
