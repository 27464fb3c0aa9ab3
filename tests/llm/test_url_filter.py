"""Test URL rules and host reputation scoring. All hosts are fictitious."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from paylens.llm import queries, queries_sql
from paylens.llm.url_filter import (
    UrlRule,
    beta_quantile,
    filter_urls,
    compute_host_reputations,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import collect_row_counts, run_sql

URL_RULE_CASES = {
    "HTTP://WWW.Example.COM/en/a?x=/y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/#top": (
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
    "ftp://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", "block"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://a.org/" + "x" * 200_000: ("a.org", "/" + "x" * 200_000, None, "allow"),
}


def test_longest_matching_rule_applies_to_edge_case_and_duplicate_urls(spark):
    urls = [*URL_RULE_CASES, *URL_RULE_CASES]
    pages_df = spark.createDataFrame(
        [(None, url, "clash", 1) for url in urls],
        "page_id long, url string, host string, row int",
    )
    actual = collect_row_counts(
        filter_urls(pages_df, lit(False), queries.URL_RULES),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert sorted(actual.elements(), key=str) == sorted(
        (URL_RULE_CASES[url] for url in urls), key=str
    )


def test_new_host_inherits_domain_reputation_and_single_bad_page_does_not_block_host(
    spark,
):
    rows = [
        (f"http://h{page % 4}.site{site}.co.uk/", page % 10 == 0)
        for site in range(20)
        for page in range(40)
    ]
    rows += [(f"http://h{page % 5}.junk.co.uk/", page % 11 > 0) for page in range(100)]
    cases = {
        ("http://new.junk.co.uk/", None): "block",
        ("http://new.site1.co.uk/", None): "allow",
        ("http://unlucky.site2.co.uk/", True): "allow",
        ("http://h1.junk.co.uk/vetted/", True): "allow",
    }
    pages_df = spark.createDataFrame(
        [*rows, *cases], "url string, label boolean"
    ).withColumn("page_id", col("url"))
    verdicts_df = filter_urls(
        pages_df, col("label"), [UrlRule("allow", "junk.co.uk", "/vetted/")]
    )
    assert {(url, verdict) for (url, _), verdict in cases.items()} <= set(
        collect_row_counts(verdicts_df, "page_id", "verdict")
    )


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_rates = np.repeat(rng.beta(2, 5, 60), 12)
    true_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    n_labelled = rng.integers(1, 25, len(true_rates))
    n_bad = rng.binomial(n_labelled, true_rates)
    rows = [
        (i, f"h{i}.d{i // 12}.org", int(n_labelled[i]), int(n_bad[i]))
        for i in range(len(true_rates))
    ]
    hosts_df = spark.createDataFrame(
        rows, "place int, host string, labelled long, bad long"
    )
    actual = compute_host_reputations(hosts_df).toPandas().sort_values("place")
    assert ((actual.bad_rate - true_rates) ** 2).mean() < 0.4 * (
        (n_bad / n_labelled - true_rates) ** 2
    ).mean()
    assert 0.88 < (actual.bad_rate_low < true_rates).mean() < 0.99


@pytest.mark.parametrize(("alpha", "beta"), [(1, 1), (0.3, 4), (30, 2), (2e9, 8e9)])
def test_beta_quantiles_match_simulation(alpha, beta):
    samples = np.random.default_rng(0).beta(alpha, beta, 200_000)
    quantile = beta_quantile(np.array([alpha], float), np.array([beta], float), 0.05)[0]
    assert (samples < quantile).mean() == pytest.approx(0.05, abs=0.003)


def test_sample_pages_match_sql(spark, data_dir):
    actual = queries.url_verdicts(spark, data_dir).toArrow()
    assert_same_rows(
        actual.select(["page_id", "host", "path", "rule"]),
        run_sql(queries_sql.MATCHING_URL_RULES_SQL, data_dir),
    )
    assert set(actual["verdict"].to_pylist()) == {"allow", "block"}
    assert len(set(actual["bad_rate"].to_pylist())) > 5
