"""URL filtering by explicit allow/block rules, falling back to the empirical-Bayes reputation of the host.

Each host's bad-page rate has a beta posterior. The priors are hierarchical: a host's prior is centred on the posterior
mean of its registered domain, a domain's on that of its public suffix, and a suffix's on the crawl-wide rate. Prior
strength at each level is estimated from the between-group variance. As a result, a new host inherits its domain's
reputation, and a few bad pages are not enough to block a host.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from paylens.llm.corpus import stage
from paylens.llm.skew import join_salted, collect_salts

# Common two-label public suffixes. Pass the full public suffix list for a real crawl.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.ng",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_AUTHORITY_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Prior strength bounds, in pseudo-counts: always positive, and capped so a well-observed host can outweigh its prior.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1_000.0
_LOG_ODDS_GRID = np.linspace(-12, 12, 513)


class UrlRule(NamedTuple):
    """A ``verdict`` for URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _AUTHORITY_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias(
        "host"
    ), path.alias("path")


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low`` for each row.

    ``is_bad`` is the page label, or null if unlabelled. The longest matching rule applies, with ties going to the
    first. If no rule matches, a page is blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the given
    ``confidence``. Null and malformed URLs are grouped under the empty host. Duplicate rows are each counted and
    given a verdict. Other columns are ignored, and empty input produces empty output.
    """
    parsed_pages = pages.select(
        "page_id", *split_url(col("url")), is_bad.alias("is_bad")
    )
    parsed_pages = stage(parsed_pages.withColumn("row", monotonically_increasing_id()))
    hosts = parsed_pages.groupBy("host").agg(
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
        collect_salts("row").alias("page_salts"),
    )
    reputations = compute_host_reputations(
        hosts, confidence, suffixes
    ).withColumnRenamed("page_salts", "salts")
    rule = _longest_matching_rule(rules)
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    verdict = coalesce(rule["verdict"], reputation_verdict).alias("verdict")
    joined = join_salted(parsed_pages, reputations, "host", "row")
    return joined.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "bad_rate",
        "bad_rate_low",
    )


def compute_host_reputations(
    hosts: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``bad_rate`` and its lower bound ``bad_rate_low``, given ``labelled`` and ``bad`` counts per ``host``."""
    input_columns = hosts.columns
    hosts = stage(hosts.select("*", *_extract_domain_and_suffix(col("host"), suffixes)))
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in ("labelled", "bad")]
    labelled, bad = hosts.agg(*totals).first()

    posteriors = _with_beta_posterior(
        hosts.groupBy("suffix")
        .agg(*totals)
        .withColumn("prior", lit((bad + 1) / (labelled + 2)))
    )
    domains = hosts.groupBy("domain", "suffix").agg(*totals)
    for group_counts, key, parent_key in (
        (domains, "domain", "suffix"),
        (hosts, "host", "domain"),
    ):
        parent_salts = group_counts.groupBy(parent_key).agg(collect_salts(key))
        priors = posteriors.select(parent_key, col("bad_rate").alias("prior")).join(
            parent_salts, parent_key
        )
        posteriors = _with_beta_posterior(
            join_salted(group_counts, priors, parent_key, key)
        )

    @pandas_udf("double")
    def lower_bound(alpha: pd.Series, beta: pd.Series) -> pd.Series:
        return pd.Series(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    bad_rate_low = lower_bound("alpha", "beta").alias("bad_rate_low")
    return posteriors.select(
        *input_columns, "domain", "suffix", "bad_rate", bad_rate_low
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute a quantile of each beta distribution by integrating in log-odds space, where the density is smooth."""
    quantiles = np.empty(len(alpha))
    for batch in np.array_split(np.arange(len(alpha)), 1 + len(alpha) // 1_000):
        a, b = alpha[batch, None], beta[batch, None]
        log_odds = np.log(a / b) + _LOG_ODDS_GRID * np.sqrt(
            1 / a + 1 / a**2 + 1 / b + 1 / b**2
        )
        midpoints = (log_odds[:, :-1] + log_odds[:, 1:]) / 2
        log_density = a * midpoints - (a + b) * np.logaddexp(0, midpoints)
        mass = (
            np.exp(log_density - log_density.max(axis=1, keepdims=True))
            + np.finfo(float).eps
        )
        cumulative_mass = mass.cumsum(axis=1)
        cells = np.clip(
            (probability * cumulative_mass[:, -1:] - cumulative_mass + mass) / mass,
            0,
            1,
        ).sum(axis=1)
        quantiles[batch] = np.exp(
            -np.logaddexp(
                0, -(log_odds[:, 0] + cells * (log_odds[:, 1] - log_odds[:, 0]))
            )
        )
    return quantiles


def _with_beta_posterior(group_counts: DataFrame) -> DataFrame:
    """Add the posterior ``alpha``, ``beta`` and mean ``bad_rate``, given each group's ``prior`` mean.

    The prior strength is 1 / rho - 1, where rho is the intraclass correlation between pages in the same group,
    estimated by the method of moments over all groups. If rho cannot be estimated, the minimum strength is used.
    """
    group_counts = stage(group_counts)
    labelled = col("labelled").cast("double")
    bad = col("bad")
    prior = col("prior")
    variance = prior * (1 - prior)
    sum_of_squares = bad * (1 - prior) ** 2 + (labelled - bad) * prior**2
    observed = F.sum(
        try_divide((bad - labelled * prior) ** 2 - sum_of_squares, labelled)
    )
    rho = (
        group_counts.where(labelled > 1)
        .agg(try_divide(observed, F.sum((labelled - 1) * variance)))
        .first()[0]
    )
    strength = (
        _MIN_STRENGTH
        if rho is None
        else max(_MIN_STRENGTH, 1 / max(rho, 1 / (_MAX_STRENGTH + 1)) - 1)
    )
    alpha = strength * prior + bad
    beta = strength * (1 - prior) + (labelled - bad)
    mean = least(greatest(alpha / (alpha + beta), lit(1e-9)), lit(1 - 1e-9))
    return group_counts.withColumns({"alpha": alpha, "beta": beta, "bad_rate": mean})


def _extract_domain_and_suffix(
    host: Column, suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Extract the registered ``domain`` and public ``suffix``. An IP address is its own domain, with no suffix."""
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    num_labels = lit(1)
    for depth in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        known_suffixes = [
            suffix for suffix in suffixes if suffix.count(".") + 1 == depth
        ]
        candidate = substring_index(hostname, ".", -depth)
        num_labels = when(
            candidate.isin(known_suffixes) & (candidate != hostname), depth
        ).otherwise(num_labels)
    domain, suffix = (
        call_function("substring_index", hostname, lit("."), -n)
        for n in (num_labels + 1, num_labels)
    )
    is_ip_address = hostname.rlike(r"\A(\[.*|[\d.]+)\z")
    domain, suffix = when(is_ip_address, hostname).otherwise(domain), when(
        is_ip_address, ""
    ).otherwise(suffix)
    return domain.alias("domain"), suffix.alias("suffix")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
