"""P-values for the Kolmogorov-Smirnov and chi-square drift tests, each using one formula for all sample sizes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    exp,
    floor,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

# Abramowitz and Stegun's formula 7.1.26 for the complementary error function, accurate to 1.5e-7.
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

# Below this cutoff, the p-value is 1 to twelve decimal places; above it, the series converges within _SERIES_TERMS.
_MIN_SCALED_KS_STATISTIC = 0.2
_SERIES_TERMS = 25


def ks_p_value(statistic: Column, first_size: Column, second_size: Column) -> Column:
    """Return the asymptotic p-value of a two-sample Kolmogorov-Smirnov ``statistic``."""
    scaled = statistic / sqrt(1 / first_size + 1 / second_size)
    scaled = when(
        scaled < _MIN_SCALED_KS_STATISTIC, _MIN_SCALED_KS_STATISTIC
    ).otherwise(scaled)
    terms = sequence(lit(1), lit(_SERIES_TERMS))
    series = aggregate(
        terms,
        lit(0.0),
        lambda acc, k: acc - 2 * F.pow(-1.0, k) * exp(-2 * (k * scaled) ** 2),
    )
    return _clip_probability(series)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability, as a finite sum whose terms are computed in log space."""
    half_stat, is_odd = statistic / 2, dof % 2 == 1

    def make_state(tail: Column, log_term: Column) -> Column:
        return struct(tail.alias("tail"), log_term.alias("log_term"))

    def add_term(acc: Column, step: Column) -> Column:
        next_log_term = acc["log_term"] + log(half_stat / (step + dof % 2 / 2))
        return make_state(acc["tail"] + exp(acc["log_term"]), next_log_term)

    odd_initial_state = make_state(
        _erfc(sqrt(half_stat)), log(half_stat) / 2 - half_stat - math.lgamma(1.5)
    )
    initial_state = when(is_odd, odd_initial_state).otherwise(
        make_state(lit(0.0), -half_stat)
    )
    steps = array_remove(sequence(lit(0), floor(dof / 2)), 0)
    tail = aggregate(steps, initial_state, add_term)["tail"]
    return when((dof < 1) | (statistic <= 0), 1.0).otherwise(_clip_probability(tail))


def _erfc(value: Column) -> Column:
    t = 1 / (1 + _ERFC_SCALE * value)
    return sum(
        coeff * t**power for power, coeff in enumerate(_ERFC_COEFFICIENTS, 1)
    ) * exp(-(value**2))


def _clip_probability(probability: Column) -> Column:
    return when(probability > 1, 1.0).otherwise(probability)
