"""Null-safe sums and ratios, and number parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    repeat,
    replace,
    rpad,
    rtrim,
    substr,
    substring_index,
    try_divide,
    when,
)

# Tolerance for floating-point error in amounts that net to zero, such as payments and their refunds.
MONEY_EPSILON = 1e-8


def total(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 when every value is null."""
    return coalesce(F.sum(value), lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 when the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def is_nonzero(amount: Column) -> Column:
    """Return whether a monetary amount differs from zero by more than ``MONEY_EPSILON``."""
    return F.abs(amount) > MONEY_EPSILON


def relative_change(value: Column, baseline: Column) -> Column:
    """Return ``(value - baseline) / baseline``, or 0 when the baseline is null or zero."""
    return when(is_nonzero(baseline), (value - baseline) / baseline).otherwise(0.0)


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values smaller in magnitude than ``threshold`` with exactly 0."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number such as ``-12.5`` or ``1.2E+03``; return null for anything else."""
    number = text.try_cast("double")
    is_decimal = text.rlike(r"\A[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z")
    return when(is_decimal & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer; return null for anything else."""
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("long"))


def format_signed_percent(fraction: Column) -> Column:
    """Format a fraction as a signed percentage, such as ``+12.5%``."""
    return when(fraction.isNotNull(), format_string("%+.1f%%", fraction * 100))


def format_plain_decimal(number: Column) -> Column:
    """Format a double in its shortest form with a decimal point and no exponent, such as ``12500000.0``."""
    text = F.abs(number).cast("string")
    digits = rtrim(replace(substring_index(text, "E", 1), lit(".")), lit("0"))
    decimal_pos = substring_index(text, "E", -1).try_cast("int") + 1
    fraction = when(
        length(digits) > decimal_pos, substr(digits, decimal_pos + 1)
    ).otherwise("0")
    unsigned = (
        when(~text.contains("E"), text)
        .when(
            decimal_pos > 0, concat(rpad(digits, decimal_pos, "0"), lit("."), fraction)
        )
        .otherwise(concat(lit("0."), repeat(lit("0"), -decimal_pos), digits))
    )
    return concat(when(number < 0, "-").otherwise(""), unsigned)
