"""Business definitions for payment columns, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring, upper, when

from paylens.functions.times import utc_day

UNKNOWN = "UNKNOWN"
SUCCESS_STATUS = "200"
EDUCATION_DEPARTMENT = "cipa"
PAN_PREFIX_LENGTH = 6

# The domestic card scheme, and the terminal country values that mean domestic or unspecified.
DOMESTIC_SCHEME = "VERVE"
DOMESTIC_COUNTRIES = ("NG", "NIGERIA", "NAN", "NONE", "NULL", "NA", "")


def fill_unknown(key: Column | str) -> Column:
    """Replace null keys with ``UNKNOWN``."""
    return coalesce(key, lit(UNKNOWN))


def pan_prefix(length: int = PAN_PREFIX_LENGTH) -> Column:
    """Return the leading characters of the masked card number, which identify the issuer (BIN) range."""
    return fill_unknown(substring("pan", 1, length))


def amount_or_zero() -> Column:
    """Return the transaction amount with nulls replaced by 0, as used by the fraud features."""
    return coalesce("transaction_amount", lit(0.0))


def has_event_time() -> Column:
    """Return whether the payment has an event time."""
    return col("transaction_time").isNotNull()


def payment_day() -> Column:
    """Return the UTC date of the payment, aliased as ``ds``."""
    return utc_day("transaction_time").alias("ds")


def is_success() -> Column:
    """Return whether the payment succeeded; a null status counts as a failure."""
    return col("status").eqNullSafe(SUCCESS_STATUS)


def is_disputed() -> Column:
    """Return whether the payment was charged back."""
    return col("dispute_id").isNotNull()


def scheme_mismatch() -> Column:
    """Return 1 when a domestic-scheme card is used at a foreign terminal, otherwise 0."""
    is_foreign = ~upper("terminal_country").isin(*DOMESTIC_COUNTRIES)
    return when((upper("scheme") == DOMESTIC_SCHEME) & is_foreign, 1).otherwise(0)


def max_event_time(txns: DataFrame) -> Column:
    """Return the table's latest event time as a scalar subquery, used as a snapshot's as-of time."""
    return txns.agg(F.max("transaction_time")).scalar()
