"""Gap-filled daily revenue series and their forecast features, overall or per key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    dayofmonth,
    floor,
    lag,
    lead,
    lit,
    month,
    posexplode,
    row_number,
    sequence,
    sin,
    when,
)

from paylens.functions.numbers import total
from paylens.functions.payments import EDUCATION_DEPARTMENT, max_event_time, payment_day
from paylens.functions.times import utc_day

LAGS = (1, 3, 7)
ACTIVITY_FEATURES = (
    "total_msc",
    "txn_count",
    "unique_terminals",
    "education_txn_count",
    "foreign_card_count",
)
CALENDAR_FEATURES = (
    "day_of_week",
    "day_of_month",
    "month",
    "is_weekend",
    "dow_sin",
    "dow_cos",
)
LAG_FEATURES = tuple(f"y_lag_{days}" for days in LAGS)
FORECAST_FEATURES = (*ACTIVITY_FEATURES, *CALENDAR_FEATURES, *LAG_FEATURES)

MIN_SERIES_DAYS = 5


def build_daily_agg_exprs(target: str = "transaction_amount") -> dict[str, Column]:
    """Return daily aggregate expressions by name: revenue ``y`` (the sum of ``target``) and ``ACTIVITY_FEATURES``."""
    return {
        "y": total(target),
        "total_msc": total("msc"),
        "txn_count": count("*"),
        "unique_terminals": count_distinct("terminal_id"),
        "education_txn_count": count_if(col("department") == EDUCATION_DEPARTMENT),
        "foreign_card_count": count("issuer_country"),
    }


def aggregate_daily_totals(
    txns: DataFrame, agg_exprs: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``agg_exprs`` for each key and day that has payments."""
    return txns.groupBy(*keys, payment_day()).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def fill_missing_days(
    totals: DataFrame, keys: Sequence[str], last_day: Column
) -> DataFrame:
    """Add a row of zeros for every missing day between a series' first day and ``last_day``."""
    next_date = lead("ds").over(Window.partitionBy(*keys).orderBy("ds"))
    metric_cols = [name for name in totals.columns if name not in (*keys, "ds")]
    return (
        totals.withColumn("until", coalesce(date_sub(next_date, 1), last_day))
        .select("*", posexplode(sequence("ds", "until")).alias("idle_days", "day"))
        .select(
            *keys,
            col("day").alias("ds"),
            *[
                when(col("idle_days") == 0, col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ],
        )
    )


def with_calendar(series: DataFrame) -> DataFrame:
    """Derive the ``CALENDAR_FEATURES`` from ``ds``. Monday is day 0."""
    weekday = F.weekday("ds")
    angle = 2 * math.pi * weekday / 7
    return series.withColumns(
        {
            "day_of_week": weekday,
            "day_of_month": dayofmonth("ds"),
            "month": month("ds"),
            "is_weekend": (weekday >= 5).cast("int"),
            "dow_sin": sin(angle),
            "dow_cos": cos(angle),
        }
    )


def with_lags(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the ``LAG_FEATURES`` to a gap-filled series. Lags before the start of the series default to 0."""
    window = Window.partitionBy(*keys).orderBy("ds")
    return series.withColumns(
        {
            name: lag("y", days, 0.0).over(window)
            for name, days in zip(LAG_FEATURES, LAGS)
        }
    )


def build_forecast_features(
    txns: DataFrame,
    keys: Sequence[str] = (),
    target: str = "transaction_amount",
    last_day: Column | None = None,
) -> DataFrame:
    """Build ``y`` and the ``FORECAST_FEATURES`` for every day from a series' first payment to ``last_day``.

    ``last_day`` defaults to the table's latest day. Payments with a null time or key are dropped. After daily
    aggregation a series has one row per calendar day, so window partitions stay small even for hot keys.
    """
    totals = aggregate_daily_totals(
        txns.dropna(subset=[*keys, "transaction_time"]),
        build_daily_agg_exprs(target),
        keys,
    )
    if last_day is None:
        last_day = utc_day(max_event_time(txns)) if keys else col("ds")
    return with_lags(with_calendar(fill_missing_days(totals, keys, last_day)), keys)


def with_holdout(
    series: DataFrame, keys: Sequence[str] = (), holdout_days: int | None = None
) -> DataFrame:
    """Drop series shorter than ``MIN_SERIES_DAYS`` and flag the last days of the rest as ``is_holdout``.

    By default the first 80% of the days are used for training. Also adds ``train_days``.
    """
    window = Window.partitionBy(*keys).orderBy("ds")
    series_length = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    num_days = col("_days")
    train_days = (
        floor(num_days * 4 / 5) if holdout_days is None else num_days - holdout_days
    )
    return (
        series.withColumns(
            {"_days": series_length, "_number": row_number().over(window)}
        )
        .filter(num_days >= MIN_SERIES_DAYS)
        .withColumns(
            {
                "train_days": train_days.cast("int"),
                "is_holdout": col("_number") > train_days,
            }
        )
        .drop("_days", "_number")
    )


def build_next_day_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build each series' next-day row, recomputing calendar and lag features and forward-filling the others."""
    window = Window.partitionBy(*keys).orderBy("ds")
    lags = {
        name: lag("y", days - 1, 0.0).over(window)
        for name, days in zip(LAG_FEATURES, LAGS)
    }
    return (
        series.withColumns({**lags, "_is_last": lead("ds").over(window).isNull()})
        .filter("_is_last")
        .withColumns({"ds": date_add("ds", 1), "y": lit(None).cast("double")})
        .drop("_is_last")
        .transform(with_calendar)
    )
