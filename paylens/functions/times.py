"""UTC date arithmetic and timestamp parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    inline,
    lit,
    pmod,
    rtrim,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

PERIODS = ("daily", "weekly", "monthly")

_YEAR = r"(?!0000)\d{4}"
_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_MONTH_NAME = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_ISO_TIME = rf"\A{_YEAR}-\d\d-\d\d[ T]{_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?Z?\z"

# The other accepted formats, as (validation regex, Spark datetime pattern) pairs.
_TIMESTAMP_FORMATS = (
    (rf"\A{_YEAR}-\d\d-\d\d\z", "yyyy-MM-dd"),
    (rf"\A\d\d/\d\d/{_YEAR} {_MINUTE}\z", "MM/dd/yyyy HH:mm"),
    (rf"\A\d\d {_MONTH_NAME} {_YEAR} {_MINUTE}:[0-5]\d\z", "dd MMM yyyy HH:mm:ss"),
)


def parse_time(text: Column) -> Column:
    """Parse a UTC timestamp; return null unless it is valid and in an accepted format.

    Accepts ``2026-04-03``, ``2026-04-03 09:15:07`` (also with ``T``, fractional seconds or a trailing ``Z``),
    ``04/03/2026 09:15`` (month first) and ``03 Apr 2026 09:15:07``. There is no trimming or format inference.
    """
    zone = lit("Z")
    parsed = when(
        text.rlike(_ISO_TIME), concat(rtrim(text, zone), zone).try_cast("timestamp")
    )
    for regex, pattern in _TIMESTAMP_FORMATS:
        parsed = parsed.when(
            text.rlike(regex), try_to_timestamp(concat(text, zone), lit(f"{pattern}X"))
        )
    return parsed


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / 3_600).cast("int")


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add seconds to a timestamp. Avoids intervals, whose whole days are applied in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count the full 24-hour periods between two timestamps, regardless of calendar day boundaries."""
    return call_function(
        "div", micros_between(start, end), lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    )


def period_start(day: Column, period: str) -> Column:
    """Truncate ``day`` to the start of its daily, weekly (from Monday) or monthly period."""
    if period not in PERIODS:
        raise ValueError(f"Unknown period {period!r}; choose from {PERIODS}")
    return day if period == "daily" else trunc(day, period.removesuffix("ly"))


def explode_periods(day: Column, periods: Sequence[str] = PERIODS) -> Column:
    """Explode ``day`` into one ``(period, period_start)`` row for each of ``periods``."""
    structs = [
        struct(lit(p).alias("period"), period_start(day, p).alias("period_start"))
        for p in periods
    ]
    return inline(array(*structs))


def explode_following_days(
    day: Column | str, start_offset: int, end_offset: int
) -> Column:
    """Explode ``day`` into the dates ``start_offset`` to ``end_offset`` days later, one per trailing window."""
    return explode(sequence(date_add(day, start_offset), date_add(day, end_offset)))
