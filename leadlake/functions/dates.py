"""UTC date and time arithmetic.

Everything is computed from epoch offsets, so the session's time zone has no effect.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(periods_since_epoch(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(periods_since_epoch(timestamp, HOUR_SECONDS), lit(24)).cast("int")


def utc_midnight(date: Column | str | datetime.date) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    date = lit(date) if isinstance(date, datetime.date) else date
    return timestamp_seconds(unix_date(date).cast("long") * DAY_SECONDS)


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing a date."""
    return date_sub(date, weekday(date))


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def shift_timestamp(
    timestamp: Column | str, seconds: int = 0, micros: int = 0
) -> Column:
    """Shift a timestamp by a fixed duration, with microsecond precision."""
    return timestamp_micros(unix_micros(timestamp) + (seconds * 1_000_000 + micros))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / 1_000_000)
