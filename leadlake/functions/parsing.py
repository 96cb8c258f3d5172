"""Parse timestamps, dates and numbers from strings. Malformed values become null.

A regex validates the format and a cast rejects invalid calendar values. The cast alone is too
lenient: it accepts ``2025`` as a date and ``12d`` as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    struct,
    to_csv,
    when,
)

# Feed formats: yyyy-MM-dd, yyyy-MM-ddTHH:mm:ssZ and plain decimals.
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP_PATTERN = f"{DATE_PATTERN}T{TIME_PATTERN}Z"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex."""
    return text.rlike(rf"\A{pattern}\z")


def is_digits(text: Column) -> Column:
    return matches(text, "[0-9]+")


def parse(text: Column, dtype: str) -> Column:
    """Parse text as a string, timestamp, date or double, accepting only the feed formats."""
    if dtype == "string":
        return text
    pattern = {
        "timestamp": TIMESTAMP_PATTERN,
        "date": DATE_PATTERN,
        "double": DECIMAL_PATTERN,
    }[dtype]
    return when(matches(text, pattern), text.try_cast(dtype))


def parse_leniently(text: Column, dtype: str) -> Column:
    """Like :func:`parse`, but also accept ``yyyy-MM-dd HH:mm:ss`` timestamps as UTC."""
    if dtype != "timestamp":
        return parse(text, dtype)
    utc_ts = concat(text, lit("Z")).try_cast(dtype)
    return coalesce(
        parse(text, dtype),
        when(matches(text, f"{DATE_PATTERN} {TIME_PATTERN}"), utc_ts),
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse the date at the start of a string, ignoring any trailing characters."""
    return regexp_extract(text, rf"\A{DATE_PATTERN}", 0).try_cast("date")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in the feed format; the inverse of :func:`parse`."""
    return to_csv(
        when(timestamp.isNotNull(), struct(timestamp)),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'", "timeZone": "UTC"},
    )
