"""Date partition columns for the source layer, and date filtering with partition pruning."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, day, make_date, month, year

from leadlake.feeds import Feed
from leadlake.functions.dates import utc_date, utc_midnight

DAY_PARTITIONS = ("y", "m", "d")
DAY_SCHEMA = "event_date date, y int, m int, d int"


def event_date(feed: Feed) -> Column:
    """Return the UTC date of a record's event time."""
    return col(feed.event_time) if feed.is_daily else utc_date(feed.event_time)


def event_instant(feed: Feed) -> Column:
    """Return a record's event time as a timestamp, converting dates to midnight UTC."""
    return utc_midnight(feed.event_time) if feed.is_daily else col(feed.event_time)


def day_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the year, month and day partition columns for a date."""
    return {"y": year(date_col), "m": month(date_col), "d": day(date_col)}


def with_event_day(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``event_date`` and its year, month and day as ``y``, ``m`` and ``d``."""
    return df.withColumn("event_date", event_date(feed)).withColumns(
        day_parts("event_date")
    )


def filter_date_range(
    df: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return the rows dated from ``start`` to ``end``, inclusive.

    Uses only partition columns, since filtering on ``event_date`` would open every file. The
    simple bounds on ``y`` are included because they can be pushed down to the metastore.
    """
    in_year_range = col("y").between(start.year, end.year)
    return df.filter(in_year_range & make_date(*DAY_PARTITIONS).between(start, end))
