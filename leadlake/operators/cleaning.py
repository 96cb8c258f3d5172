"""Row-level cleaning. Each step is a single projection or filter and needs no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

from leadlake.feeds import Feed


def trim_text(df: DataFrame) -> DataFrame:
    """Trim spaces (U+0020 only) from all string columns and convert empty strings to null."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: expr(f"nullif(trim(`{name}`), '')") for name in string_cols}
    )


def lowercase_channel(df: DataFrame) -> DataFrame:
    """Lowercase the ``channel`` column, if present."""
    return df.withColumn("channel", lower("channel")) if "channel" in df.columns else df


def fill_defaults(df: DataFrame, feed: Feed) -> DataFrame:
    """Fill nulls with the feed's default values, such as 'Unknown' for a lead's source."""
    return df.fillna(dict(feed.defaults)) if feed.defaults else df


def normalize(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply all source-layer cleaning steps to a feed's values."""
    return fill_defaults(lowercase_channel(trim_text(df)), feed)


def drop_missing_required(df: DataFrame, *required: str) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in required))


def trim_and_drop_missing(df: DataFrame, *required: str) -> DataFrame:
    """Trim strings and drop rows missing a required value. Most analyses start with this step."""
    return drop_missing_required(trim_text(df), *required)


def get_loadable_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Return normalized records that have an event time, ready for deduplication.

    Filtering first ensures that a key is never lost to a duplicate with a null event time.
    """
    return drop_missing_required(normalize(df, feed), feed.event_time)
