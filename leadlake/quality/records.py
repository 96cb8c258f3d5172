"""Audits of typed records: late arrivals, duplicates, anomalous values and orphan keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    greatest,
    length,
    lit,
    struct,
    trim,
    when,
)

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, LEADS, MESSAGES, Feed
from leadlake.functions.dates import utc_date
from leadlake.functions.frames import (
    broadcast_if_small,
    create_literal_df,
    union_by_name,
)
from leadlake.operators.cleaning import (
    drop_missing_required,
    lowercase_channel,
    trim_text,
    trim_and_drop_missing,
)
from leadlake.operators.event_days import event_date, event_instant
from leadlake.operators.skew import find_hot_keys, apply_per_key
from leadlake.plans.ingest import source_rows
from leadlake.sources.archive import HEADER_LINE_NO
from leadlake.sources.csv_files import validate_lines

# Maps each feed to its foreign key column and the feed that column references.
FOREIGN_KEYS = {
    LEADS: ("campaign", ADS_SPEND),
    MESSAGES: ("lead_id", LEADS),
    APPOINTMENTS: ("lead_id", LEADS),
    ADS_SPEND: ("campaign", LEADS),
}


def total_amount(feed: Feed) -> Column:
    """Return the sum of the feed's revenue or spend, or null if it has neither."""
    return F.sum(feed.amount or lit(None).cast("double"))


def count_late_arrivals(df: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows per landing date that a daily high-water mark load would skip."""
    events_df = drop_missing_required(df, feed.event_time).select(
        lit(feed.name).alias("feed"),
        utc_date("landed_at").alias("landing_date"),
        event_instant(feed).alias("at"),
    )
    # The window covers only one row per calendar day.
    date_window = Window.partitionBy("feed").orderBy("landing_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    watermarks_df = (
        events_df.groupBy("feed", "landing_date")
        .agg(F.max("at").alias("newest"))
        .select(
            "landing_date",
            F.max("newest").over(preceding_window).alias("high_water_mark"),
        )
    )
    return (
        events_df.join(broadcast_if_small(watermarks_df), "landing_date")
        .groupBy("landing_date", "high_water_mark")
        .agg(
            F.count("*").alias("landed_rows"),
            count_if(col("at") <= col("high_water_mark")).alias("skipped_rows"),
            F.max(datediff("landing_date", utc_date("at"))).alias("max_days_late"),
        )
    )


def measure_completeness(
    typed_df: DataFrame, lines_df: DataFrame, feed: Feed
) -> DataFrame:
    """Compute the distribution of event-to-landing lag in days, per ``route`` (typed or csv).

    ``landed_share`` is the cumulative share of records whose first version has arrived, which a
    lookback window must cover. ``final_share`` is the share whose last version has arrived, after
    which KPIs no longer change. Malformed lines and rows missing a key or event time are excluded.
    Negative lags are clamped to 0.
    """
    validated_df = validate_lines(
        lines_df.filter(col("line_no") != HEADER_LINE_NO), feed
    )
    route_dfs = {
        "typed": typed_df,
        "csv": validated_df.filter("fault IS NULL").select("record.*", "landed_at"),
    }
    records_df = union_by_name(
        df.withColumn("route", lit(route)) for route, df in route_dfs.items()
    )
    lag = greatest(datediff(utc_date("landed_at"), event_date(feed)), lit(0))
    arrival = struct("landed_at", lag.alias("lag"))
    lag_counts_df = (
        trim_and_drop_missing(records_df, *feed.key, feed.event_time)
        .groupBy("route", *feed.key)
        .agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
        .selectExpr(
            "route",
            "stack(2, first.lag, true, last.lag, false) AS (days_late, is_first)",
        )
        .groupBy("route", "days_late")
        .agg(
            count_if("is_first").alias("first_landings"),
            count_if(~col("is_first")).alias("last_landings"),
        )
    )
    # The window covers only one row per distinct lag.
    route_window = Window.partitionBy("route")

    def cumulative_share(count_col: str) -> Column:
        return F.sum(count_col).over(route_window.orderBy("days_late")) / F.sum(
            count_col
        ).over(route_window)

    return lag_counts_df.withColumns(
        {
            "landed_share": cumulative_share("first_landings"),
            "final_share": cumulative_share("last_landings"),
        }
    )


def find_spend_gaps(ads_spend: DataFrame, leads: DataFrame) -> DataFrame:
    """Find the missing date ranges between consecutive spend rows of each campaign.

    ``unreported_touches`` counts the campaign's touchpoints within the gap. The daily summary omits
    them because it only includes dates with a spend row.
    """
    reports_df = trim_and_drop_missing(ads_spend, "campaign", "dt").selectExpr(
        "campaign", "dt", "dt AS reported"
    )
    touchpoints_df = trim_and_drop_missing(leads, "campaign", "created_at").withColumn(
        "dt", event_date(LEADS)
    )
    # The windows cover only one row per calendar day.
    window = Window.partitionBy("campaign")
    gap_bounds = {
        "first_date": date_add(F.max("reported").over(window.orderBy("dt")), 1),
        "last_date": date_sub(F.min("reported").over(window.orderBy(desc("dt"))), 1),
    }
    # Include the day after each spend report so that gaps without touchpoints are also detected.
    next_days_df = reports_df.select("campaign", date_add("dt", 1).alias("dt"))
    return (
        union_by_name([reports_df, next_days_df, touchpoints_df])
        .groupBy("campaign", "dt")
        .agg(
            F.max("reported").alias("reported"), F.count("created_at").alias("touches")
        )
        .withColumns(gap_bounds)
        .filter("first_date <= last_date")
        .groupBy(
            "campaign",
            *gap_bounds,
            (datediff("last_date", "first_date") + 1).alias("day_count"),
        )
        .agg(F.sum("touches").alias("unreported_touches"))
    )


def measure_cleaning_impact(df: DataFrame, feed: Feed) -> DataFrame:
    """Compare row counts and amounts per event date before and after source layer cleaning."""
    raw_totals_df = df.groupBy(event_date(feed).alias("event_date")).agg(
        F.count("*").alias("raw_rows"), total_amount(feed).alias("raw_amount")
    )
    clean_totals_df = (
        source_rows(df.select(*feed.fields), feed)
        .groupBy("event_date")
        .agg(F.count("*").alias("clean_rows"), total_amount(feed).alias("clean_amount"))
    )
    return (
        raw_totals_df.join(clean_totals_df, "event_date", "left")
        .fillna(0, ["clean_rows"])
        .select("event_date", "raw_rows", "clean_rows", "raw_amount", "clean_amount")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` per ``column_name`` and ``value``, including nulls, in a single scan."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "count", lit(1)
    )
    # Add a zero-count null row per column so that every column appears even if the input is empty.
    schema = "column_name string, value string, count int"
    placeholder_df = create_literal_df(
        df.sparkSession, [(name, None, 0) for name in columns], schema
    )
    grouped = union_by_name([unpivoted_df, placeholder_df]).groupBy(
        "column_name", "value"
    )
    return grouped.agg(F.sum("count").alias("count"))


def profile_text_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Profile each string column's missing values, padding, cardinality, max length and mode.

    All metrics are exact and are derived from value counts computed in a single scan.
    """
    counts_df = value_counts(df, feed.text_fields)
    value, count = col("value"), col("count")
    trimmed = trim(value)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("negated"), value))
    )
    return counts_df.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(trimmed == "").alias("blank_count"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["negated"]).alias("top_count"),
    )


def find_duplicate_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Find duplicate keys. ``version_count`` is 1 for exact duplicates and higher for conflicts."""

    def audit_subset(subset_df: DataFrame, hot_keys: Sequence) -> DataFrame:
        if not hot_keys:
            # Drop unique keys with a sort-based window so that only duplicates are aggregated.
            key_count = F.count("*").over(Window.partitionBy(*feed.key))
            subset_df = subset_df.withColumn("_key_rows", key_count).filter(
                "_key_rows > 1"
            )
        return _count_duplicates(subset_df, feed)

    cleaned_df = lowercase_channel(trim_text(df))
    key = feed.key[0]
    return apply_per_key(cleaned_df, key, find_hot_keys(cleaned_df, key), audit_subset)


def find_orphan_keys(
    child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Find ``column`` values missing from ``parent_df``, deduplicating both join sides first."""
    child_keys_df = (
        trim_and_drop_missing(child_df, column)
        .groupBy(column)
        .agg(F.count("*").alias("row_count"), F.min("landed_at").alias("first_landed"))
    )
    parent_keys_df = trim_and_drop_missing(parent_df.select(column), column).distinct()
    return child_keys_df.join(parent_keys_df, column, "left_anti").withColumnRenamed(
        column, "missing_value"
    )


def _count_duplicates(df: DataFrame, feed: Feed) -> DataFrame:
    versions_df = df.groupBy(*feed.fields).agg(
        F.count("*").alias("copies"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    key_date = (
        col(feed.event_time) if feed.event_time in feed.key else lit(None).cast("date")
    )
    return (
        versions_df.groupBy(
            col(feed.key[0]).alias("key_value"), key_date.alias("key_date")
        )
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            count_distinct(event_date(feed)).alias("day_count"),
            F.min("first_landed").alias("first_landed"),
            F.max("last_landed").alias("last_landed"),
        )
        .filter("row_count > 1")
    )
