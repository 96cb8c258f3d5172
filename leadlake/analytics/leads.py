"""Lead profiles and cohort analysis, from first touch to first booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, floor, when

from leadlake.analytics import entities
from leadlake.feeds import LEADS
from leadlake.functions.dates import WEEK_SECONDS, seconds_between, utc_date, week_start
from leadlake.operators.cleaning import (
    fill_defaults,
    drop_missing_required,
    trim_and_drop_missing,
)
from leadlake.operators.lookup import with_first_event_since


def build_lead_profiles(
    leads: DataFrame, messages: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Build one wide row per lead, aggregating each feed by lead before joining."""
    message_stats = (
        entities.deduplicate_messages(messages)
        .groupBy("lead_id")
        .agg(
            count("*").alias("message_count"),
            F.min("msg_ts").alias("first_msg_ts"),
            F.max("msg_ts").alias("last_msg_ts"),
        )
    )
    booking_stats = (
        entities.get_latest_bookings(appointments)
        .groupBy("lead_id")
        .agg(
            count("*").alias("booking_count"),
            F.sum(when(entities.is_done(), col("revenue"))).alias("revenue"),
        )
    )
    return (
        fill_defaults(entities.get_first_touches(leads), LEADS)
        .select("lead_id", "created_at", "campaign", "source")
        .join(message_stats, "lead_id", "left")
        .join(booking_stats, "lead_id", "left")
        .fillna(0)
    )


def with_booking_delay(first_touches: DataFrame, appointments: DataFrame) -> DataFrame:
    """Add ``delay``: seconds from ``created_at`` to the lead's first booking at or after it."""
    bookings = trim_and_drop_missing(appointments, "lead_id", "booked_ts")
    joined = with_first_event_since(
        first_touches, bookings, "lead_id", "created_at", "booked_ts"
    )
    return joined.withColumn("delay", seconds_between("created_at", "booked_ts"))


def build_weekly_cohorts(leads: DataFrame, appointments: DataFrame) -> DataFrame:
    """Compute conversions and their cumulative rate by first-touch week and full weeks elapsed."""
    first_touches = (
        trim_and_drop_missing(leads, "lead_id", "created_at")
        .groupBy("lead_id")
        .agg(F.min("created_at").alias("created_at"))
    )
    cohort_counts = (
        with_booking_delay(first_touches, appointments)
        .groupBy(
            week_start(utc_date("created_at")).alias("cohort_week"),
            floor(col("delay") / WEEK_SECONDS).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("converted"))
    )
    cohort_window = Window.partitionBy("cohort_week")
    cohort_size = F.sum("converted").over(cohort_window)
    cumulative_conversions = F.sum("converted").over(
        cohort_window.orderBy(asc_nulls_last("week_no"))
    )
    rates = cohort_counts.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_size"),
        "converted",
        (cumulative_conversions / cohort_size).alias("cumulative_rate"),
    )
    return drop_missing_required(rates, "week_no")
