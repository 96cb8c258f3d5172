"""Reports on leads, their conversations and their bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.analytics import bookings, conversations, identity, leads, sketches
from leadlake.lake import Lake
from leadlake.sources import catalog
from leadlake.sources.archive import Archive


def lead_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build one wide row per lead summarizing its acquisition, messages and bookings."""
    archive = Archive(spark, folder)
    return leads.build_lead_profiles(
        archive.leads, archive.messages, archive.appointments
    )


def cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative conversion rate of each weekly lead cohort by weeks elapsed."""
    archive = Archive(spark, folder)
    return leads.build_weekly_cohorts(archive.leads, archive.appointments)


def lead_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster lead IDs linked directly or transitively by shared conversation numbers."""
    return identity.build_identity_clusters(Archive(spark, folder).messages)


def first_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lead's time to first agent response, and whether it booked afterwards."""
    archive = Archive(spark, folder)
    return conversations.compute_first_response_times(
        archive.messages, archive.appointments
    )


def daily_reply_service_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily counts of lead messages answered by agents, and their response times."""
    return conversations.compute_reply_service_level(Archive(spark, folder).messages)


def conversation_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each lead's messages, splitting on inactivity gaps of more than 30 minutes."""
    return conversations.sessionize(Archive(spark, folder).messages)


def messages_before_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lead's messages in the seven days before each booking."""
    archive = Archive(spark, folder)
    return conversations.count_messages_before_bookings(
        archive.appointments, archive.messages
    )


def hourly_message_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute message volume by weekday, hour and sender, for shift planning."""
    return conversations.compute_hour_of_week_volume(Archive(spark, folder).messages)


def booking_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each booking's status history with validity intervals."""
    table = Lake.fresh(spark).table(bookings.STATUS_HISTORY)
    catalog.publish(
        table, bookings.build_status_history(Archive(spark, folder).appointments)
    )
    return table.read()


def booking_kpi_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Build weekly snapshots of daily bookings, with restatements from late and updated records."""
    return bookings.build_weekly_kpi_snapshots(Archive(spark, folder).appointments)


def booking_kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of bookings, customers and revenue by month, service and status."""
    return bookings.build_kpi_cube(Archive(spark, folder).appointments)


def weekly_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly completed bookings and revenue per service, week over week and cumulative."""
    return bookings.compute_weekly_trend(Archive(spark, folder).appointments)


def service_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Mine cross-selling association rules between services, with confidence and lift."""
    return bookings.mine_cross_selling_rules(Archive(spark, folder).appointments)


def approx_active_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active leads from one stored sketch per day."""
    table = Lake.fresh(spark).table(sketches.DAILY_ACTIVITY)
    table.overwrite(sketches.build_daily_sketches(Archive(spark, folder).messages))
    return sketches.active_leads(table.read())


def approx_booking_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of time to first booking, per traffic source."""
    archive = Archive(spark, folder)
    return sketches.estimate_booking_delay_quantiles(
        archive.leads, archive.appointments
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters among leads, channels, senders and campaigns, with estimated counts."""
    archive = Archive(spark, folder)
    message_keys_df = sketches.find_frequent_values(
        archive.messages, ["lead_id", "channel", "from_side"]
    )
    return message_keys_df.unionByName(
        sketches.find_frequent_values(archive.leads, ["campaign"])
    )
