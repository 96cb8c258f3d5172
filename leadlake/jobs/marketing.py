"""Campaign, ad spend and attribution reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.analytics import attribution, campaigns, spend
from leadlake.lake import Lake
from leadlake.sources.archive import Archive


def campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each campaign's leads and how many messaged, booked and completed an appointment."""
    archive = Archive(spark, folder)
    return campaigns.build_funnel(archive.leads, archive.messages, archive.appointments)


def campaign_return_on_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cost per lead and return on ad spend (ROAS) for each campaign."""
    archive = Archive(spark, folder)
    return campaigns.compute_return_on_spend(
        archive.ads_spend, archive.leads, archive.appointments
    )


def daily_summary_attributed(spark: SparkSession, folder: str) -> DataFrame:
    """Build an additive daily summary by attributing each message to its lead's campaign."""
    archive = Archive(spark, folder)
    return campaigns.build_attributed_summary(
        archive.ads_spend, archive.leads, archive.messages
    )


def top_campaigns_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten campaigns by lead count for each week and channel."""
    return campaigns.rank_weekly_campaigns(Archive(spark, folder).leads)


def campaign_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the audience overlap for each pair of campaigns."""
    return campaigns.compute_audience_overlap(Archive(spark, folder).leads)


def rolling_cost_per_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing seven-day spend, distinct leads and cost per lead by campaign and day."""
    archive = Archive(spark, folder)
    return spend.compute_trailing_cost_per_lead(archive.ads_spend, archive.leads)


def wasted_spend_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more days on which a campaign had spend but no leads."""
    archive = Archive(spark, folder)
    return spend.find_zero_touch_streaks(archive.ads_spend, archive.leads)


def spend_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a campaign's spend exceeds three times its median for the prior two weeks."""
    return spend.detect_spikes(Archive(spark, folder).ads_spend)


def fact_campaign_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the bookings fact table, keyed to the campaign dimension by last touch."""
    archive = Archive(spark, folder)
    lake = Lake.fresh(spark)
    return attribution.build_campaign_bookings(
        lake, archive.appointments, archive.leads
    ).read()


def revenue_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute completed revenue to campaigns using first-touch, last-touch and linear models."""
    archive = Archive(spark, folder)
    return attribution.attribute_revenue(archive.appointments, archive.leads)


def channel_removal_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of conversions that would be lost by removing each contact channel."""
    archive = Archive(spark, folder)
    return attribution.compute_removal_effects(archive.leads, archive.appointments)


def campaign_path_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability that a journey through each campaign converts to a booking."""
    archive = Archive(spark, folder)
    return attribution.compute_conversion_probabilities(
        archive.leads, archive.appointments
    )
