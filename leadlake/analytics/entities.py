"""Canonical definitions of leads, messages, bookings and daily spend.

The feeds contain duplicate and revised records. All analyses deduplicate here for consistency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, LEADS, MESSAGES
from leadlake.functions.dates import utc_date
from leadlake.functions.frames import union_by_name
from leadlake.operators.cleaning import trim_text, trim_and_drop_missing
from leadlake.operators.dedupe import get_earliest_records, get_last_landed_records
from leadlake.operators.skew import find_hot_keys


def get_first_touches(leads: DataFrame) -> DataFrame:
    """Return each lead's earliest touch, which identifies its acquisition campaign and source."""
    return get_earliest_records(
        trim_and_drop_missing(leads.select(*LEADS.fields), "lead_id", "created_at"),
        LEADS,
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return the earliest record for each message id."""
    return get_earliest_records(
        trim_and_drop_missing(messages.select(*MESSAGES.fields), "msg_id", "msg_ts"),
        MESSAGES,
    )


def get_latest_bookings(appointments: DataFrame) -> DataFrame:
    """Return the latest exported record for each booking."""
    return get_last_landed_records(
        trim_and_drop_missing(appointments, "booking_id", "booked_ts"), APPOINTMENTS
    )


def get_completed_bookings(appointments: DataFrame) -> DataFrame:
    """Return bookings whose latest status is ``done``."""
    return get_latest_bookings(appointments).filter(is_done())


def get_latest_spend(ads_spend: DataFrame) -> DataFrame:
    """Return the latest spend report for each campaign and day."""
    return get_last_landed_records(
        trim_and_drop_missing(ads_spend, "campaign", "dt"), ADS_SPEND
    ).select(*ADS_SPEND.fields)


def get_campaign_visits(leads: DataFrame) -> DataFrame:
    """Return the distinct ``(campaign, dt, lead_id)`` combinations across all touches."""
    touches = trim_and_drop_missing(leads, "lead_id", "created_at", "campaign")
    return touches.select(
        "campaign", utc_date("created_at").alias("dt"), "lead_id"
    ).distinct()


def get_lead_ids(df: DataFrame) -> DataFrame:
    """Return the distinct, non-missing lead ids in ``df``."""
    return trim_and_drop_missing(df.select("lead_id"), "lead_id").distinct()


def find_hot_lead_ids(*feeds: DataFrame) -> list:
    """Return lead ids that are hot keys across the combined feeds, such as the shared guest id."""
    return find_hot_keys(
        trim_text(union_by_name(df.select("lead_id") for df in feeds)), "lead_id"
    )


def is_done() -> Column:
    return col("status") == "done"


def sent_by(role: str) -> Column:
    """Return a null-safe predicate for the sender role: ``lead``, ``agent`` or ``system``."""
    return col("from_side").eqNullSafe(role)
