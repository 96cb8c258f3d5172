"""Campaign performance and audience analytics.

Messages and bookings are aggregated to one row per lead, or per lead and day, before any join.
This avoids skew from the shared guest id, which accounts for a large share of all messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from leadlake.analytics import entities
from leadlake.functions.dates import utc_date, week_start
from leadlake.functions.frames import union_by_name
from leadlake.operators.cleaning import (
    drop_missing_required,
    lowercase_channel,
    trim_and_drop_missing,
)
from leadlake.operators.overlap import compute_set_overlaps

HALF_CENT = 0.005


def build_funnel(
    leads: DataFrame, messages: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Count leads per first-touch campaign and how many messaged, booked and completed."""
    messaged_leads = entities.get_lead_ids(messages).withColumn("talked", lit(True))
    booked_leads = (
        trim_and_drop_missing(appointments, "lead_id")
        .groupBy("lead_id")
        .agg(count_if(entities.is_done()).alias("done_rows"))
    )
    return (
        entities.get_first_touches(leads)
        .join(messaged_leads, "lead_id", "left")
        .join(booked_leads, "lead_id", "left")
        .groupBy("campaign")
        .agg(
            count("*").alias("leads"),
            count("talked").alias("messaged"),
            count("done_rows").alias("booked"),
            count_if(col("done_rows") > 0).alias("completed"),
        )
        .withColumn("booking_rate", col("booked") / col("leads"))
    )


def compute_return_on_spend(
    ads_spend: DataFrame, leads: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Compute spend, acquired leads, completed revenue, cost per lead and ROAS per campaign."""
    revenue_per_lead = (
        entities.get_completed_bookings(appointments)
        .groupBy("lead_id")
        .agg(count("*").alias("bookings"), F.sum("revenue").alias("revenue"))
    )
    acquired_leads = (
        drop_missing_required(entities.get_first_touches(leads), "campaign")
        .join(revenue_per_lead, "lead_id", "left")
        .select("campaign", "lead_id", "bookings", "revenue")
    )
    totals = (
        union_by_name([acquired_leads, entities.get_latest_spend(ads_spend)])
        .groupBy("campaign")
        .agg(
            F.sum("spend").alias("total_spend"),
            count("lead_id").alias("leads"),
            F.sum("bookings").alias("bookings"),
            F.sum("revenue").alias("revenue"),
        )
        .fillna(0)
    )
    total_spend = col("total_spend")
    return totals.withColumns(
        {
            "cost_per_lead": try_divide(total_spend, "leads"),
            "return_on_spend": when(
                total_spend >= HALF_CENT, col("revenue") / total_spend
            ),
        }
    )


def build_attributed_summary(
    ads_spend: DataFrame, leads: DataFrame, messages: DataFrame
) -> DataFrame:
    """Aggregate spend, new leads and messages by day and campaign, counting each record once.

    Messages are attributed to the lead's first-touch campaign, so every metric is additive.
    """
    first_touches = entities.get_first_touches(leads)
    message_counts = (
        entities.deduplicate_messages(messages)
        .groupBy("lead_id", utc_date("msg_ts").alias("dt"))
        .agg(count("*").alias("messages"))
        .join(first_touches.select("lead_id", "campaign"), "lead_id", "left")
    )
    acquired_leads = first_touches.select(
        utc_date("created_at").alias("dt"), "campaign", "created_at"
    )
    return (
        union_by_name(
            [entities.get_latest_spend(ads_spend), acquired_leads, message_counts]
        )
        .groupBy("dt", "campaign")
        .agg(
            F.sum("spend").alias("total_spend"),
            count("created_at").alias("leads"),
            F.sum("messages").alias("messages"),
        )
        .fillna(0)
    )


def rank_weekly_campaigns(leads: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` campaigns by distinct leads per week and channel, with their share."""
    # A struct key makes the join null-safe when the channel is null.
    group_key = struct(
        week_start(utc_date("created_at")).alias("week_start"), "channel"
    )
    counts = (
        lowercase_channel(
            trim_and_drop_missing(leads, "lead_id", "created_at", "campaign")
        )
        .groupBy(group_key.alias("chart"), "campaign")
        .agg(count_distinct("lead_id").alias("leads"))
    )
    totals = counts.groupBy("chart").agg(F.sum("leads").alias("all_leads"))
    # Each task keeps only its local top N per group before the window shuffle.
    rank_window = Window.partitionBy("chart").orderBy(desc("leads"), "campaign")
    return (
        counts.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .join(totals, "chart")
        .selectExpr(
            "chart.*", "rank_no", "campaign", "leads", "leads / all_leads AS share"
        )
    )


def compute_audience_overlap(leads: DataFrame) -> DataFrame:
    """Compute the shared lead count and Jaccard similarity for each overlapping campaign pair."""
    return compute_set_overlaps(
        trim_and_drop_missing(leads, "lead_id", "campaign"), "lead_id", "campaign"
    ).selectExpr(
        "a AS campaign_a",
        "b AS campaign_b",
        "shared AS shared_leads",
        "size_a AS leads_a",
        "size_b AS leads_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )
