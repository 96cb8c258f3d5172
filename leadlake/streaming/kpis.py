"""Streaming jobs that maintain the KPI tables.

The tables hold only aggregates. They are partitioned by week, and each micro-batch rewrites only
the affected partitions. Batch writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from leadlake.analytics.entities import is_done
from leadlake.feeds import ADS_SPEND, APPOINTMENTS, LEADS, MESSAGES
from leadlake.functions.dates import DAY_SECONDS, shift_timestamp, utc_date, week_start
from leadlake.functions.frames import union_by_name, anti_join
from leadlake.lake import Lake
from leadlake.operators.cleaning import trim_and_drop_missing
from leadlake.operators.dedupe import recency_rank, deduplicate_within_batches
from leadlake.operators.event_days import event_date
from leadlake.operators.merge import upsert_in_place
from leadlake.plans.report import DAILY_SUMMARY, combine_totals
from leadlake.sources.tables import TableSpec
from leadlake.streaming.runner import (
    read_inbox_stream,
    start_batches,
    build_version_changelog,
)


def weekly_spec(name: str, schema: str) -> TableSpec:
    """Build a table spec in the ``live`` database, partitioned by ``week`` (its Monday's date)."""
    return TableSpec(f"live.{name}", f"{schema}, week date", ("week",))


CHANNEL_MESSAGES = weekly_spec(
    "channel_messages",
    "dt date, channel string, from_side string, total_messages bigint, late_messages bigint",
)
# The last two columns are internal: the count of bookings with revenue and the last applied batch.
DAILY_BOOKINGS = weekly_spec(
    "daily_bookings",
    "dt date, total_bookings bigint, done_bookings bigint, total_revenue double, "
    "priced_bookings bigint, batch_no bigint",
)
CAMPAIGN_TOTALS = weekly_spec(
    "campaign_totals", f"{DAILY_SUMMARY.schema}, ads_spend bigint"
)
LIVE_SUMMARY = weekly_spec("daily_summary", DAILY_SUMMARY.schema)


def keep_channel_messages(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Maintain total and late (by over a day) message counts per day, channel and sender."""
    is_late = col("landed_at") > shift_timestamp("msg_ts", DAY_SECONDS)
    totals_df = (
        read_inbox_stream(lake, MESSAGES)
        .groupBy(utc_date("msg_ts").alias("dt"), "channel", "from_side")
        .agg(
            count("*").alias("total_messages"), count_if(is_late).alias("late_messages")
        )
        .withColumn("week", week_start("dt"))
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_in_place(
            lake.table(CHANNEL_MESSAGES), batch_df, ["dt", "channel", "from_side"]
        )

    return start_batches(
        lake, "channel_messages", totals_df, upsert_batch, every, stateful=True
    )


def keep_daily_bookings(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Maintain daily booking counts and revenue, using each booking's last-landed version.

    Booking versions are tracked in the state store. A newer version retracts the previous one from
    that version's date and is added to its own date. Each day's totals record the last applied
    batch ID, so a replayed batch is not counted twice.
    """
    non_key_cols = [
        name for name in APPOINTMENTS.fields if name not in APPOINTMENTS.key
    ]
    clean_df = trim_and_drop_missing(
        read_inbox_stream(lake, APPOINTMENTS), "booking_id", "booked_ts"
    )
    latest_df = deduplicate_within_batches(
        clean_df, "booking_id", newest="landed_at", ties=non_key_cols
    )
    rank = recency_rank(APPOINTMENTS)
    # Treat a row without a landing timestamp as the oldest version.
    rank = rank.withField("precedence", zeroifnull(rank["precedence"]))
    changelog_df = build_version_changelog(latest_df, "booking_id", rank).select(
        "sign", "version.booked_ts", "version.status", "version.revenue"
    )

    def apply_deltas(batch_df: DataFrame, batch_id: int) -> None:
        table = lake.table(DAILY_BOOKINGS)
        sign = col("sign")
        delta_exprs = {
            "total_bookings": sign,
            "done_bookings": when(is_done(), sign).otherwise(0),
            "priced_bookings": when(isnotnull("revenue"), sign).otherwise(0),
            "total_revenue": sign * col("revenue"),
        }
        sum_exprs = [F.sum(name).alias(name) for name in delta_exprs]
        deltas_df = batch_df.withColumns({"dt": utc_date("booked_ts"), **delta_exprs})
        daily_df = deltas_df.groupBy("dt", week_start("dt").alias("week")).agg(
            *sum_exprs
        )
        weeks = table.partitions_of(daily_df)
        existing_df = table.read_partitions(weeks)
        unapplied_df = anti_join(
            daily_df, existing_df.filter(col("batch_no") == batch_id), ["dt"]
        )
        totals_df = (
            union_by_name(
                [existing_df, unapplied_df.withColumn("batch_no", lit(batch_id))]
            )
            .groupBy("dt", "week")
            .agg(*sum_exprs, F.max("batch_no").alias("batch_no"))
            .filter("total_bookings > 0")
        )
        # Round well below a cent to remove floating-point error left by retracted amounts.
        revenue = when(col("priced_bookings") > 0, F.round("total_revenue", 6))
        table.overwrite_partitions(
            totals_df.withColumn("total_revenue", revenue), covering=weeks
        )

    return start_batches(
        lake, "daily_bookings", changelog_df, apply_deltas, every, stateful=True
    )


def daily_bookings(lake: Lake) -> DataFrame:
    """Read the KPIs maintained by :func:`keep_daily_bookings`, without internal columns."""
    return lake.table(DAILY_BOOKINGS).read().drop("priced_bookings", "batch_no", "week")


def keep_daily_summary(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Maintain the daily summary from the spend, leads and messages streams in any arrival order.

    Totals are stored for every day and campaign, even those without spend, so lead and message
    counts are still available when the matching spend row arrives.
    """
    feeds = (ADS_SPEND, LEADS, MESSAGES)
    events_df = union_by_name(
        read_inbox_stream(lake, feed).withColumns(
            {"dt": event_date(feed), feed.name: lit(True)}
        )
        for feed in feeds
    )
    totals_df = (
        events_df.groupBy("dt", "campaign")
        .agg(
            F.sum("spend").alias("total_spend"),
            *[count(feed.name).alias(feed.name) for feed in feeds],
        )
        .withColumn("week", week_start("dt"))
    )

    def update_summary(batch_df: DataFrame, _: int) -> None:
        table = lake.table(CAMPAIGN_TOTALS)
        weeks = upsert_in_place(table, batch_df, ["dt", "campaign"]).partitions
        campaign_df = table.read_partitions(weeks)
        summary_df = combine_totals(
            campaign_df.filter("ads_spend > 0").select(
                "week", "dt", "campaign", "total_spend"
            ),
            campaign_df.select("dt", "campaign", "leads"),
            campaign_df.filter("campaign IS NULL").select("dt", "messages"),
        )
        lake.table(LIVE_SUMMARY).overwrite_partitions(summary_df)

    return start_batches(
        lake, "daily_summary", totals_df, update_summary, every, stateful=True
    )
