"""Conversation analytics: sessions, response times and message volume.

The shared guest id accounts for a large share of all messages. To avoid skew, no window or join
here processes all of a hot lead's raw messages in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from leadlake.analytics import entities
from leadlake.analytics.entities import sent_by
from leadlake.functions import dates
from leadlake.functions.frames import union_by_name
from leadlake.operators.cleaning import trim_and_drop_missing
from leadlake.operators.lookup import with_first_event_since
from leadlake.operators.medians import histogram_median
from leadlake.operators.skew import apply_per_key
from leadlake.operators.timeline import with_totals_as_of
from leadlake.session import checkpoint_reliably

SESSION_GAP_SECONDS = 1_800
REPLY_SLA_SECONDS = 900
SENDER_ROLES = ("lead", "agent", "system")


def sessionize(
    messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Split each lead's messages into sessions at inactivity gaps longer than ``gap_seconds``.

    Non-skewed leads need one shuffle. Hot keys are pre-aggregated into ``gap_seconds`` buckets,
    which cannot contain a session boundary. With the default gap, this limits their window
    partitions to 48 rows per day.
    """
    spans = trim_and_drop_missing(messages, "lead_id", "msg_ts").select(
        "lead_id",
        "msg_id",
        col("msg_ts").alias("started_at"),
        col("msg_ts").alias("ended_at"),
        sent_by("agent").alias("has_agent"),
    )

    def build_sessions(lead_spans: DataFrame, hot_keys: Sequence) -> DataFrame:
        assign_numbers = (
            _assign_session_numbers_by_bucket if hot_keys else _assign_session_numbers
        )
        return _aggregate_sessions(assign_numbers(lead_spans, gap_seconds))

    return apply_per_key(
        spans, "lead_id", entities.find_hot_lead_ids(messages), build_sessions
    )


def compute_first_response_times(
    messages: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Compute first agent response time per lead who messaged, and whether a booking followed."""
    valid_messages = trim_and_drop_missing(messages, "lead_id", "msg_ts")
    first_questions = (
        valid_messages.filter(sent_by("lead"))
        .groupBy("lead_id")
        .agg(F.min("msg_ts").alias("asked_at"))
    )
    replies = valid_messages.filter(sent_by("agent")).withColumnRenamed(
        "msg_ts", "answered_at"
    )
    last_booked = (
        trim_and_drop_missing(appointments, "lead_id")
        .groupBy("lead_id")
        .agg(F.max("booked_ts").alias("last"))
    )
    return (
        with_first_event_since(
            first_questions, replies, "lead_id", "asked_at", "answered_at"
        )
        .join(last_booked, "lead_id", "left")
        .select(
            "lead_id",
            "asked_at",
            "answered_at",
            dates.seconds_between("asked_at", "answered_at").alias("wait_seconds"),
            coalesce(col("last") >= col("asked_at"), lit(False)).alias("booked"),
        )
    )


def compute_reply_service_level(messages: DataFrame) -> DataFrame:
    """Count daily questions asked and answered, with the mean and exact median response time."""
    valid_messages = trim_and_drop_missing(messages, "lead_id", "msg_ts").withColumn(
        "at", col("msg_ts")
    )
    replies = valid_messages.filter(sent_by("agent")).withColumnRenamed(
        "msg_ts", "answered_at"
    )
    questions = (
        valid_messages.filter(sent_by("lead")).select("lead_id", "at").distinct()
    )
    next_reply_agg = {"answered_at": F.min}
    hot_keys = entities.find_hot_lead_ids(messages)
    reply_times = with_totals_as_of(
        questions, replies, "lead_id", next_reply_agg, hot_keys, forward=True
    )
    wait_histogram = checkpoint_reliably(
        reply_times.groupBy(
            dates.utc_date("at").alias("dt"),
            dates.seconds_between("at", "answered_at").alias("wait"),
        ).count()
    )
    wait, count = col("wait"), col("count")
    answered_count = F.sum(when(wait.isNotNull(), count).otherwise(0))
    daily = wait_histogram.groupBy("dt").agg(
        F.sum(count).alias("questions"),
        answered_count.alias("answered"),
        F.sum(when(wait <= REPLY_SLA_SECONDS, count).otherwise(0)).alias(
            "answered_in_15m"
        ),
        try_divide(F.sum(wait.cast("double") * count), answered_count).alias(
            "mean_wait"
        ),
    )
    medians = histogram_median(
        wait_histogram.filter(wait.isNotNull()), "dt", "wait", "count"
    )
    return daily.join(medians.withColumnRenamed("median", "median_wait"), "dt", "left")


def count_messages_before_bookings(
    appointments: DataFrame,
    messages: DataFrame,
    lookback_seconds: int = dates.WEEK_SECONDS,
) -> DataFrame:
    """Count the lead's messages in the ``lookback_seconds`` strictly before each booking.

    Each count is the difference of two running totals, which avoids joining bookings to messages.
    """
    booking_cols = ["booking_id", "lead_id", "booked_ts"]
    lookback_bounds = [
        struct(
            dates.shift_timestamp("booked_ts", offset, -1).alias("at"),
            lit(sign).alias("sign"),
        )
        for offset, sign in ((-lookback_seconds, -1), (0, 1))
    ]
    probes = entities.get_latest_bookings(appointments).select(
        *booking_cols, inline(array(*lookback_bounds))
    )
    events = entities.deduplicate_messages(messages).select(
        "lead_id",
        col("msg_ts").alias("at"),
        lit(1).alias("sent"),
        sent_by("agent").cast("int").alias("by_agent"),
        "msg_ts",
    )
    aggregations = {"sent": F.sum, "by_agent": F.sum, "msg_ts": F.max}
    hot_keys = entities.find_hot_lead_ids(appointments, messages)

    def sum_in_lookback(name: str) -> Column:
        return F.sum(col("sign") * zeroifnull(name))

    return (
        with_totals_as_of(probes, events, "lead_id", aggregations, hot_keys)
        .groupBy(*booking_cols)
        .agg(
            sum_in_lookback("sent").alias("message_count"),
            sum_in_lookback("by_agent").alias("agent_count"),
            when(sum_in_lookback("sent") > 0, F.max("msg_ts")).alias("last_msg_ts"),
        )
    )


def compute_hour_of_week_volume(messages: DataFrame) -> DataFrame:
    """Count messages by sender for all 168 hours of the week, with each hour's single-day peak."""
    sender_filters = {f"from_{role}": sent_by(role) for role in SENDER_ROLES}
    sender_filters["from_other"] = isnull("from_side") | ~col("from_side").isin(
        *SENDER_ROLES
    )
    hourly_counts = (
        entities.deduplicate_messages(messages)
        .groupBy(
            dates.utc_date("msg_ts").alias("dt"),
            dates.utc_hour("msg_ts").alias("hour_no"),
        )
        .agg(
            F.count("*").alias("messages"),
            *[
                count_if(condition).alias(name)
                for name, condition in sender_filters.items()
            ],
        )
        .withColumn("weekday_no", dates.iso_weekday("dt"))
    )
    hour_spine = messages.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS weekday_no", "int(id % 24) AS hour_no"
    )
    return (
        union_by_name([hourly_counts, hour_spine])
        .groupBy("weekday_no", "hour_no")
        .agg(
            *[F.sum(name).alias(name) for name in sender_filters],
            F.max("messages").alias("peak_messages"),
        )
        .fillna(0)
    )


def _assign_session_numbers(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_no`` to time spans, which must not overlap unless they are the same instant."""
    lead_window = Window.partitionBy("lead_id").orderBy("started_at")
    is_same_session = col("started_at") <= dates.shift_timestamp(
        lag("ended_at").over(lead_window), gap_seconds
    )
    flagged = spans.withColumn("opens", when(is_same_session, 0).otherwise(1))
    return flagged.withColumn(
        "session_no", F.sum("opens").over(lead_window).cast("int")
    )


def _assign_session_numbers_by_bucket(spans: DataFrame, gap_seconds: int) -> DataFrame:
    bucket_keys = ["lead_id", "stretch"]
    bucketed = spans.withColumn(
        "stretch", dates.periods_since_epoch("started_at", gap_seconds)
    )
    bucket_sessions = _assign_session_numbers(
        bucketed.groupBy(*bucket_keys).agg(*_span_aggregates()), gap_seconds
    )
    deduped = bucketed.groupBy(*bucket_keys, "msg_id").agg(*_span_aggregates())
    return deduped.join(bucket_sessions.select(*bucket_keys, "session_no"), bucket_keys)


def _aggregate_sessions(numbered_spans: DataFrame) -> DataFrame:
    started_at, ended_at, has_agent = _span_aggregates()
    return numbered_spans.groupBy("lead_id", "session_no").agg(
        started_at, ended_at, count_distinct("msg_id").alias("message_count"), has_agent
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max("has_agent").alias("has_agent"),
    ]
