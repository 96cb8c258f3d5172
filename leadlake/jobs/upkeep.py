"""Table maintenance jobs: upserts, incremental refreshes, compaction and partition-pruned reads."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, LEADS, MESSAGES, Feed
from leadlake.lake import Lake
from leadlake.operators.cleaning import drop_missing_required
from leadlake.operators.compaction import compact
from leadlake.operators.event_days import (
    DAY_PARTITIONS,
    filter_date_range,
    with_event_day,
)
from leadlake.plans import changes
from leadlake.session import run_concurrently
from leadlake.sources.archive import Archive, Period
from leadlake.sources.tables import TableSpec, WriteResult


def merge_new_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Merge monthly message batches, deduplicating by ID regardless of lateness; return the table."""
    return _backfill(
        spark, folder, MESSAGES, changes.merge_messages, changes.MERGED_MESSAGES
    )


def upsert_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert booking exports in monthly batches and return each booking's current state."""
    spec = changes.CURRENT_APPOINTMENTS
    return _backfill(spark, folder, APPOINTMENTS, changes.upsert_bookings, spec)


def upsert_ads_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert spend reports in monthly batches and return each day's latest and original spend."""
    spend_df = _backfill(
        spark, folder, ADS_SPEND, changes.upsert_spend, changes.RESTATED_SPEND
    )
    return spend_df.drop("landings", "event_date")


def dim_campaign_stable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the campaign dimension in monthly batches, keeping surrogate keys stable."""
    archive = Archive(spark, folder)
    lake = Lake.fresh(spark)
    for month in archive.calendar_periods([LEADS], "month"):
        changes.extend_campaign_keys(lake, archive.rows(LEADS, month), month.since)
    return lake.table(changes.STABLE_CAMPAIGN_KEYS).read()


def refresh_channel_messages(
    spark: SparkSession, folder: str, cutoff: datetime.date = datetime.date(2026, 1, 25)
) -> DataFrame:
    """Build the message KPI as of ``cutoff``, then refresh partitions affected by later arrivals."""
    archive = Archive(spark, folder)
    lake = Lake.fresh(spark)
    source = lake.raw_source(MESSAGES)

    def append_messages(landing_period: Period) -> WriteResult:
        return source.append(
            with_event_day(archive.rows(MESSAGES, landing_period), MESSAGES)
        )

    append_messages(Period(before=cutoff))
    changes.build_message_kpi(lake, source.read())
    changes.refresh_message_kpi(
        lake, source, append_messages(Period(since=cutoff)).partitions
    )
    return lake.table(changes.CHANNEL_MESSAGES_BY_DAY).read().drop(*DAY_PARTITIONS)


def compact_source_days(spark: SparkSession, folder: str) -> DataFrame:
    """Append weekly message batches, compact the table and return row and file counts per day."""
    archive = Archive(spark, folder)
    table = Lake.fresh(spark).raw_source(MESSAGES)
    weekly_batches = [
        with_event_day(
            drop_missing_required(archive.rows(MESSAGES, week), "msg_ts"), MESSAGES
        )
        for week in archive.calendar_periods([MESSAGES], "week")
    ]
    for staged in run_concurrently(spark, table.stage, weekly_batches):
        table.take_in(staged)
    compaction = compact(table)
    partition_cols = list(DAY_PARTITIONS)
    return (
        table.read()
        .groupBy("event_date", *partition_cols)
        .agg(
            count("*").alias("row_count"),
            count_distinct("msg_id").alias("distinct_ids"),
        )
        .join(
            compaction.before.select(
                *partition_cols, col("files").alias("files_before")
            ),
            partition_cols,
        )
        .join(
            compaction.after.select(*partition_cols, col("files").alias("files_after")),
            partition_cols,
        )
        .drop(*partition_cols)
    )


def source_date_range_read(
    spark: SparkSession,
    folder: str,
    first: datetime.date = datetime.date(2025, 12, 20),
    last: datetime.date = datetime.date(2026, 1, 10),
) -> DataFrame:
    """Write messages partitioned by day and read back a date range using partition pruning."""
    table = Lake.fresh(spark).raw_source(MESSAGES)
    table.overwrite(with_event_day(Archive(spark, folder).messages, MESSAGES))
    return filter_date_range(table.read(), first, last)


def _backfill(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    apply: Callable[[Lake, DataFrame], WriteResult],
    spec: TableSpec,
) -> DataFrame:
    """Apply one batch per landing month in chronological order and return the target table."""
    archive = Archive(spark, folder)
    lake = Lake.fresh(spark)
    for month in archive.calendar_periods([feed], "month"):
        apply(lake, archive.rows(feed, month))
    return lake.table(spec).read().drop(*spec.partition_by)
