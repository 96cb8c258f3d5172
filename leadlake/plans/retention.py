"""Data retention: purge leads with no activity since a cutoff date."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, nullif, trim, when

from leadlake.feeds import APPOINTMENTS, LEADS, MESSAGES, Feed
from leadlake.functions.dates import utc_midnight
from leadlake.functions.frames import union_by_name
from leadlake.lake import Lake
from leadlake.operators.lookup import lookup_join
from leadlake.plans import curated, refresh
from leadlake.session import checkpoint_reliably, run_concurrently, working_copy
from leadlake.sources.catalog import TableCheckError

PERSONAL_DATA_FACTS = {
    LEADS: curated.F_INTERACTIONS,
    MESSAGES: curated.F_MESSAGES,
    APPOINTMENTS: curated.F_BOOKINGS,
}


def purge_inactive_leads(lake: Lake, cutoff_date: datetime.date) -> DataFrame:
    """Purge inactive leads from the source and curated layers, and verify their removal.

    Leads are identified by trimmed ID. A lead is active if any of its rows has an event time
    (falling back to landing time) on or after ``cutoff_date``. An inactive lead's touchpoints and
    messages are deleted; its bookings are kept with a null ID. Only affected partitions are
    rewritten, and the purge is idempotent. Landing files and previous table versions are not purged.

    Returns:
        ``rows_before`` and ``erased_rows`` per ``feed`` and ``event_date``.
    """
    tables = {feed: lake.source_with_landings(feed) for feed in PERSONAL_DATA_FACTS}
    for table in tables.values():
        table.finish_writes()
    activity_df = union_by_name(
        _select_activity(table.require(), feed) for feed, table in tables.items()
    )
    last_seen_df = (
        activity_df.filter("lead IS NOT NULL")
        .groupBy("lead")
        .agg(F.max("at").alias("at"))
    )
    expired_df = last_seen_df.filter(col("at") < utc_midnight(cutoff_date))

    with working_copy(
        expired_df.select("lead", lit(True).alias("inactive"))
    ) as inactive_df:

        def flag_inactive(df: DataFrame) -> DataFrame:
            return lookup_join(_with_lead_key(df), inactive_df, "lead", "left")

        def purge_feed(feed: Feed) -> DataFrame:
            table = tables[feed]
            counts_df = checkpoint_reliably(
                flag_inactive(
                    table.require().select(
                        "lead_id", "event_date", *table.spec.partition_by
                    )
                )
                .groupBy(
                    lit(feed.name).alias("feed"), "event_date", *table.spec.partition_by
                )
                .agg(
                    count("*").alias("rows_before"),
                    count("inactive").alias("erased_rows"),
                )
            )
            if affected_partitions := table.partitions_of(
                counts_df.filter("erased_rows > 0")
            ):
                df = flag_inactive(table.read_partitions(affected_partitions))
                is_retained = isnull("inactive")
                anonymized_df = df.withColumn(
                    "lead_id", when(is_retained, col("lead_id"))
                )
                retained_df = (
                    anonymized_df if feed == APPOINTMENTS else df.filter(is_retained)
                )
                table.overwrite_partitions(retained_df, affected_partitions)
            return counts_df.drop(*table.spec.partition_by)

        summary_df = union_by_name(run_concurrently(lake.spark, purge_feed, tables))
        fact_specs = list(PERSONAL_DATA_FACTS.values())
        refresh.refresh_curated(lake, fact_specs)
        purged_tables = [*tables.values(), *map(lake.table, fact_specs)]
        ids_df = union_by_name(
            table.require().select("lead_id") for table in purged_tables
        )
        if (
            remaining := _with_lead_key(ids_df.distinct())
            .join(inactive_df, "lead")
            .count()
        ):
            raise TableCheckError(f"{remaining} erased ids are still stored")
        return summary_df


def _with_lead_key(df: DataFrame) -> DataFrame:
    return df.withColumn("lead", nullif(trim("lead_id"), lit("")))


def _select_activity(df: DataFrame, feed: Feed) -> DataFrame:
    return _with_lead_key(df).select(
        "lead", coalesce(feed.event_time, "landed_at").alias("at")
    )
