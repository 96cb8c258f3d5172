"""Jobs for the curated and consumption layers and the daily summary.

Jobs that do not start from CSV files use the archive's typed, uncleaned rows as their source layer.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from leadlake.feeds import FEEDS, Feed
from leadlake.functions.frames import union_by_name
from leadlake.jobs.common import create_landed_lake
from leadlake.lake import Lake
from leadlake.operators.cleaning import trim_text
from leadlake.operators.event_days import with_event_day
from leadlake.plans import (
    consumption,
    curated,
    legacy,
    refresh,
    report,
    retention,
    workflow,
)
from leadlake.quality import reconciliation
from leadlake.quality.records import total_amount
from leadlake.session import run_concurrently
from leadlake.sources import catalog
from leadlake.sources.archive import ALL_TIME, Archive, Period
from leadlake.sources.tables import TableSpec

log = logging.getLogger(__name__)

# Date and amount expressions for each curated table's control totals.
CONTROL_COLUMNS = {
    curated.D_CAMPAIGN: ("date(NULL)", "double(NULL)"),
    curated.F_INTERACTIONS: ("event_date", "double(NULL)"),
    curated.F_BOOKINGS: ("event_date", "revenue"),
    curated.F_MESSAGES: ("message_date", "double(NULL)"),
    curated.F_AD_SPEND: ("spend_date", "spend_amount"),
}


def curated_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all five curated tables; return row counts and amounts per table and day."""
    lake = Lake.fresh(spark)
    curated.build_curated(lake, _archive_source_layer(spark, folder))
    combined_df = union_by_name(
        lake.table(spec)
        .read()
        .selectExpr(
            f"'{spec.short_name}' AS table_name",
            f"{date_expr} AS dt",
            f"{amount_expr} AS amount",
        )
        for spec, (date_expr, amount_expr) in CONTROL_COLUMNS.items()
    )
    return combined_df.groupBy("table_name", "dt").agg(
        count("*").alias("row_count"), F.sum("amount").alias("amount")
    )


def curated_d_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the list of campaigns seen in leads."""
    return _build_curated_table(spark, folder, curated.D_CAMPAIGN)


def curated_f_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the lead interactions fact table."""
    return _build_curated_table(spark, folder, curated.F_INTERACTIONS)


def curated_f_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the bookings fact table, keeping every version of each booking."""
    return _build_curated_table(spark, folder, curated.F_BOOKINGS)


def curated_f_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the messages fact table with business column names."""
    return _build_curated_table(spark, folder, curated.F_MESSAGES)


def curated_f_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the ad spend fact table, keeping only positive spend."""
    return _build_curated_table(spark, folder, curated.F_AD_SPEND)


def consumption_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three consumption tables from stored curated tables; return their union."""
    lake = Lake.fresh(spark)
    curated.build_curated(
        lake, _archive_source_layer(spark, folder), consumption.curated_inputs()
    )
    consumption.build_consumption(lake)
    log.info("tables in consumption: %s", catalog.list_tables(spark, "consumption"))
    return consumption.preview(lake)


def dim_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the campaign dimension with consecutive surrogate keys in name order."""
    return _build_consumption_table(spark, folder, consumption.DIM_CAMPAIGN)


def fact_daily_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return bookings and revenue per day."""
    return _build_consumption_table(spark, folder, consumption.FACT_DAILY_BOOKINGS)


def fact_channel_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return message volume per day, channel and sender."""
    return _build_consumption_table(spark, folder, consumption.FACT_CHANNEL_MESSAGES)


def fact_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return positive spend and the number of campaigns with spend per day."""
    return _build_consumption_table(spark, folder, consumption.FACT_DAILY_SPEND)


def daily_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export spend, leads and messages per day and campaign as one sorted file; return them."""
    summary_df = report.daily_summary(
        *map(_archive_source_layer(spark, folder), report.REPORT_FEEDS)
    )
    return report.publish_summary(Lake.fresh(spark), summary_df)


def daily_summary_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load plain delimited files into date-partitioned tables; export the summary from them."""
    lake = create_landed_lake(spark, folder, report.REPORT_FEEDS)
    legacy.build_dated_tables(lake, report.REPORT_FEEDS)
    source_dfs = [legacy.dated_table(lake, feed).read() for feed in report.REPORT_FEEDS]
    return report.publish_summary(lake, report.daily_summary(*source_dfs, day="dt"))


def daily_summary_from_flat_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write and register unpartitioned tables with string timestamps; export their summary."""
    archive = Archive(spark, folder)
    lake = Lake.fresh(spark)
    feeds = report.REPORT_FEEDS
    run_concurrently(
        spark,
        lambda feed: legacy.write_flat_table(lake, feed, archive.rows(feed)),
        feeds,
    )
    legacy.register_flat(lake, feeds)
    source_dfs = [legacy.read_flat_table(lake, feed) for feed in feeds]
    return report.publish_summary(lake, report.daily_summary(*source_dfs, day="dt"))


def lake_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Build all layers from the CSV files; return the union of the three consumption tables."""
    lake = create_landed_lake(spark, folder)
    workflow.run_all_layers(lake, by_day=False)
    return consumption.preview(lake)


def lake_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each month's deliveries and refresh affected days; return the unioned KPI tables."""
    archive = Archive(spark, folder)
    lake = Lake.fresh(spark)
    for month in archive.calendar_periods(FEEDS, "month") or [ALL_TIME]:
        workflow.apply_changes(
            lake, {feed: archive.rows(feed, month) for feed in FEEDS}
        )
    return consumption.preview(lake, list(consumption.DERIVATIONS))


def erase_inactive_leads(
    spark: SparkSession,
    folder: str,
    active_since: datetime.date = datetime.date(2025, 12, 1),
) -> DataFrame:
    """Purge inactive leads from source and curated tables; return daily before and after counts."""
    archive = Archive(spark, folder)
    lake = Lake.fresh(spark)
    fact_specs = retention.PERSONAL_DATA_FACTS

    def write_source_table(feed: Feed) -> None:
        lake.source_with_landings(feed).overwrite(
            with_event_day(archive.rows(feed), feed)
        )

    def summarize_retained(feed: Feed) -> DataFrame:
        retained_df = trim_text(lake.source(feed).read()).withColumn(
            "feed", lit(feed.name)
        )
        return retained_df.groupBy("feed", "event_date").agg(
            count("*").alias("rows_after"),
            count_distinct("lead_id").alias("leads_after"),
            total_amount(feed).alias("revenue"),
        )

    run_concurrently(spark, write_source_table, fact_specs)
    refresh.refresh_curated(lake, list(fact_specs.values()))
    purge_stats_df = retention.purge_inactive_leads(lake, active_since)
    grouped = union_by_name(
        [purge_stats_df, *map(summarize_retained, fact_specs)]
    ).groupBy("feed", "event_date")
    count_cols = ("rows_before", "erased_rows", "rows_after", "leads_after")
    return grouped.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in count_cols],
        F.sum("revenue").alias("revenue"),
    )


def stale_kpi_days(
    spark: SparkSession,
    folder: str,
    built_on: datetime.date = datetime.date(2026, 1, 25),
) -> DataFrame:
    """Find stale days by reconciling layers built as of a past date with the current source."""
    lake = Lake.fresh(spark)
    fact_specs = reconciliation.KPI_TABLES
    source_snapshot = _archive_source_layer(spark, folder, Period(before=built_on))
    curated.build_curated(lake, source_snapshot, consumption.curated_inputs(fact_specs))
    consumption.build_consumption(lake, specs=fact_specs)
    return reconciliation.reconcile(lake, _archive_source_layer(spark, folder))


def _archive_source_layer(
    spark: SparkSession, folder: str, landed: Period = ALL_TIME
) -> curated.SourceLayer:
    return lambda feed: with_event_day(Archive(spark, folder).rows(feed, landed), feed)


def _build_curated_table(
    spark: SparkSession, folder: str, spec: TableSpec
) -> DataFrame:
    lake = Lake.fresh(spark)
    curated.build_curated(lake, _archive_source_layer(spark, folder), [spec])
    return lake.table(spec).read()


def _build_consumption_table(
    spark: SparkSession, folder: str, spec: TableSpec
) -> DataFrame:
    """Build one table without materializing its curated input, so unused columns are pruned."""
    lake = Lake.fresh(spark)
    source = _archive_source_layer(spark, folder)
    consumption.build_consumption(
        lake, lambda input_spec: curated.derive_curated_rows(input_spec, source), [spec]
    )
    return lake.table(spec).read()
