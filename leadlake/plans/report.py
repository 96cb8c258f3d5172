"""Daily summary report: spend, leads and messages per day and campaign.

Spend is the left side of the joins, so days and campaigns without a spend row are omitted. Messages
have no campaign: the daily total is repeated on every row for that day and must not be summed.
See :func:`leadlake.analytics.campaigns.build_attributed_summary` for an additive variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from leadlake.feeds import ADS_SPEND, LEADS, MESSAGES
from leadlake.functions.frames import broadcast_if_small
from leadlake.lake import Lake
from leadlake.sources.csv_files import export
from leadlake.sources.tables import TableSpec

REPORT_FEEDS = (ADS_SPEND, LEADS, MESSAGES)
DAILY_SUMMARY = TableSpec(
    "consumption.report_daily_summary",
    "dt date, campaign string, total_spend double, leads bigint, messages bigint",
)


def daily_summary(
    ads_spend: DataFrame, leads: DataFrame, messages: DataFrame, day: str = "event_date"
) -> DataFrame:
    """Build the report from any source layer, using ``day`` as the name of the date column."""
    dt = col(day).alias("dt")
    return combine_totals(
        ads_spend.groupBy(dt, "campaign").agg(F.sum("spend").alias("total_spend")),
        leads.groupBy(dt, "campaign").agg(count("*").alias("leads")),
        messages.groupBy(dt).agg(count("*").alias("messages")),
    )


def combine_totals(
    spend: DataFrame, leads: DataFrame, messages: DataFrame
) -> DataFrame:
    """Join the three aggregates. Null join keys never match, and missing counts default to 0.

    Neither join needs a shuffle: spend and leads are co-partitioned, and messages have only one row
    per calendar day.
    """
    return (
        spend.join(leads, ["dt", "campaign"], "left")
        .join(broadcast_if_small(messages), "dt", "left")
        .fillna(0, ["leads", "messages"])
    )


def export_folder(lake: Lake) -> str:
    return lake.path("reports", "daily_summary")


def publish_summary(
    lake: Lake, summary_df: DataFrame, single_file: bool = True, null_text: str = ""
) -> DataFrame:
    """Overwrite the report table, export it as sorted CSV and return the stored rows."""
    table = lake.table(DAILY_SUMMARY)
    table.overwrite(summary_df)
    stored_df = table.read()
    export(stored_df, export_folder(lake), ["dt", "campaign"], single_file, null_text)
    return stored_df
