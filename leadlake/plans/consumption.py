"""The consumption layer: the campaign dimension with surrogate keys and KPI facts for dashboards."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from leadlake.functions.frames import union_by_name
from leadlake.lake import Lake
from leadlake.operators.numbering import with_global_row_number
from leadlake.plans import curated
from leadlake.session import run_concurrently
from leadlake.sources import catalog
from leadlake.sources.tables import TableSpec

# Returns the DataFrame for a curated table.
CuratedLayer = Callable[[TableSpec], DataFrame]

DIM_CAMPAIGN = TableSpec("consumption.dim_campaign", "campaign string, sk int")
FACT_DAILY_BOOKINGS = TableSpec(
    "consumption.fact_daily_bookings",
    "dt date, total_bookings bigint, total_revenue double",
    day="dt",
)
FACT_CHANNEL_MESSAGES = TableSpec(
    "consumption.fact_channel_messages",
    "dt date, channel string, from_side string, total_messages bigint",
    day="dt",
)
FACT_DAILY_SPEND = TableSpec(
    "consumption.fact_daily_spend",
    "dt date, total_spend double, campaign_count bigint",
    day="dt",
)


def keyed_campaigns(rows: DataFrame) -> DataFrame:
    """Return distinct campaigns with a surrogate key ``sk`` assigned in code point order.

    A new campaign shifts the keys of those that sort after it. For stable keys, see
    :func:`leadlake.plans.changes.extend_campaign_keys`.
    """
    return with_global_row_number(curated.campaigns(rows), ["campaign"], "sk")


def daily_bookings(f_bookings: DataFrame) -> DataFrame:
    """Count bookings of any status and sum revenue per day. Null dates form their own group."""
    return f_bookings.groupBy(col("event_date").alias("dt")).agg(
        count("*").alias("total_bookings"), F.sum("revenue").alias("total_revenue")
    )


def channel_messages(f_messages: DataFrame) -> DataFrame:
    """Count messages per day, channel and sender. Nulls in each column form their own group."""
    grouped = f_messages.groupBy(
        col("message_date").alias("dt"), "channel", "from_side"
    )
    return grouped.agg(count("*").alias("total_messages"))


def add_channel_messages(totals: DataFrame) -> DataFrame:
    """Sum partial aggregates produced by :func:`channel_messages`."""
    grouped = totals.groupBy("dt", "channel", "from_side")
    return grouped.agg(F.sum("total_messages").alias("total_messages"))


def daily_spend(f_ad_spend: DataFrame) -> DataFrame:
    """Sum spend and count distinct non-empty campaign names per day."""
    non_empty_campaign = when(curated.has_campaign(), col("campaign"))
    return f_ad_spend.groupBy(col("spend_date").alias("dt")).agg(
        F.sum("spend_amount").alias("total_spend"),
        count_distinct(non_empty_campaign).alias("campaign_count"),
    )


DERIVATIONS = {
    DIM_CAMPAIGN: (curated.D_CAMPAIGN, keyed_campaigns),
    FACT_DAILY_BOOKINGS: (curated.F_BOOKINGS, daily_bookings),
    FACT_CHANNEL_MESSAGES: (curated.F_MESSAGES, channel_messages),
    FACT_DAILY_SPEND: (curated.F_AD_SPEND, daily_spend),
}
# Only plain counts are updated incrementally. Amounts and distinct counts are recomputed per day.
INCREMENTAL_AGGREGATIONS = {FACT_CHANNEL_MESSAGES: add_channel_messages}
# The daily spend fact is built on request only.
CONSUMPTION_TABLES = (DIM_CAMPAIGN, FACT_DAILY_BOOKINGS, FACT_CHANNEL_MESSAGES)


def curated_inputs(specs: Sequence[TableSpec] = CONSUMPTION_TABLES) -> list[TableSpec]:
    """Return the upstream curated tables for the given consumption tables."""
    return [DERIVATIONS[spec][0] for spec in specs]


def build_consumption(
    lake: Lake,
    read_curated: CuratedLayer | None = None,
    specs: Sequence[TableSpec] = CONSUMPTION_TABLES,
) -> dict[str, int]:
    """Overwrite consumption tables and return their row counts.

    Reads the lake's stored curated tables unless ``read_curated`` is provided.
    """
    read_curated = read_curated or (lambda spec: lake.table(spec).require())

    def build_table(spec: TableSpec) -> int:
        upstream_spec, transform = DERIVATIONS[spec]
        return catalog.publish(
            lake.table(spec), transform(read_curated(upstream_spec))
        ).rows

    return dict(
        zip(
            (spec.name for spec in specs),
            run_concurrently(lake.spark, build_table, specs),
        )
    )


def preview(lake: Lake, specs: Sequence[TableSpec] = CONSUMPTION_TABLES) -> DataFrame:
    """Union the consumption tables into one DataFrame with a ``table_name`` column."""
    rows = union_by_name(
        lake.table(spec).require().withColumn("table_name", lit(spec.short_name))
        for spec in specs
    )
    dimensions = ["table_name", "campaign", "sk", "dt", "channel", "from_side"]
    return rows.select(
        *dimensions, *[name for name in rows.columns if name not in dimensions]
    )
