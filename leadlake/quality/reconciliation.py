"""Reconciliation of the source, curated and KPI layers.

A layer goes stale if it is not rebuilt after its upstream layer is reloaded. Each table still
passes its own checks, so only a per-day comparison reveals which dashboards are out of date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, MESSAGES, Feed
from leadlake.functions.frames import union_by_name
from leadlake.lake import Lake
from leadlake.plans import consumption, curated

# Maps each feed to its KPI table and that table's daily row count and amount columns.
# For spend, the row count is the number of campaigns with spend.
KPIS = {
    APPOINTMENTS: (consumption.FACT_DAILY_BOOKINGS, "total_bookings", "total_revenue"),
    MESSAGES: (consumption.FACT_CHANNEL_MESSAGES, "total_messages", "NULL"),
    ADS_SPEND: (consumption.FACT_DAILY_SPEND, "campaign_count", "total_spend"),
}
KPI_TABLES = tuple(kpi for kpi, _, _ in KPIS.values())
LAYERS = ("source", "curated", "kpi")
# Floating-point sums vary slightly with summation order.
ABSOLUTE_TOLERANCE = 0.005
RELATIVE_TOLERANCE = 1e-9


def reconcile(lake: Lake, source: curated.SourceLayer) -> DataFrame:
    """Compare daily row counts and amounts across layers for each feed with a stored KPI table."""
    metrics_df = union_by_name(
        _entries(lake, source, feed)
        for feed, (kpi, _, _) in KPIS.items()
        if kpi in consumption.CONSUMPTION_TABLES or lake.table(kpi).exists()
    )
    totals_df = metrics_df.groupBy("feed", "dt").agg(
        *[
            zeroifnull(F.sum(f"{layer}_rows")).alias(f"{layer}_rows")
            for layer in LAYERS
        ],
        *[F.sum(f"{layer}_amount").alias(f"{layer}_amount") for layer in LAYERS],
    )
    return totals_df.withColumn(
        "balanced", _matches_source("curated") & _matches_source("kpi")
    )


def _entries(lake: Lake, source: curated.SourceLayer, feed: Feed) -> DataFrame:
    """Union a feed's stored KPI metrics with those recomputed from source and curated data."""
    kpi, count_col, amount_col = KPIS[feed]
    fact, transform = consumption.DERIVATIONS[kpi]
    layer_dfs = [
        transform(curated.derive_curated_rows(fact, source)),
        transform(lake.table(fact).require()),
        lake.table(kpi).require(),
    ]
    return union_by_name(
        df.selectExpr(
            f"'{feed.name}' AS feed",
            "dt",
            f"bigint({count_col}) AS {layer}_rows",
            f"double({amount_col}) AS {layer}_amount",
        )
        for layer, df in zip(LAYERS, layer_dfs)
    )


def _matches_source(layer: str) -> Column:
    expected = zeroifnull("source_amount")
    actual = zeroifnull(f"{layer}_amount")
    is_close = F.abs(
        actual - expected
    ) < ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
    return (col(f"{layer}_rows") == col("source_rows")) & is_close
