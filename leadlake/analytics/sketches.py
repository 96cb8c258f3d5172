"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling raw keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from leadlake.analytics import entities
from leadlake.analytics.leads import with_booking_delay
from leadlake.feeds import LEADS
from leadlake.functions.dates import month_start, utc_date, week_start
from leadlake.operators.cleaning import (
    fill_defaults,
    drop_missing_required,
    trim_and_drop_missing,
)
from leadlake.sources.tables import TableSpec

DAILY_ACTIVITY = TableSpec(
    "consumption.daily_lead_sketches", "dt date, leads binary, message_rows bigint"
)

# 2**14 registers give a standard error below 1% using at most 16 KB per day.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# This many counters bound the count error at 0.022% of the total rows.
MAX_TRACKED_VALUES = 10_000
MERGE_GROUPS = 256


def build_daily_sketches(messages: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active leads and an exact row count for each day."""
    return (
        trim_and_drop_missing(messages, "lead_id", "msg_ts")
        .groupBy(utc_date("msg_ts").alias("dt"))
        .agg(
            hll_sketch_agg("lead_id", SKETCH_PRECISION).alias("leads"),
            count("*").alias("message_rows"),
        )
    )


def active_leads(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active leads by merging the daily sketches."""
    grains = {"day": col("dt"), "week": week_start("dt"), "month": month_start("dt")}
    return (
        daily_sketches.withColumns(grains)
        .unpivot(["leads", "message_rows"], list(grains), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            hll_sketch_estimate(hll_union_agg("leads")).alias("active_leads"),
            F.sum("message_rows").alias("message_rows"),
        )
    )


def estimate_booking_delay_quantiles(
    leads: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 seconds from first touch to booking per traffic source."""
    first_touches = fill_defaults(entities.get_first_touches(leads), LEADS)
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "delay", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        drop_missing_required(with_booking_delay(first_touches, appointments), "delay")
        .groupBy("source")
        .agg(
            count("*").alias("lead_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0015
) -> DataFrame:
    """Find values that make up an estimated ``min_share`` or more of a column, in one scan.

    The default is midway between 0.2%, at or above which a value is always returned, and 0.1%,
    below which it never is. Per-task sketches are merged in two stages so that no single task has
    to merge them all.
    """
    unpivoted = trim_and_drop_missing(
        df.unpivot([], list(columns), "column_name", "value"), "value"
    )
    merge_group = pmod(spark_partition_id(), lit(MERGE_GROUPS))
    sketches = (
        unpivoted.withColumn("merge_group", merge_group)
        .groupBy("column_name", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
            count("*").alias("total_rows"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES})").alias("sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    return sketches.selectExpr(
        "column_name",
        f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_VALUES})) AS (key_value, estimated_rows)",
        "total_rows",
    ).filter(col("estimated_rows") >= min_share * col("total_rows"))
