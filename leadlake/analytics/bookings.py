"""Booking analytics: status history, KPIs and cross-selling rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    grouping_id,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
)

from leadlake.analytics import entities
from leadlake.feeds import APPOINTMENTS
from leadlake.functions.dates import (
    DAY_SECONDS,
    month_start,
    periods_since_epoch,
    utc_date,
    week_start,
)
from leadlake.operators.cleaning import trim_and_drop_missing
from leadlake.operators.dedupe import first_per_key, tie_breakers
from leadlake.operators.overlap import compute_set_overlaps
from leadlake.operators.skew import find_hot_keys, apply_per_key
from leadlake.operators.timeline import running
from leadlake.session import checkpoint_reliably
from leadlake.sources.tables import TableSpec

STATUS_HISTORY = TableSpec(
    "curated.booking_status_history",
    "booking_id string, version_no int, status string, valid_from timestamp, valid_to timestamp, "
    "is_current boolean",
)


def build_status_history(appointments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per booking and period of unchanged status."""
    rows = trim_and_drop_missing(appointments, "booking_id", "status")
    return apply_per_key(
        rows, "booking_id", find_hot_keys(rows, "booking_id"), _build_status_periods
    )


def build_weekly_kpi_snapshots(appointments: DataFrame) -> DataFrame:
    """Build daily booking KPIs as of each Monday, with the changes since the previous snapshot.

    A booking contributes only in the weeks it was exported, as a delta from its previous version.
    Snapshots are running totals of those deltas, pre-aggregated to one row per report week and
    booking date.
    """
    exports = trim_and_drop_missing(appointments, "booking_id", "booked_ts").withColumn(
        "report_date", date_add(week_start(utc_date("landed_at")), 7)
    )
    newest_first = [desc("landed_at"), *tie_breakers(APPOINTMENTS)]
    version = struct(utc_date("booked_ts").alias("dt"), "revenue")
    previous_version = lag(version).over(
        Window.partitionBy("booking_id").orderBy("report_date")
    )
    deltas = (
        first_per_key(exports, ["booking_id", "report_date"], newest_first)
        .select("report_date", version.alias("new"), previous_version.alias("old"))
        .selectExpr(
            "report_date",
            "NOT old.dt <=> new.dt AS moved",
            "NOT old.revenue <=> new.revenue AS repriced",
            "stack(2, new, 1, old, -1) AS (version, sign)",
        )
        .filter("version IS NOT NULL")
    )
    total_exprs = {
        "total_bookings": "sum(sign)",
        "priced": "sum(if(version.revenue IS NULL, 0, sign))",
        # Use decimals so that reversing an amount leaves no floating-point error.
        "revenue": "sum(try_cast(sign * version.revenue AS decimal(28, 8)))",
    }
    change_exprs = {
        "added_bookings": "count_if(moved AND sign = 1)",
        "removed_bookings": "count_if(moved AND sign = -1)",
        "revised_bookings": "count_if(NOT moved AND repriced AND sign = 1)",
    }
    agg_exprs = [
        F.expr(expr).alias(name) for name, expr in (total_exprs | change_exprs).items()
    ]
    weekly = checkpoint_reliably(
        deltas.groupBy("report_date", "version.dt").agg(*agg_exprs)
    )
    (last_report_date,) = weekly.select(F.max("report_date")).first()
    report_window = Window.partitionBy("dt").orderBy("report_date")
    valid_until = coalesce(
        date_sub(lead("report_date").over(report_window), 7), lit(last_report_date)
    )
    weeks_to_fill = (datediff(valid_until, "report_date") / 7).cast("int")
    return (
        weekly.withColumns(
            {name: F.sum(name).over(report_window) for name in total_exprs}
        )
        .withColumn("weeks_standing", weeks_to_fill)
        .withColumn("week", explode(sequence(lit(0), "weeks_standing")))
        .selectExpr(
            "date_add(report_date, 7 * week) AS report_date",
            "dt",
            "total_bookings",
            "if(priced > 0, double(revenue), NULL) AS total_revenue",
            *[f"if(week = 0, {name}, 0) AS {name}" for name in change_exprs],
        )
        .filter("total_bookings > 0 OR removed_bookings > 0")
    )


def build_kpi_cube(appointments: DataFrame) -> DataFrame:
    """Aggregate bookings, customers and revenue by month, service and status, with all subtotals.

    ``total_level`` is a bitmask of the rolled-up columns: month 4, service 2, status 1.
    """
    dimensions = ["month_start", "service", "status"]
    return (
        entities.get_latest_bookings(appointments)
        .withColumn("month_start", month_start(utc_date("booked_ts")))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            count("*").alias("bookings"),
            count_distinct("lead_id").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
        .select("total_level", *dimensions, "bookings", "customers", "revenue")
    )


def compute_weekly_trend(appointments: DataFrame) -> DataFrame:
    """Compute weekly completed bookings per service, with weekly, prior-week and running revenue."""
    weekly = (
        entities.get_completed_bookings(appointments)
        .groupBy("service", week_start(utc_date("booked_ts")).alias("week_start"))
        .agg(count("*").alias("bookings"), F.sum("revenue").alias("revenue"))
    )
    service_window = Window.partitionBy("service").orderBy(unix_date("week_start"))
    return weekly.withColumns(
        {
            "previous_revenue": F.sum("revenue").over(
                service_window.rangeBetween(-7, -7)
            ),
            "running_revenue": F.sum("revenue").over(service_window),
        }
    ).fillna(0)


def mine_cross_selling_rules(
    appointments: DataFrame, min_customers: int = 2
) -> DataFrame:
    """Mine association rules for service pairs in both directions, with confidence and lift."""
    completed = trim_and_drop_missing(appointments, "lead_id", "service").filter(
        entities.is_done()
    )
    total_customers = entities.get_lead_ids(completed).count()
    rules = compute_set_overlaps(
        completed, "lead_id", "service", min_customers
    ).selectExpr(
        "stack(2, a, b, size_a, size_b, b, a, size_b, size_a)"
        " AS (service_a, service_b, had_a, had_b)",
        "shared AS customers",
    )
    confidence = col("customers") / col("had_a")
    return rules.withColumns(
        {"confidence": confidence, "lift": confidence * total_customers / col("had_b")}
    ).drop("had_a", "had_b")


def _build_status_periods(rows: DataFrame, hot: Sequence) -> DataFrame:
    day_bucket = periods_since_epoch("valid_from", DAY_SECONDS)
    with_running_totals = partial(
        running, key="booking_id", order_by=["valid_from"], slice_no=day_bucket, hot=hot
    )
    exports = (
        rows.groupBy("booking_id", col("landed_at").alias("valid_from"))
        .agg(F.min("status").alias("status"))
        .withColumn("before", struct("valid_from", "status"))
    )
    # Checkpoint because each pass over a hot key reads its input twice.
    exports = checkpoint_reliably(exports) if hot else exports
    status_changes = (
        with_running_totals(exports, totals={"before": F.max}, inclusive=False)
        .filter("status IS DISTINCT FROM before.status")
        .select("booking_id", lit(1).alias("version_no"), "status", "valid_from")
        .withColumn("valid_to", col("valid_from"))
    )
    versioned = with_running_totals(status_changes, totals={"version_no": F.sum})
    periods = with_running_totals(
        versioned, totals={"valid_to": F.min}, descending=True, inclusive=False
    )
    return periods.withColumns(
        {"version_no": col("version_no").cast("int"), "is_current": isnull("valid_to")}
    )
