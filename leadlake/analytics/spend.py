"""Time series analysis of campaign spend.

Every window runs over data at daily grain, so partition size is bounded by the number of days,
regardless of how many leads or reports a campaign has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    try_divide,
    unix_date,
)

from leadlake.analytics import entities
from leadlake.functions.dates import utc_date
from leadlake.functions.frames import union_by_name
from leadlake.operators.cleaning import trim_and_drop_missing

# Prevents floating-point error from flagging an exact multiple of the baseline as a spike.
SPIKE_MARGIN = 0.001


def campaign_day_window() -> WindowSpec:
    """Return a per-campaign window ordered by date, with range frames in calendar days."""
    return Window.partitionBy("campaign").orderBy(unix_date("dt"))


def get_paid_days(ads_spend: DataFrame) -> DataFrame:
    """Return campaign days whose latest reported spend is positive."""
    return entities.get_latest_spend(ads_spend).filter(col("spend") > 0)


def compute_trailing_cost_per_lead(
    ads_spend: DataFrame, leads: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute trailing spend, distinct leads and cost per lead for each reported campaign day.

    Each visit emits +1 on its date and -1 after ``window_days`` or at the lead's next visit,
    whichever comes first. The running sum of these deltas is the exact distinct count, without
    collecting sets of leads or exploding each visit into every window.
    """
    next_visit = lead("dt").over(
        Window.partitionBy("campaign", "lead_id").orderBy("dt")
    )
    lead_deltas = (
        entities.get_campaign_visits(leads)
        .withColumn("leaves", least(date_add("dt", window_days), next_visit))
        .selectExpr("campaign", "stack(2, dt, 1, leaves, -1) AS (dt, change)")
    )
    spend_reports = entities.get_latest_spend(ads_spend).withColumn(
        "reported", lit(True)
    )
    daily = (
        union_by_name([spend_reports, lead_deltas])
        .groupBy("campaign", "dt")
        .agg(
            F.sum("spend").alias("spend"),
            F.sum("change").alias("change"),
            F.max("reported").alias("reported"),
        )
        .fillna(0)
    )
    spend_col = f"spend_{window_days}d"
    leads_col = f"leads_{window_days}d"
    trailing_metrics = {
        spend_col: F.sum("spend").over(
            campaign_day_window().rangeBetween(1 - window_days, 0)
        ),
        leads_col: F.sum("change").over(campaign_day_window()),
    }
    return (
        daily.withColumns(trailing_metrics)
        .filter("reported")
        .select(
            "campaign",
            "dt",
            *trailing_metrics,
            try_divide(spend_col, leads_col).alias("cost_per_lead"),
        )
    )


def find_zero_touch_streaks(
    ads_spend: DataFrame, leads: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find maximal streaks of consecutive days on which a campaign had spend but no touches."""
    touch_days = trim_and_drop_missing(leads, "campaign", "created_at").select(
        "campaign", utc_date("created_at").alias("dt")
    )
    zero_touch_days = get_paid_days(ads_spend).join(
        touch_days.distinct(), ["campaign", "dt"], "left_anti"
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date("dt") - row_number().over(campaign_day_window())
    return (
        zero_touch_days.withColumn("run", streak_id)
        .groupBy("campaign", "run")
        .agg(
            F.min("dt").alias("first_date"),
            F.max("dt").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.sum("spend").alias("wasted_spend"),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )


def detect_spikes(
    ads_spend: DataFrame,
    lookback_days: int = 14,
    min_history: int = 7,
    factor: float = 3.0,
) -> DataFrame:
    """Find days whose spend exceeds ``factor`` times the median of paid days in the lookback."""
    recent_spend = collect_list("spend").over(
        campaign_day_window().rangeBetween(-lookback_days, -1)
    )
    return (
        get_paid_days(ads_spend)
        .withColumn("history", sort_array(recent_spend))
        .selectExpr(
            "campaign",
            "dt",
            "spend",
            "(get(history, int((size(history) - 1) / 2)) + get(history, int(size(history) / 2)))"
            " / 2 AS baseline",
            "size(history) AS history_days",
        )
        .filter(col("history_days") >= min_history)
        .filter(col("spend") - factor * col("baseline") > SPIKE_MARGIN)
    )
