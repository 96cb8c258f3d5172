"""Marketing mix model that estimates the incremental revenue from each campaign's spend.

Bookings are too sparse to measure a campaign's daily response, but new leads are not. The model
therefore has two stages: spend generates leads, and each lead is valued at the campaign's
completed revenue per lead. Daily leads follow a Poisson distribution with mean::

    organic_leads + most_paid_leads * stock / (stock + half_saturation)

where ``stock`` is the geometric adstock: a weighted mean of spend to date that decays by a factor
of ``carry_over`` per day. For a fixed curve shape the optimal scale has a closed form, so one
aggregation runs a grid search over shapes for all campaigns. Scores are then partially pooled:
small campaigns shrink towards the pooled shape, while large ones keep their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from leadlake.analytics import entities
from leadlake.analytics.spend import campaign_day_window
from leadlake.functions.dates import utc_date
from leadlake.functions.frames import broadcast_if_small
from leadlake.operators.cleaning import drop_missing_required
from leadlake.operators.dedupe import first_per_key
from leadlake.session import checkpoint_reliably

MEASURES = ("spend", "leads", "revenue")
SHAPE_COLUMNS = ["carry_over", "multiple", "organic_share"]
CARRY_OVER_RATES = (0.0, 0.3, 0.5, 0.7, 0.85)
# The half-saturation point, as a multiple of the campaign's mean daily spend.
SATURATION_MULTIPLES = (0.5, 1.0, 2.0, 4.0)
# The share of leads not driven by spend, at mean daily spend.
ORGANIC_SHARES = (0.02, 0.1, 0.2, 1 / 3, 0.5, 0.75, 1.0)

# Weights of the pooled priors, as pseudo-counts of leads per campaign.
BORROWED_FOR_SHAPE, BORROWED_FOR_VALUE = 200, 50
# Minimum data required before a campaign's curve can justify a budget change.
MIN_DAYS, MIN_LEADS = 14, 10


def build_daily_series(
    ads_spend: DataFrame, leads: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Return ``spend``, acquired ``leads`` and their ``revenue`` per ``campaign`` and ``dt``.

    Dates are gap-filled from a campaign's first spend report to its last record; earlier dates
    appear only if they have a lead. Missing spend is zero, but earlier spend still carries over.
    """
    lead_revenue = (
        entities.get_completed_bookings(appointments)
        .groupBy("lead_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    daily_leads = (
        drop_missing_required(entities.get_first_touches(leads), "campaign")
        .join(lead_revenue, "lead_id", "left")
        .groupBy("campaign", utc_date("created_at").alias("dt"))
        .agg(count("*").alias("leads"), F.sum("revenue").alias("revenue"))
    )
    daily_spend = entities.get_latest_spend(ads_spend).withColumn(
        "spend", greatest("spend", lit(0.0))
    )
    has_started = count("spend").over(campaign_day_window()) > 0
    gap_days = datediff(lead("dt").over(campaign_day_window()), "dt") - 1
    return (
        daily_spend.join(daily_leads, ["campaign", "dt"], "full")
        .withColumn("empty_days", zeroifnull(when(has_started, gap_days)))
        .withColumn("later", explode(sequence(lit(0), "empty_days")))
        .selectExpr(
            "campaign",
            "date_add(dt, later) AS dt",
            *[f"if(later = 0, zeroifnull({name}), 0) AS {name}" for name in MEASURES],
        )
    )


def fit_curves(series: DataFrame) -> DataFrame:
    """Fit each campaign's curve and attribute ``added_leads`` and ``added_revenue`` to spend.

    Both are the paid share of the campaign's observed totals, so they never exceed the actuals.
    ``ceiling`` is the maximum incremental daily revenue. ``responsive`` flags campaigns with an
    increasing curve and enough data to act on.
    """
    scores = checkpoint_reliably(_score_shapes(series))
    pooled = scores.groupBy(*SHAPE_COLUMNS).agg(
        _per_lead("score").alias("common_score"),
        _per_lead("revenue").alias("common_value"),
    )
    blended_score = col("score") + BORROWED_FOR_SHAPE * col("common_score")
    best_shapes = first_per_key(
        scores.join(broadcast_if_small(pooled), SHAPE_COLUMNS),
        ["campaign"],
        # Break ties with the shape that attributes the least to spend.
        [
            F.round(blended_score, 6).desc(),
            desc("organic_share"),
            "carry_over",
            "multiple",
        ],
    )
    leads = col("leads")
    revenue = col("revenue")
    days = col("day_count")
    organic_share = col("organic_share")
    exposure = col("exposure")
    paid_share = greatest(1 - organic_share * days / exposure, lit(0.0))
    max_paid_leads = leads / exposure * (1 - organic_share) * (1 + col("multiple"))
    lead_value = (revenue + BORROWED_FOR_VALUE * col("common_value")) / (
        leads + BORROWED_FOR_VALUE
    )
    is_increasing = (max_paid_leads * lead_value > 0) & (col("daily_spend") > 0)
    return best_shapes.select(
        "campaign",
        "day_count",
        (days * col("daily_spend")).alias("total_spend"),
        "leads",
        "revenue",
        (paid_share * leads).alias("added_leads"),
        (paid_share * greatest(revenue, lit(0.0))).alias("added_revenue"),
        (is_increasing & (days >= MIN_DAYS) & (leads >= MIN_LEADS)).alias("responsive"),
        (leads / exposure * organic_share).alias("organic_leads"),
        max_paid_leads.alias("most_paid_leads"),
        "carry_over",
        (col("multiple") * col("daily_spend")).alias("half_saturation"),
        (max_paid_leads * lead_value).alias("ceiling"),
        "daily_spend",
    )


def _score_shapes(series: DataFrame) -> DataFrame:
    """Compute the log-likelihood ``score`` and ``exposure`` (curve sum) per campaign and shape.

    Curves are normalized to 1 at mean spend. Days with null ``leads`` only contribute to adstock.
    """
    paid_day = when(col("spend") > 0, struct("dt", "spend"))
    history = collect_list(paid_day).over(campaign_day_window())
    adstock = expr(
        "(1 - carry_over) * aggregate(history, 0D,"
        " (total, day) -> total + day.spend * pow(carry_over, datediff(dt, day.dt)))"
    )
    paid = expr(
        "zeroifnull(try_divide((1 + multiple) * stock, stock + multiple * daily_spend))"
    )

    def score_shape(organic_share: float) -> Column:
        response = organic_share + (1 - organic_share) * col("paid")
        leads = col("leads")
        log_likelihood = F.sum(leads * log(response)) - F.sum(leads) * log(
            avg(response)
        )
        return struct(
            lit(organic_share).alias("organic_share"),
            F.sum(response).alias("exposure"),
            log_likelihood.alias("score"),
        )

    mean_spend = avg("spend").over(Window.partitionBy("campaign"))
    return (
        drop_missing_required(
            series.withColumns({"history": history, "daily_spend": mean_spend}), "leads"
        )
        .withColumn("carry_over", explode(lit(list(CARRY_OVER_RATES))))
        .withColumn("stock", adstock)
        .withColumn("multiple", explode(lit(list(SATURATION_MULTIPLES))))
        .withColumn("paid", paid)
        .groupBy("campaign", "daily_spend", "carry_over", "multiple")
        .agg(
            count("*").alias("day_count"),
            F.sum("leads").alias("leads"),
            F.sum("revenue").alias("revenue"),
            array(*map(score_shape, ORGANIC_SHARES)).alias("scored"),
        )
        .select("*", inline("scored"))
        .drop("scored")
    )


def _per_lead(column: str) -> Column:
    return zeroifnull(try_divide(F.sum(column), F.sum("leads")))
