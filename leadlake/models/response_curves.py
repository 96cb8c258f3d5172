"""Response curves of daily leads against daily spend for each campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    log1p,
    regr_intercept,
    regr_slope,
    when,
    zeroifnull,
)

from leadlake.analytics import entities
from leadlake.analytics.spend import get_paid_days


def fit_response_curves(
    ads_spend: DataFrame, leads: DataFrame, min_days: int = 10
) -> DataFrame:
    """Regress ln(1 + leads) on ln(spend) by least squares over each campaign's paid days.

    The slope is the elasticity; a value below 1 indicates diminishing returns on spend.
    All campaigns are fitted in a single aggregation.
    """
    daily_leads = entities.get_campaign_visits(leads).groupBy("campaign", "dt").count()
    observations = get_paid_days(ads_spend).join(
        daily_leads, ["campaign", "dt"], "left"
    )
    x = log("spend")
    y = log1p(zeroifnull("count"))
    is_constant = F.min(y) == F.max(y)
    return (
        observations.groupBy("campaign")
        .agg(
            count("*").alias("day_count"),
            when(is_constant, 0.0).otherwise(regr_slope(y, x)).alias("elasticity"),
            when(is_constant, F.min(y))
            .otherwise(regr_intercept(y, x))
            .alias("intercept"),
            (F.min("spend") < F.max("spend")).alias("spend_varies"),
        )
        .filter((col("day_count") >= min_days) & col("spend_varies"))
        .drop("spend_varies")
    )
