"""Modelling jobs. Predictive models train on data before a cutoff date and score data after it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from leadlake.jobs.common import DEFAULT_CUTOFF
from leadlake.lake import Lake
from leadlake.models import (
    booking_score,
    forecast,
    marketing_mix,
    no_shows,
    revenue,
    segments,
)
from leadlake.models.budget import allocate_budget
from leadlake.models.response_curves import fit_response_curves
from leadlake.sources.archive import Archive


def lead_booking_score(
    spark: SparkSession, folder: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each new lead's probability of booking within two weeks, with the actual outcome."""
    archive = Archive(spark, folder)
    model_path = Lake.fresh(spark).path("models", "booking_score")
    return booking_score.score_new_leads(
        archive.leads, archive.messages, archive.appointments, cutoff, model_path
    )


def no_show_risk(
    spark: SparkSession, folder: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each new booking's predicted no-show risk, with the actual outcome."""
    archive = Archive(spark, folder)
    model_path = Lake.fresh(spark).path("models", "no_show_risk")
    return no_shows.score_new_bookings(
        archive.appointments, archive.leads, cutoff, model_path
    )


def missing_revenue_estimate(
    spark: SparkSession, folder: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Impute missing revenue for completed bookings, also scoring new ones for validation."""
    model_table = Lake.fresh(spark).table(revenue.REVENUE_MODEL)
    return revenue.impute_missing_revenue(
        Archive(spark, folder).appointments, cutoff, model_table
    )


def campaign_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a response curve of daily leads against daily spend for each campaign."""
    archive = Archive(spark, folder)
    return fit_response_curves(archive.ads_spend, archive.leads)


def message_volume_forecast(
    spark: SparkSession, folder: str, start: datetime.date = datetime.date(2026, 1, 18)
) -> DataFrame:
    """Backtest a two-week forecast of hourly message volume per channel against actual counts."""
    return forecast.backtest(Archive(spark, folder).messages, start)


def lead_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each lead to one of five segments and include its touch, message and booking counts."""
    archive = Archive(spark, folder)
    model_table = Lake.fresh(spark).table(segments.SEGMENT_CENTRES)
    return segments.segment_leads(
        archive.leads, archive.messages, archive.appointments, model_table
    )


def marketing_mix_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each campaign's incremental revenue and reallocate the same total budget."""
    archive = Archive(spark, folder)
    daily_series = marketing_mix.build_daily_series(
        archive.ads_spend, archive.leads, archive.appointments
    )
    return allocate_budget(marketing_mix.fit_curves(daily_series))
