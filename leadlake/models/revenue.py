"""Estimate the revenue of a completed booking as a service price times a weekday factor.

Both are medians on a log scale, which makes them robust to outliers.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    exp,
    lit,
    log,
    percentile_approx,
    zeroifnull,
)

from leadlake.analytics import entities
from leadlake.functions.dates import iso_weekday, utc_date, utc_midnight
from leadlake.functions.frames import union_by_name
from leadlake.models.classifier import normalize_category
from leadlake.operators.cleaning import drop_missing_required
from leadlake.operators.lookup import lookup_join
from leadlake.operators.skew import find_hot_keys
from leadlake.session import checkpoint_reliably
from leadlake.sources.tables import Table, TableSpec

# A row holds a service's log price, a weekday's log factor or, with neither, the global log price.
REVENUE_MODEL = TableSpec(
    "models.booking_revenue", "service string, weekday int, effect double"
)

MEDIAN_ACCURACY = 1_000


def fit(priced: DataFrame, model: Table, hot_services: list) -> None:
    """Fit and save the model on bookings with ``service``, ``weekday`` and positive ``revenue``."""
    log_revenues = priced.select(
        "service", "weekday", log("revenue").alias("log_revenue")
    )
    prices = (
        drop_missing_required(log_revenues, "service")
        .groupBy("service")
        .agg(_median(col("log_revenue")))
    )
    factors = (
        lookup_join(log_revenues, prices, "service", hot=hot_services)
        .groupBy("weekday")
        .agg(_median(col("log_revenue") - col("effect")))
    )
    model.overwrite(
        union_by_name([prices, factors, log_revenues.agg(_median(col("log_revenue")))])
    )


def estimate_revenue(
    bookings: DataFrame, model: Table, hot_services: list
) -> DataFrame:
    """Add ``estimated_revenue``, falling back to the global price for unknown services."""
    effects = model.require()
    # Collects at most eight rows: the weekday factors and the global price.
    global_effects = dict(
        effects.filter("service IS NULL").select("weekday", "effect").collect()
    )
    factors = array(*[lit(global_effects.get(weekday, 0.0)) for weekday in range(1, 8)])
    prices = drop_missing_required(effects, "service").select("service", "effect")
    log_price = coalesce("effect", lit(global_effects.get(None)))
    estimate = exp(log_price + element_at(factors, col("weekday")))
    priced = lookup_join(bookings, prices, "service", "left", hot_services)
    return priced.select(
        *bookings.columns, zeroifnull(estimate).alias("estimated_revenue")
    )


def impute_missing_revenue(
    appointments: DataFrame, cutoff: datetime.date, model: Table
) -> DataFrame:
    """Train before ``cutoff``; impute missing revenue and score later bookings as a holdout."""
    bookings = checkpoint_reliably(
        entities.get_completed_bookings(appointments).select(
            "booking_id",
            "revenue",
            normalize_category("service").alias("service"),
            iso_weekday(utc_date("booked_ts")).alias("weekday"),
            (col("booked_ts") >= utc_midnight(cutoff)).alias("is_new"),
        )
    )
    hot_services = find_hot_keys(bookings, "service")
    has_valid_revenue = (col("revenue") > 0) & (col("revenue") < float("inf"))
    fit(bookings.filter(~col("is_new") & has_valid_revenue), model, hot_services)
    estimated = estimate_revenue(
        bookings.filter("is_new OR revenue IS NULL"), model, hot_services
    )
    return estimated.select("booking_id", "revenue", "estimated_revenue")


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5, MEDIAN_ACCURACY).alias("effect")
