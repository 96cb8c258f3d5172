"""Forecast hourly message volume per channel as level x weekday profile x hour-of-day profile.

History is weighted by exponential decay: a short half-life for the level, which drifts, and a long
one for the profiles, which need more data. All channels share the weekday profile, and low-volume
channels are shrunk towards the global hour-of-day profile.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    posexplode,
    timestamp_seconds,
    transform,
    try_divide,
    unix_seconds,
    weekday,
    when,
    zeroifnull,
)

from leadlake.functions import dates
from leadlake.functions.parsing import is_digits
from leadlake.operators.cleaning import lowercase_channel, trim_and_drop_missing
from leadlake.session import checkpoint_reliably

LEVEL_HALF_LIFE_DAYS = 7
PROFILE_HALF_LIFE_DAYS = 42
# Weight of the global hour-of-day prior, as a pseudo-count of messages per channel.
PRIOR_MESSAGE_COUNT = 20_000
HOURS = range(24)


def hourly_volume(messages: DataFrame) -> DataFrame:
    """Count ``messages`` per ``channel``, ``dt`` and ``hour``, excluding numeric channels."""
    return (
        lowercase_channel(trim_and_drop_missing(messages, "channel", "msg_ts"))
        .filter(~is_digits(col("channel")))
        .groupBy(
            "channel",
            dates.utc_date("msg_ts").alias("dt"),
            dates.utc_hour("msg_ts").alias("hour"),
        )
        .agg(count("*").alias("messages"))
    )


def forecast_hours(history: DataFrame, start: datetime.date, days: int) -> DataFrame:
    """Forecast each hour of ``days`` days from ``start``, given earlier :func:`hourly_volume`."""
    # One row per calendar hour with messages, summed across channels.
    totals = history.groupBy("dt", "hour").agg(F.sum("messages"))
    weekday_factors, hour_shares, exposure = _fit_global_profile(
        totals.collect(), start
    )

    def decayed_count(half_life: int) -> Column:
        return col("messages") * F.pow(0.5, datediff(lit(start), "dt") / half_life)

    weighted = decayed_count(PROFILE_HALF_LIFE_DAYS)
    level = zeroifnull(
        try_divide(F.sum(decayed_count(LEVEL_HALF_LIFE_DAYS)), lit(exposure))
    )
    shares = [
        (
            F.sum(when(col("hour") == hour, weighted).otherwise(0))
            + PRIOR_MESSAGE_COUNT * share
        )
        / (F.sum(weighted) + PRIOR_MESSAGE_COUNT)
        for hour, share in enumerate(hour_shares)
    ]
    channels = history.groupBy("channel").agg(
        level.alias("level"), array(*shares).alias("shares")
    )
    forecast_days = transform(
        lit(list(range(days))), lambda day: date_add(lit(start), day)
    )
    forecast = col("level") * lit(weekday_factors)[weekday("dt")] * col("share")
    return (
        channels.select("channel", "level", posexplode("shares").alias("hour", "share"))
        .withColumn("dt", explode(forecast_days))
        .select("channel", "dt", "hour", forecast.alias("forecast_messages"))
    )


def backtest(messages: DataFrame, start: datetime.date, days: int = 14) -> DataFrame:
    """Fit on messages before ``start`` and return the forecast alongside the actual volume."""
    volume = checkpoint_reliably(hourly_volume(messages))
    hour_start = (
        unix_seconds(dates.utc_midnight("dt")) + col("hour") * dates.HOUR_SECONDS
    )
    return (
        forecast_hours(volume.filter(col("dt") < start), start, days)
        .join(volume, ["channel", "dt", "hour"], "left")
        .select(
            "channel",
            timestamp_seconds(hour_start).alias("hour_start"),
            zeroifnull("messages").alias("actual_messages"),
            "forecast_messages",
        )
    )


def _fit_global_profile(
    hourly_totals: list, start: datetime.date
) -> tuple[list[float], list[float], float]:
    """Return the weekday factors, hourly shares and the exposure that normalizes the level."""

    def weight(day: datetime.date, half_life: int) -> float:
        return 0.5 ** ((start - day).days / half_life)

    by_weekday = [0.0] * 7
    by_hour = [1.0 for _ in HOURS]
    weekday_weights = [0.0] * 7
    for day, hour, messages in hourly_totals:
        by_weekday[day.weekday()] += messages * weight(day, PROFILE_HALF_LIFE_DAYS)
        by_hour[hour] += messages * weight(day, PROFILE_HALF_LIFE_DAYS)
    observed = sorted({day for day, _, _ in hourly_totals})
    for day in observed:
        weekday_weights[day.weekday()] += weight(day, PROFILE_HALF_LIFE_DAYS)
    mean = sum(by_weekday) / sum(weekday_weights) if any(weekday_weights) else 0.0
    factors = [
        total / days if days else mean
        for total, days in zip(by_weekday, weekday_weights)
    ]
    exposure = sum(
        factors[day.weekday()] * weight(day, LEVEL_HALF_LIFE_DAYS) for day in observed
    )
    return factors, [total / sum(by_hour) for total in by_hour], exposure
