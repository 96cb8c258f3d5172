"""Predict, one day after first contact, whether a new lead will book within two weeks."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log1p,
    when,
    zeroifnull,
)

from leadlake.analytics import entities
from leadlake.analytics.entities import sent_by
from leadlake.analytics.leads import with_booking_delay
from leadlake.functions.dates import (
    DAY_SECONDS,
    seconds_between,
    shift_timestamp,
    utc_midnight,
)
from leadlake.models import classifier
from leadlake.operators.cleaning import trim_and_drop_missing
from leadlake.operators.lookup import lookup_join
from leadlake.session import checkpoint_reliably

OBSERVATION_WINDOW_SECONDS = DAY_SECONDS
HORIZON_SECONDS = 14 * DAY_SECONDS
FEATURES = (
    "source",
    "channel",
    "campaign",
    "weekend",
    "day_part",
    "silent",
    "log_questions",
    "log_answers",
    "wait_class",
)


def build_lead_features(first_touches: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns, covering lead acquisition and first-day message activity."""
    valid_messages = trim_and_drop_missing(messages, "lead_id", "msg_ts").select(
        "lead_id", "msg_ts", "from_side"
    )
    first_day_stats = (
        lookup_join(
            valid_messages, first_touches.select("lead_id", "created_at"), "lead_id"
        )
        .filter(
            col("msg_ts") <= shift_timestamp("created_at", OBSERVATION_WINDOW_SECONDS)
        )
        .groupBy("lead_id")
        .agg(
            count_if(sent_by("lead")).alias("questions"),
            count_if(sent_by("agent")).alias("answers"),
            F.min(when(sent_by("lead"), col("msg_ts"))).alias("asked_at"),
            F.min(when(sent_by("agent"), col("msg_ts"))).alias("answered_at"),
        )
    )
    response_seconds = seconds_between("asked_at", "answered_at")
    return first_touches.join(first_day_stats, "lead_id", "left").withColumns(
        {
            **{
                name: classifier.normalize_category(name)
                for name in ("source", "channel", "campaign")
            },
            **classifier.time_features("created_at"),
            "silent": zeroifnull("questions") == 0,
            "log_questions": log1p(zeroifnull("questions")),
            "log_answers": log1p(zeroifnull("answers")),
            "wait_class": when(
                response_seconds >= 0, floor(log1p(response_seconds))
            ).cast("string"),
        }
    )


def score_new_leads(
    leads: DataFrame,
    messages: DataFrame,
    appointments: DataFrame,
    cutoff: datetime.date,
    model_path: str,
) -> DataFrame:
    """Train on leads created before ``cutoff`` and score the rest with the saved model."""
    first_touches = checkpoint_reliably(entities.get_first_touches(leads))
    labels = with_booking_delay(
        first_touches.select("lead_id", "created_at"), appointments
    ).select(
        "lead_id", coalesce(col("delay") <= HORIZON_SECONDS, lit(False)).alias("booked")
    )
    examples = checkpoint_reliably(
        build_lead_features(first_touches, messages).join(labels, "lead_id")
    )
    is_new = col("created_at") >= utc_midnight(cutoff)
    classifier.train(examples.filter(~is_new), FEATURES, "booked", model_path)
    scored_df = classifier.predict(
        examples.filter(is_new), FEATURES, model_path, "score"
    )
    return scored_df.select("lead_id", "booked", "score")
