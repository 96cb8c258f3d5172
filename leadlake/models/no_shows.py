"""Predict no-shows from the features available at booking time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from leadlake.analytics import entities
from leadlake.functions.dates import utc_midnight
from leadlake.models import classifier
from leadlake.operators.cleaning import drop_missing_required
from leadlake.operators.lookup import lookup_join
from leadlake.session import checkpoint_reliably

FEATURES = ("service", "weekend", "day_part", "channel", "source")


def build_booking_examples(appointments: DataFrame, leads: DataFrame) -> DataFrame:
    """Return each booking's ``FEATURES`` and ``no_show`` label (null if the outcome is unknown)."""
    first_touches = entities.get_first_touches(leads).select(
        "lead_id", "created_at", "channel", "source"
    )
    hot_lead_ids = entities.find_hot_lead_ids(appointments)
    known_at_booking = col("created_at") <= col("booked_ts")
    return (
        lookup_join(
            entities.get_latest_bookings(appointments),
            first_touches,
            "lead_id",
            "left",
            hot_lead_ids,
        )
        .withColumns(
            {
                "service": classifier.normalize_category("service"),
                "channel": when(
                    known_at_booking, classifier.normalize_category("channel")
                ),
                "source": when(
                    known_at_booking, classifier.normalize_category("source")
                ),
                **classifier.time_features("booked_ts"),
                "no_show": when(
                    col("status").isin("no_show", "done"), ~entities.is_done()
                ),
            }
        )
        .select("booking_id", "booked_ts", "no_show", *FEATURES)
    )


def score_new_bookings(
    appointments: DataFrame, leads: DataFrame, cutoff: datetime.date, model_path: str
) -> DataFrame:
    """Train on labelled bookings before ``cutoff`` and score later ones with the saved model."""
    examples = checkpoint_reliably(build_booking_examples(appointments, leads))
    is_new = col("booked_ts") >= utc_midnight(cutoff)
    classifier.train(
        drop_missing_required(examples.filter(~is_new), "no_show"),
        FEATURES,
        "no_show",
        model_path,
    )
    scored = classifier.predict(examples.filter(is_new), FEATURES, model_path, "risk")
    return scored.select("booking_id", "no_show", "risk")
