"""Attribution of bookings to campaigns and channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    struct,
    try_divide,
    unix_micros,
)

from leadlake.analytics import entities
from leadlake.functions.dates import DAY_SECONDS, periods_since_epoch, shift_timestamp
from leadlake.functions.frames import union_by_name
from leadlake.lake import Lake
from leadlake.operators.cleaning import (
    drop_missing_required,
    lowercase_channel,
    trim_and_drop_missing,
)
from leadlake.operators.lookup import lookup_join
from leadlake.operators.markov import solve_chain
from leadlake.operators.skew import apply_per_key
from leadlake.operators.timeline import running, with_totals_as_of
from leadlake.plans.consumption import keyed_campaigns
from leadlake.session import checkpoint_reliably, working_copy
from leadlake.sources import catalog
from leadlake.sources.tables import Table, TableSpec

DIM_TOUCH_CAMPAIGN = TableSpec(
    "consumption.dim_touch_campaign", "campaign string, sk int"
)
FACT_CAMPAIGN_BOOKINGS = TableSpec(
    "consumption.fact_campaign_bookings",
    "booking_id string, lead_id string, booked_ts timestamp, revenue double, "
    "touched_at timestamp, campaign string, campaign_sk int",
)

LOOKBACK_SECONDS = 30 * DAY_SECONDS
TOUCHES_PER_SLICE = 16_384


def touches(leads: DataFrame, dimension_col: str = "campaign") -> DataFrame:
    """Return ``lead_id``, ``at`` and ``dimension_col`` for touches that have all three set."""
    valid_touches = trim_and_drop_missing(leads, "lead_id", "created_at", dimension_col)
    return valid_touches.select("lead_id", col("created_at").alias("at"), dimension_col)


def with_last_touch(bookings: DataFrame, leads: DataFrame, hot_keys: list) -> DataFrame:
    """Add ``touched_at`` and ``campaign`` from the lead's latest touch as of each booking.

    Timestamp ties are broken by the smallest campaign.
    """
    sort_key = struct((-unix_micros("at")).alias("age"), "campaign", "at")
    events = touches(leads).withColumn("touch", sort_key)
    probes = bookings.withColumn("at", col("booked_ts"))
    return with_totals_as_of(
        probes, events, "lead_id", {"touch": F.min}, hot_keys
    ).select(*bookings.columns, col("touch.at").alias("touched_at"), "touch.campaign")


def build_campaign_bookings(
    lake: Lake, appointments: DataFrame, leads: DataFrame
) -> Table:
    """Publish a star schema with a campaign dimension and a last-touch bookings fact table."""
    dimension = lake.table(DIM_TOUCH_CAMPAIGN)
    fact = lake.table(FACT_CAMPAIGN_BOOKINGS)
    catalog.publish(dimension, keyed_campaigns(touches(leads)))
    hot_keys = entities.find_hot_lead_ids(appointments, leads)
    attributed = with_last_touch(
        entities.get_latest_bookings(appointments), leads, hot_keys
    )
    campaign_keys = dimension.read().withColumnRenamed("sk", "campaign_sk")
    with working_copy(attributed) as bookings:
        catalog.publish(fact, lookup_join(bookings, campaign_keys, "campaign", "left"))
    return fact


def attribute_revenue(
    appointments: DataFrame, leads: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Attribute completed revenue to campaigns using first-touch, last-touch and linear models.

    Revenue with no touch in the lookback window is attributed to a null campaign.

    To avoid joining bookings to touches, each lead's touches are numbered in order, so a booking
    maps to a range of touch numbers. Its per-touch share is added at the start of the range and
    subtracted just after the end, and a running sum gives each touch its credit.
    """
    booking_revenue = (
        entities.get_completed_bookings(appointments)
        .filter(col("revenue") > 0)
        .groupBy("lead_id", "booked_ts")
        .agg(F.sum("revenue").alias("revenue"))
    )
    hot_keys = entities.find_hot_lead_ids(appointments, leads)
    numbered = checkpoint_reliably(
        _number_touches(leads, booking_revenue, lookback_seconds, hot_keys)
    )
    ranges = (
        drop_missing_required(numbered, "booked_ts")
        .groupBy("lead_id", "booked_ts")
        .agg(
            F.max("revenue").alias("revenue"),
            (F.min("touch_no") + 1).alias("first_no"),
            F.max("touch_no").alias("last_no"),
        )
    )
    models = ["first_touch", "last_touch", "linear"]
    unattributed = union_by_name(
        [ranges.filter("first_no > last_no"), booking_revenue.filter("lead_id IS NULL")]
    )
    credits = [
        _credit_touches(
            drop_missing_required(numbered, "campaign"),
            ranges.filter("first_no <= last_no"),
            hot_keys,
        ),
        unattributed.select(*[col("revenue").alias(model) for model in models]),
    ]
    return (
        union_by_name(credits)
        .groupBy("campaign")
        .agg(*[F.sum(m).alias(m) for m in models])
        .fillna(0)
    )


def count_journey_transitions(
    leads: DataFrame, appointments: DataFrame, dimension_col: str
) -> DataFrame:
    """Count transitions between consecutive campaigns or channels in lead journeys.

    The last touch transitions to the end of the journey, a conversion if the lead ever booked.
    """

    def with_next_touch(df: DataFrame, hot_keys: Sequence) -> DataFrame:
        distinct_touches = df.distinct().withColumn("next", struct("at", dimension_col))
        order_cols = ["at", dimension_col]
        day_bucket = periods_since_epoch("at", DAY_SECONDS)
        return running(
            distinct_touches,
            "lead_id",
            order_cols,
            day_bucket,
            {"next": F.min},
            hot_keys,
            descending=True,
            inclusive=False,
        )

    transitions = apply_per_key(
        touches(leads, dimension_col),
        "lead_id",
        entities.find_hot_lead_ids(leads),
        with_next_touch,
    )
    transitions = transitions.selectExpr(
        "lead_id", f"{dimension_col} AS state", f"next.{dimension_col} AS target"
    )
    # Only a journey's final transition needs the outcome, which makes this join one-to-one.
    converted_leads = entities.get_lead_ids(appointments).withColumn("won", lit(True))
    final_transitions = transitions.filter("target IS NULL").join(
        converted_leads, "lead_id", "left"
    )
    return (
        union_by_name([drop_missing_required(transitions, "target"), final_transitions])
        .groupBy("state", "target")
        .agg(count("*").alias("steps"), count("won").alias("wins"))
    )


def compute_conversion_probabilities(
    leads: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Compute each campaign's direct conversion rate and eventual conversion probability."""
    return solve_chain(
        count_journey_transitions(leads, appointments, "campaign")
    ).selectExpr(
        "state AS campaign",
        "steps AS step_count",
        "wins / steps AS direct_rate",
        "value AS conversion_probability",
    )


def compute_removal_effects(leads: DataFrame, appointments: DataFrame) -> DataFrame:
    """Compute each channel's Markov removal effect: the share of conversions lost without it.

    Lost conversions are journeys that reach the channel and would have gone on to book.
    ``steps / visits`` is the number of first visits to the channel, and ``value`` is the fraction
    of those that convert. Solving the chain once therefore gives the effects for all channels.
    """
    transitions = count_journey_transitions(
        lowercase_channel(leads), appointments, "channel"
    )
    chain = solve_chain(transitions, with_visits=True)
    lost_conversions = chain.selectExpr(
        "state AS channel", "wins", "steps / visits * value AS lost"
    )
    total_conversions, total_lost = lost_conversions.select(
        F.sum("wins"), F.sum("lost")
    ).first()
    return lost_conversions.select(
        "channel",
        try_divide("lost", lit(total_conversions or 0)).alias("removal_effect"),
        try_divide("lost", lit(total_lost or 0)).alias("credit_share"),
    )


def _number_touches(
    leads: DataFrame, booking_revenue: DataFrame, seconds: int, hot_keys: list
) -> DataFrame:
    """Return touches and lookback bounds with the lead's running touch count as ``touch_no``."""
    lookback_bounds = array(
        shift_timestamp("booked_ts", -seconds, micros=-1), "booked_ts"
    )
    timeline = union_by_name(
        [
            touches(leads).distinct().withColumn("touch_no", lit(1)),
            drop_missing_required(booking_revenue, "lead_id").withColumns(
                {"at": explode(lookback_bounds), "touch_no": lit(0)}
            ),
        ]
    ).withColumn("is_end", isnull("campaign"))
    order_cols = ["at", "is_end", "campaign"]
    day_bucket = periods_since_epoch("at", DAY_SECONDS)
    return running(
        timeline, "lead_id", order_cols, day_bucket, {"touch_no": F.sum}, hot_keys
    )


def _credit_touches(
    numbered_touches: DataFrame, ranges: DataFrame, hot_keys: list
) -> DataFrame:
    """Compute revenue under each attribution model for every touch in at least one range."""
    deltas = ranges.withColumn(
        "share", expr("revenue / (last_no - first_no + 1)")
    ).selectExpr(
        "lead_id",
        """stack(3,
            first_no,    revenue, 0D,      share,  1,
            last_no,     0D,      revenue, 0D,     0,
            last_no + 1, 0D,      0D,      -share, -1
        ) AS (touch_no, first_touch, last_touch, linear, open_ranges)""",
    )
    sum_exprs = [F.sum(name).alias(name) for name in deltas.columns[2:]]
    touch_deltas = (
        union_by_name(
            [numbered_touches.select("lead_id", "touch_no", "campaign"), deltas]
        )
        .groupBy("lead_id", "touch_no")
        .agg(F.max("campaign").alias("campaign"), *sum_exprs)
    )
    slice_no = floor(col("touch_no") / TOUCHES_PER_SLICE)
    aggregations = {"linear": F.sum, "open_ranges": F.sum}
    return running(
        touch_deltas, "lead_id", ["touch_no"], slice_no, aggregations, hot_keys
    ).filter("open_ranges > 0")
