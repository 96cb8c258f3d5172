"""The curated layer: one campaign dimension and four fact tables with business-facing names.

The facts are projections of the source layer, so building them requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, LEADS, MESSAGES, Feed
from leadlake.functions.dates import utc_midnight
from leadlake.lake import Lake
from leadlake.session import run_concurrently
from leadlake.sources import catalog
from leadlake.sources.tables import TableSpec

# Returns a feed's source DataFrame, which must include ``event_date``.
SourceLayer = Callable[[Feed], DataFrame]

D_CAMPAIGN = TableSpec("curated.d_campaign", "campaign string")
F_INTERACTIONS = TableSpec(
    "curated.f_interactions",
    "lead_id string, created_at timestamp, channel string, source string, campaign string, "
    "event_date date",
    day="event_date",
)
F_BOOKINGS = TableSpec(
    "curated.f_bookings",
    "booking_id string, lead_id string, status string, service string, revenue double, "
    "booked_ts timestamp, event_date date",
    day="event_date",
)
F_MESSAGES = TableSpec(
    "curated.f_messages",
    "message_id string, lead_id string, channel string, message_ts timestamp, from_side string, "
    "message_date date",
    day="message_date",
)
F_AD_SPEND = TableSpec(
    "curated.f_ad_spend",
    "campaign string, channel string, spend_amount double, currency string, "
    "spend_date_ts timestamp, spend_date date",
    day="spend_date",
)


def has_campaign() -> Column:
    """Return a predicate for rows with a campaign. Uncleaned data uses "" or null if it is missing."""
    return col("campaign") != ""


def campaigns(rows: DataFrame) -> DataFrame:
    """Return the distinct non-empty campaign names, without normalization."""
    return rows.filter(has_campaign()).select("campaign").distinct()


def interactions(leads: DataFrame) -> DataFrame:
    """Project leads to the interactions schema, one row per submission of contact details."""
    return leads.select(*F_INTERACTIONS.types)


def bookings(appointments: DataFrame) -> DataFrame:
    """Project appointments to the bookings schema, regardless of status."""
    return appointments.select(*F_BOOKINGS.types)


def messages(source_messages: DataFrame) -> DataFrame:
    """Project messages to the fact schema, renaming the id, timestamp and date columns."""
    business_names = {
        "msg_id": "message_id",
        "msg_ts": "message_ts",
        "event_date": "message_date",
    }
    return source_messages.withColumnsRenamed(business_names).select(*F_MESSAGES.types)


def ad_spend(ads_spend: DataFrame) -> DataFrame:
    """Return rows with positive spend. Channel and currency are null because the feed lacks them."""
    return ads_spend.filter(col("spend") > 0).select(
        "campaign",
        lit(None).cast("string").alias("channel"),
        col("spend").alias("spend_amount"),
        lit(None).cast("string").alias("currency"),
        utc_midnight("dt").alias("spend_date_ts"),
        col("dt").alias("spend_date"),
    )


DERIVATIONS = {
    D_CAMPAIGN: (LEADS, campaigns),
    F_INTERACTIONS: (LEADS, interactions),
    F_BOOKINGS: (APPOINTMENTS, bookings),
    F_MESSAGES: (MESSAGES, messages),
    F_AD_SPEND: (ADS_SPEND, ad_spend),
}
CURATED_TABLES = tuple(DERIVATIONS)


def derive_curated_rows(spec: TableSpec, source: SourceLayer) -> DataFrame:
    """Return the DataFrame for a curated table without writing it."""
    feed, transform = DERIVATIONS[spec]
    return transform(source(feed))


def build_curated(
    lake: Lake,
    source: SourceLayer | None = None,
    specs: Sequence[TableSpec] = CURATED_TABLES,
) -> dict[str, int]:
    """Overwrite curated tables, validate each through the catalog and return their row counts.

    Reads the lake's cleaned source tables unless ``source`` is provided.
    """
    source = source or (lambda feed: lake.source(feed).require())

    def build_table(spec: TableSpec) -> int:
        table = lake.table(spec)
        rows = derive_curated_rows(spec, source)
        written = catalog.publish(table, rows, keep_definition=spec == D_CAMPAIGN)
        return catalog.check_table(table, written.rows)

    return dict(
        zip(
            (spec.name for spec in specs),
            run_concurrently(lake.spark, build_table, specs),
        )
    )
