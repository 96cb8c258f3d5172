"""Definitions of the lake's four feeds: schemas, record keys, event times and cleaning rules."""

from __future__ import annotations

from dataclasses import dataclass

from leadlake.functions.schemas import column_types


@dataclass(frozen=True)
class Feed:
    """Feed metadata used by the generic jobs.

    Attributes:
        name: The feed's directory name and the base name of its tables.
        schema: DDL schema with fields in delivery order. Never inferred from files.
        key: The fields that identify a record. Deliveries may contain duplicate keys.
        event_time: The timestamp or date field that determines a record's event date.
        amount: The monetary amount field, if the feed has one.
        defaults: (field, default value) pairs used to fill missing values.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    event_time: str
    amount: str | None = None
    defaults: tuple[tuple[str, str], ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return column_types(self.schema)

    @property
    def fields(self) -> list[str]:
        return list(self.types)

    @property
    def text_fields(self) -> list[str]:
        return [name for name, dtype in self.types.items() if dtype == "string"]

    @property
    def is_daily(self) -> bool:
        """Whether the event time is a date rather than a timestamp."""
        return self.types[self.event_time] == "date"


LEADS = Feed(
    name="leads",
    schema="lead_id string, created_at timestamp, channel string, source string, campaign string",
    key=("lead_id",),
    event_time="created_at",
    defaults=(("source", "Unknown"),),
)
MESSAGES = Feed(
    name="messages",
    schema="msg_id string, lead_id string, channel string, msg_ts timestamp, from_side string",
    key=("msg_id",),
    event_time="msg_ts",
)
APPOINTMENTS = Feed(
    name="appointments",
    schema="booking_id string, lead_id string, booked_ts timestamp, status string, "
    "service string, revenue double",
    key=("booking_id",),
    event_time="booked_ts",
    amount="revenue",
)
ADS_SPEND = Feed(
    name="ads_spend",
    schema="campaign string, dt date, spend double",
    key=("campaign", "dt"),
    event_time="dt",
    amount="spend",
)

FEEDS = (LEADS, MESSAGES, APPOINTMENTS, ADS_SPEND)
