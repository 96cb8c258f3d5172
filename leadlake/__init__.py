"""A layered PySpark data lake for leads, messages, appointments and advertising spend."""

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, FEEDS, LEADS, MESSAGES, Feed
from leadlake.lake import Lake
from leadlake.session import build_session

__all__ = [
    "ADS_SPEND",
    "APPOINTMENTS",
    "FEEDS",
    "LEADS",
    "MESSAGES",
    "Feed",
    "Lake",
    "build_session",
]
