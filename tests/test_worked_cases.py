"""Test audits and reports against hand-calculated results on a small synthetic archive."""

from __future__ import annotations

import datetime

import pytest

from leadlake.jobs.registry import discover_jobs
from tests.comparison import assert_rows
from tests.made_up import parse_utc, write_archive


def day(day_of_month: int) -> datetime.date:
    """Return a date in January 2026, where Mondays fall on the 5th, 12th, 19th and 26th."""
    return datetime.date(2026, 1, day_of_month)


def timestamp_on_day(
    day_of_month: int, time_of_day: str = "00:00"
) -> datetime.datetime:
    return parse_utc(f"{day(day_of_month)}T{time_of_day}")


SPEND_LINES = [
    "header",
    "",
    "a,2026-01-05,1",
    " a ,2026-01-05,2",
    "a,,3",
    "a,2026-02-30,4",
    "a",
]
TABLES = {
    "leads": [
        (
            "ann",
            timestamp_on_day(5, "09:00"),
            "sms",
            "ads",
            "spring",
            timestamp_on_day(5, "10:00"),
        ),
        (
            " ann",
            timestamp_on_day(6, "09:00"),
            "app",
            "ads",
            "brand",
            timestamp_on_day(6, "10:00"),
        ),
        (
            "bob",
            timestamp_on_day(5, "08:00"),
            "sms",
            "ads",
            "spring",
            timestamp_on_day(8),
        ),
    ],
    "messages": [
        ("m1", "ann", "sms", timestamp_on_day(5, "10:00"), "lead", timestamp_on_day(6)),
        ("m1", "ann", "SMS", timestamp_on_day(5, "10:00"), "lead", timestamp_on_day(7)),
        (
            "m2",
            "ann",
            "sms",
            timestamp_on_day(5, "10:30"),
            "agent",
            timestamp_on_day(6),
        ),
        (
            "m3",
            "ann",
            "sms",
            timestamp_on_day(5, "11:00:01"),
            "lead",
            timestamp_on_day(6),
        ),
        ("m4", "eve", "sms", timestamp_on_day(5, "12:00"), "lead", timestamp_on_day(6)),
    ],
    "appointments": [
        ("b1", "ann", timestamp_on_day(7), "booked", "cut", None, timestamp_on_day(7)),
        ("b1", "ann", timestamp_on_day(8), "done", "cut", 40.0, timestamp_on_day(20)),
    ],
    "ads_spend": [
        ("spring", day(day_of_month), 10.0, timestamp_on_day(9))
        for day_of_month in (5, 6, 7, 8)
    ],
    "ads_spend_csv": [
        ("a.csv", line_no, line, timestamp_on_day(12))
        for line_no, line in enumerate(SPEND_LINES, 1)
    ],
}

# Maps each job name to a filter condition and the rows expected after filtering.
CASES = {
    "campaign_funnel": ("true", [("spring", 2, 1, 1, 1, 0.5)]),
    "revenue_attribution": (
        "true",
        [("spring", 40.0, 0.0, 20.0), ("brand", 0.0, 40.0, 20.0)],
    ),
    "wasted_spend_streaks": ("true", [("spring", day(6), day(8), 3, 30.0)]),
    "daily_summary_report": (
        "day(dt) < 7",
        [(day(5), "spring", 10.0, 2, 5), (day(6), "spring", 10.0, 0, 0)],
    ),
    "first_response_time": (
        "true",
        [
            (
                "ann",
                timestamp_on_day(5, "10:00"),
                timestamp_on_day(5, "10:30"),
                1_800,
                True,
            ),
            ("eve", timestamp_on_day(5, "12:00"), None, None, False),
        ],
    ),
    "conversation_sessions": (
        "lead_id = 'ann'",
        [
            (
                "ann",
                1,
                timestamp_on_day(5, "10:00"),
                timestamp_on_day(5, "10:30"),
                2,
                True,
            ),
            (
                "ann",
                2,
                timestamp_on_day(5, "11:00:01"),
                timestamp_on_day(5, "11:00:01"),
                1,
                False,
            ),
        ],
    ),
    "booking_kpi_as_reported": (
        "true",
        [
            (day(12), day(7), 1, None, 1, 0, 0),
            (day(19), day(7), 1, None, 0, 0, 0),
            (day(26), day(7), 0, None, 0, 1, 0),
            (day(26), day(8), 1, 40.0, 1, 0, 0),
        ],
    ),
    "duplicate_key_audit": (
        "true",
        [
            (
                "leads",
                "ann",
                None,
                2,
                2,
                2,
                timestamp_on_day(5, "10:00"),
                timestamp_on_day(6, "10:00"),
            ),
            ("messages", "m1", None, 2, 1, 1, timestamp_on_day(6), timestamp_on_day(7)),
            (
                "appointments",
                "b1",
                None,
                2,
                2,
                2,
                timestamp_on_day(7),
                timestamp_on_day(20),
            ),
        ],
    ),
    "orphan_references": (
        "true",
        [
            ("messages", "eve", 1, timestamp_on_day(6)),
            ("leads", "brand", 1, timestamp_on_day(6, "10:00")),
        ],
    ),
    "high_water_mark_losses": (
        "feed = 'leads'",
        [
            ("leads", day(5), None, 1, 0, 0),
            ("leads", day(6), timestamp_on_day(5, "09:00"), 1, 0, 0),
            ("leads", day(8), timestamp_on_day(6, "09:00"), 1, 1, 3),
        ],
    ),
    "load_row_accounting": ("feed = 'ads_spend'", [("ads_spend", 7, 1, 1, 2, 1, 1, 1)]),
    "delivery_completeness": (
        "feed = 'appointments' OR route = 'csv'",
        [
            ("appointments", "typed", 0, 1, 0, 1.0, 0.0),
            ("appointments", "typed", 12, 0, 1, 1.0, 1.0),
            ("ads_spend", "csv", 7, 1, 1, 1.0, 1.0),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    condition, expected = CASES[name]
    assert_rows(
        discover_jobs()[name](spark, write_archive(tmp_path, TABLES)).filter(condition),
        expected,
    )
