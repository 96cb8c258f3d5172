"""Test that changes propagate to every layer and touch only the affected date partitions."""

from __future__ import annotations

import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from leadlake import APPOINTMENTS, FEEDS, MESSAGES
from leadlake.plans import changes, consumption, curated, refresh, retention, workflow
from leadlake.sources.tables import Table
from tests.comparison import assert_rows, damaged, list_data_files, get_physical_plan
from tests.made_up import parse_utc, create_deliveries_df


def make_booking(
    booking_id: str, lead_id: str, day: str, landed: str = "2026-01-01"
) -> tuple:
    return booking_id, lead_id, parse_utc(day), "done", "cut", 10.0, parse_utc(landed)


def merge_message(
    lake, msg_id: str | None, day: str, landed: str = "2026-02-01"
) -> None:
    """Merge two copies of a message with a null channel and a blank sender."""
    rows = [(msg_id, "L1", None, parse_utc(day), " ", parse_utc(landed))] * 2
    changes.merge_records(
        lake, MESSAGES, create_deliveries_df(lake.spark, MESSAGES, rows)
    )


def refresh_messages(lake) -> None:
    kpi_spec = consumption.FACT_CHANNEL_MESSAGES
    refresh.refresh_curated(lake, [curated.F_MESSAGES])
    with patch.dict(
        consumption.DERIVATIONS,
        {kpi_spec: consumption.DERIVATIONS[kpi_spec]},
        clear=True,
    ):
        refresh.refresh_consumption(lake)


def assert_messages_per_day(lake, expected: list[tuple]) -> None:
    days_df = (
        lake.table(curated.F_MESSAGES).read().selectExpr("day(message_date) AS day")
    )
    assert_rows(days_df.groupBy("day").count(), expected)
    kpi_df = lake.spark.table(consumption.FACT_CHANNEL_MESSAGES.name)
    assert_rows(kpi_df.selectExpr("day(dt)", "total_messages"), expected)


def apply(lake, **rows_by_feed: list) -> dict[str, int]:
    loads = {
        feed: create_deliveries_df(lake.spark, feed, rows_by_feed.get(feed.name, []))
        for feed in FEEDS
    }
    return workflow.apply_changes(lake, loads)


def test_rescheduled_booking_is_removed_from_old_partition_after_interrupted_refresh(
    lake,
):
    initial_rows = [
        make_booking("stays", "L1", "2025-12-31"),
        make_booking("moves", "L1", "2026-01-01"),
    ]
    updated_rows = [make_booking("moves", "L1", "2026-01-02", landed="2026-02-01")]
    apply(lake, appointments=initial_rows)
    changes.merge_records(
        lake, APPOINTMENTS, create_deliveries_df(lake.spark, APPOINTMENTS, updated_rows)
    )
    unaffected_files = (
        list_data_files(lake.source(APPOINTMENTS), "y=2025")
        | list_data_files(lake.table(curated.F_BOOKINGS), "event_date=2025-12-31")
        | list_data_files(lake.table(consumption.FACT_DAILY_BOOKINGS), "dt=2025-12-31")
    )
    assert len(unaffected_files) == 3
    with damaged(unaffected_files):
        refresh.refresh_curated(lake)
        rows_written = workflow.refresh_layers(lake)
    assert {name for name, count in rows_written.items() if count} == {
        "consumption.fact_daily_bookings"
    }
    kpi_df = lake.spark.sql(
        "SELECT day(dt), total_bookings FROM consumption.fact_daily_bookings"
    )
    assert_rows(kpi_df, [(31, 1), (2, 1)])


def test_merge_keeps_earliest_message_delivery_regardless_of_load_order(lake):
    first = ("first", parse_utc("2026-01-01"))
    later = ("later", parse_utc("2026-02-01"))
    for lead_id, landed in (later, first, later):
        load_df = create_deliveries_df(
            lake.spark, MESSAGES, [("m", lead_id, "sms", landed, "lead", landed)]
        )
        changes.merge_records(lake, MESSAGES, load_df)
    assert_rows(lake.source(MESSAGES).read().select("lead_id"), [("first",)])


def test_late_record_is_appended_without_rewriting_partition(lake):
    table = lake.source(APPOINTMENTS)

    def merge_bookings(*rows: tuple) -> int:
        load_df = create_deliveries_df(lake.spark, APPOINTMENTS, rows)
        return changes.merge_records(lake, APPOINTMENTS, load_df).rows

    merge_bookings(
        make_booking("early", "L1", "2025-12-31"),
        make_booking("moves", "L1", "2026-01-01"),
    )
    existing_files = list_data_files(table, "y=2025")
    late_booking = make_booking("late", "L1", "2025-12-31", landed="2026-02-01")
    assert (
        merge_bookings(
            late_booking, make_booking("moves", "L1", "2026-01-02", landed="2026-02-01")
        )
        == 2
    )
    assert list_data_files(table, "y=2025") > existing_files
    assert_rows(
        table.read().select("booking_id", "d"),
        [("early", 31), ("late", 31), ("moves", 2)],
    )


def test_landing_time_ties_are_broken_by_column_values_across_loads(lake):
    winner = make_booking("B1", "L1", "2026-01-02")
    loser = make_booking("B1", "L2", "2026-01-01")
    loads = (
        create_deliveries_df(lake.spark, APPOINTMENTS, [row])
        for row in (loser, winner, loser, winner)
    )
    assert [
        changes.merge_records(lake, APPOINTMENTS, load_df).rows for load_df in loads
    ] == [1, 1, 0, 0]
    assert_rows(lake.source(APPOINTMENTS).read().select("lead_id", "d"), [("L1", 2)])


def test_curated_facts_are_refreshed_without_a_shuffle(lake):
    for day in ("2026-01-01", "2026-01-02"):
        load_df = create_deliveries_df(
            lake.spark, APPOINTMENTS, [make_booking(day, "L1", day)]
        )
        changes.merge_records(lake, APPOINTMENTS, load_df)
        with patch.object(
            Table, "_write", autospec=True, side_effect=Table._write
        ) as write_spy:
            refresh.refresh_curated(lake, [curated.F_BOOKINGS])
        assert "Exchange" not in get_physical_plan(write_spy.call_args.args[1])
    assert_rows(
        lake.table(curated.F_BOOKINGS).read().selectExpr("day(event_date)"),
        [(1,), (2,)],
    )


def test_late_message_updates_kpi_without_rescanning_partition(lake):
    merge_message(lake, "early", "2026-01-01")
    refresh_messages(lake)
    processed_files = list_data_files(lake.source(MESSAGES)) | list_data_files(
        lake.table(curated.F_MESSAGES)
    )
    for msg_id in ("late", None):
        merge_message(lake, msg_id, "2026-01-01")
    with damaged(processed_files):
        refresh_messages(lake)
    assert_messages_per_day(lake, [(1, 2)])

    merge_message(lake, "late", "2026-01-02", landed="2026-01-15")
    merge_message(lake, "new", "2026-01-03")
    refresh_messages(lake)
    assert_messages_per_day(lake, [(1, 1), (2, 1), (3, 1)])


def test_retry_after_post_write_failure_does_not_duplicate_rows(lake):
    def fail_after(method_name: str):
        original_write = getattr(Table, method_name)

        def write_and_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise RuntimeError("stopped on purpose")

        return patch.object(Table, method_name, write_and_fail)

    merge_message(lake, "early", "2026-01-01")
    refresh_messages(lake)
    merge_message(lake, "late", "2026-01-01")
    merge_message(lake, "new", "2026-01-02")
    for write_method in ("take_in", "overwrite_partitions"):
        with fail_after(write_method), pytest.raises(
            RuntimeError, match="stopped on purpose"
        ):
            refresh_messages(lake)
        refresh.refresh_curated(lake, [curated.F_MESSAGES])
    refresh_messages(lake)
    assert_messages_per_day(lake, [(1, 2), (2, 1)])


def test_merge_into_small_table_scans_input_once(lake):
    merge_message(lake, "early", "2026-01-01")
    with patch.object(
        changes, "working_copy", side_effect=changes.working_copy
    ) as copy_spy:
        merge_message(lake, "late", "2026-01-01")
    assert get_physical_plan(copy_spy.call_args.args[0]).count("LocalTableScan") == 1


def test_purge_erases_inactive_leads_preserves_totals_and_is_idempotent(lake):
    old_ts = parse_utc("2025-11-01")
    recent_ts = parse_utc("2025-12-01")
    apply(
        lake,
        leads=[
            (lead_id, old_ts, "sms", "ads", "brand", old_ts)
            for lead_id in ("lapsed-one", "active")
        ],
        messages=[("m", "active", "sms", recent_ts, "lead", recent_ts)],
        appointments=[make_booking("B1", "lapsed-one", "2025-11-30")],
    )
    unaffected_files = list_data_files(lake.source(MESSAGES))
    retention.purge_inactive_leads(lake, datetime.date(2025, 12, 1))
    files = set(Path(lake.root).rglob("*.parquet"))
    assert unaffected_files <= files and not any(
        b"lapsed-one" in path.read_bytes() for path in files
    )
    assert_rows(
        lake.table(curated.F_INTERACTIONS).read().select("lead_id"), [("active",)]
    )
    assert_rows(
        lake.table(curated.F_BOOKINGS).read().select("lead_id", "revenue"),
        [(None, 10.0)],
    )
    retention.purge_inactive_leads(lake, datetime.date(2025, 12, 1))
    assert set(Path(lake.root).rglob("*.parquet")) == files
