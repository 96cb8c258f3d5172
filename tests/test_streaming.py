"""Streams give the batch answer whatever the order of arrival, also when a batch is repeated."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from leadlake import APPOINTMENTS, LEADS, MESSAGES
from leadlake.jobs.registry import get_reference_sql
from leadlake.jobs.streams import stream_bounded_dedupe, stream_ingest_messages
from leadlake.plans.ingest import ingest
from leadlake.sources.tables import TableSpec
from leadlake.streaming import kpis, leads, messages, runner
from tests.comparison import (
    fetch_rows,
    assert_rows,
    assert_same_table,
    damaged,
    count_rows_by_value,
    run_sql,
)
from tests.made_up import (
    parse_utc,
    write_landing_csv,
    write_inbox_rows,
    generate_edge_case_tables,
    write_archive,
)


def make_table_reader(spec: TableSpec):
    return lambda lake: lake.table(spec).read().drop(*spec.partition_by)


STREAMS = {
    "stream_channel_messages": (
        kpis.keep_channel_messages,
        make_table_reader(kpis.CHANNEL_MESSAGES),
    ),
    "stream_daily_bookings": (kpis.keep_daily_bookings, kpis.daily_bookings),
    "stream_daily_summary": (
        kpis.keep_daily_summary,
        make_table_reader(kpis.LIVE_SUMMARY),
    ),
    "stream_campaign_lead_rate": (leads.keep_lead_rate, leads.lead_rate),
    "stream_lead_conversions": (
        leads.match_conversions,
        make_table_reader(leads.CONVERSIONS),
    ),
    "stream_unanswered_leads": (
        leads.keep_waiting_leads,
        make_table_reader(leads.WAITING_LEADS),
    ),
    "stream_campaign_messages": (
        messages.tag_messages,
        make_table_reader(messages.TAGGED_MESSAGES),
    ),
}


def crash_before_commit(lake, start, monkeypatch) -> None:
    """Run a query whose batch does all its writes but fails before it is marked as done."""

    def start_failing(lake, name, stream, apply, every, **options):
        def apply_and_fail(batch, batch_no):
            apply(batch, batch_no)
            raise RuntimeError("stopped on purpose")

        return runner.start_batches(
            lake, name, stream, apply_and_fail, every, **options
        )

    with monkeypatch.context() as patch:
        patch.setattr(f"{start.__module__}.start_batches", start_failing)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            start(lake).awaitTermination()


def test_a_booking_is_withdrawn_only_in_the_version_that_was_counted(lake):
    def booking(
        booking_id: str | None, day: int, revenue: float | None, landed: int | None
    ):
        landed_at = landed and parse_utc(f"2026-02-0{landed}")
        return (
            booking_id,
            "L1",
            parse_utc(f"2026-01-0{day}"),
            "done",
            None,
            revenue,
            landed_at,
        )

    twice = [booking("B1", 1, 10.0, 2)] * 2
    unusable = [booking(booking_id, 1, 1.0, 1) for booking_id in (None, " ")]
    batches = [
        ([*twice, *unusable, booking("B2", 2, 5.0, None)], [(1, 1, 10.0), (2, 1, 5.0)]),
        (
            [booking("B1", 3, 20.0, 3), booking("B1", 4, None, 4)],
            [(2, 1, 5.0), (4, 1, None)],
        ),
        (
            [*twice, booking("B1", 6, 1.0, None), booking("B2", 4, 7.0, 1)],
            [(4, 2, 7.0)],
        ),
        ([booking("B1", 4, 30.0, 4), booking("B2", 4, 7.0, 1)], [(4, 2, 37.0)]),
    ]
    for batch_no, (rows, expected) in enumerate(batches):
        write_inbox_rows(lake, APPOINTMENTS, f"batch-{batch_no}", rows)
        kpis.keep_daily_bookings(lake).awaitTermination()
        totals = kpis.daily_bookings(lake).selectExpr(
            "day(dt)", "total_bookings", "total_revenue"
        )
        assert_rows(totals, expected)


def test_waiting_leads_share_their_states_and_keep_their_own_entries(
    lake, odd_archive, monkeypatch
):
    monkeypatch.setattr(leads, "LEAD_SHARDS", 3)
    rows = generate_edge_case_tables()["messages"]
    for third in range(3):
        write_inbox_rows(lake, MESSAGES, f"third-{third}", rows[third::3])
        query = leads.keep_waiting_leads(lake)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    expected = run_sql(get_reference_sql("stream_unanswered_leads"), odd_archive)
    assert_same_table(make_table_reader(leads.WAITING_LEADS)(lake), expected)


def test_csv_stream_stores_one_cleaned_row_of_each_id(spark, odd_archive):
    columns = ["msg_id", "lead_id", "channel", "msg_ts", "from_side", "event_date"]
    stored = count_rows_by_value(stream_ingest_messages(spark, odd_archive), *columns)
    candidates = fetch_rows(
        "SELECT c[1], c[2], lower(c[3]), event_time, c[5], event_date"
        " FROM loadable WHERE feed = 'messages'",
        odd_archive,
    )
    assert set(stored) <= set(candidates)
    assert (
        stored.total()
        == len({row[0] for row in stored})
        == len({row[0] for row in candidates})
    )


def test_csv_stream_survives_a_repeated_batch(lake, monkeypatch):
    write_landing_csv(lake, MESSAGES, "a.csv", "a,L1,sms,2026-01-01T10:00:00Z,lead")
    crash_before_commit(lake, messages.load_csv_messages, monkeypatch)
    write_landing_csv(
        lake,
        MESSAGES,
        "b.csv",
        *(f"{id},L1,sms,2025-11-01T10:00:00Z,lead" for id in "ab"),
    )
    messages.load_csv_messages(lake).awaitTermination()
    assert_rows(
        lake.source(MESSAGES).read().select("msg_id", "y"), [("a", 2026), ("b", 2025)]
    )


def test_bounded_memory_drops_repeats_and_rows_that_are_too_old(lake):
    def arrive(name: str, *rows: tuple[str, str]) -> None:
        landed = parse_utc("2026-01-20")
        delivery = [
            (msg_id, "L1", "sms", parse_utc(day), "lead", landed)
            for msg_id, day in rows
        ]
        write_inbox_rows(lake, MESSAGES, name, delivery)
        messages.load_recent_messages(lake).awaitTermination()

    arrive(
        "first", ("a", "2026-01-19"), ("a", "2026-01-19"), ("wrong clock", "2030-01-01")
    )
    arrive(
        "second",
        (" a ", "2026-01-19"),
        ("late", "2026-01-14"),
        ("too late", "2026-01-12"),
    )
    stored = lake.table(messages.RECENT_MESSAGES).read()
    assert_rows(stored.select("msg_id"), [("a",), ("wrong clock",), ("late",)])


def test_the_bounded_load_as_a_whole_job(spark, tmp_path):
    deliveries = [
        ("a", "older copy", "2026-01-05", "2026-01-05"),
        ("a", "newest copy", "2026-01-06", "2026-01-06"),
        ("a", "next week", "2026-01-07", "2026-01-13"),
        ("b", "on time", "2026-01-17", "2026-01-17"),
        ("c", "within a week", "2026-01-11", "2026-01-20"),
        ("d", "too late", "2026-01-09", "2026-01-20"),
    ]
    rows = [
        (*ids, "sms", parse_utc(sent), "lead", parse_utc(landed))
        for *ids, sent, landed in deliveries
    ]
    loaded = stream_bounded_dedupe(spark, write_archive(tmp_path, {"messages": rows}))
    assert_rows(
        loaded.select("lead_id"), [("newest copy",), ("on time",), ("within a week",)]
    )


def test_csv_stream_knows_the_ids_of_an_earlier_load(lake):
    write_landing_csv(lake, MESSAGES, "a.csv", "a,L1,sms,2026-01-01T10:00:00Z,lead")
    ingest(lake, "FullLoad", [MESSAGES])
    write_landing_csv(lake, MESSAGES, "b.csv", "b,L1,sms,2026-01-01T10:00:00Z,lead")
    messages.load_csv_messages(lake).awaitTermination()
    assert_rows(lake.source(MESSAGES).read().select("msg_id"), [("a",), ("b",)])


@pytest.mark.parametrize(
    "start",
    [
        messages.load_csv_messages,
        messages.load_recent_messages,
        kpis.keep_daily_bookings,
        leads.keep_lead_rate,
        leads.match_conversions,
        leads.keep_waiting_leads,
    ],
)
def test_a_small_batch_neither_reads_nor_rewrites_stored_history(lake, start):
    def arrive(name: str, day: str) -> set[Path]:
        write_landing_csv(
            lake, MESSAGES, f"{name}.csv", f"{name},{name},sms,{day}T00:00:00Z,lead"
        )
        write_inbox_rows(
            lake,
            MESSAGES,
            name,
            [(name, name, "sms", parse_utc(day), "lead", parse_utc(day))],
        )
        write_inbox_rows(
            lake,
            LEADS,
            name,
            [(name, parse_utc(day), "sms", "ads", "brand", parse_utc(day))],
        )
        write_inbox_rows(
            lake,
            APPOINTMENTS,
            name,
            [(name, name, parse_utc(day), "done", "cut", 5.0, parse_utc(day))],
        )
        start(lake).awaitTermination()
        layers = (Path(lake.path(name)) for name in ("live", "source"))
        return {path for layer in layers for path in layer.rglob("*.parquet")}

    history = arrive("old", "2026-01-02")
    with damaged(history):
        assert arrive("new", "2026-01-10") > history
