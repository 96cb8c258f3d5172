"""Test that the cost of a restarted stream depends on new data, not on already processed data."""

from __future__ import annotations

from pathlib import Path

from leadlake import APPOINTMENTS, MESSAGES
from leadlake.sources.archive import Archive
from leadlake.streaming import kpis, messages
from tests.comparison import assert_rows, damaged
from tests.made_up import parse_utc, write_inbox_rows, write_archive

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def message(day: str) -> tuple:
    return day, "L1", "sms", parse_utc(day), "lead", parse_utc(day)


def test_weekly_replay_reads_archive_once(lake, tmp_path):
    days = ["2026-01-04", "2026-01-05", "2026-01-11"]
    archive_dir = write_archive(tmp_path, {"messages": [*map(message, days)]})

    def read_inbox():
        return lake.spark.read.parquet(lake.inbox_folder(MESSAGES)).select("msg_id")

    weeks = Archive(lake.spark, archive_dir).play_inbox(lake, MESSAGES, "week")
    assert next(weeks) == "2025-12-29"
    assert_rows(read_inbox(), [(days[0],)])
    with damaged([Path(archive_dir, "messages.parquet")]):
        assert list(weeks) == ["2026-01-05"]
    assert_rows(read_inbox(), [(day,) for day in days])


def test_state_store_defaults_to_rocksdb_when_provider_is_unset(lake):
    write_inbox_rows(lake, MESSAGES, "first", [message("2026-01-05")])
    conf = lake.spark.conf
    original_provider = conf.get(STATE_STORE_PROVIDER_KEY)
    conf.unset(STATE_STORE_PROVIDER_KEY)
    try:
        query = messages.load_recent_messages(lake)
        query.awaitTermination()
        assert conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    finally:
        conf.set(STATE_STORE_PROVIDER_KEY, original_provider)
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_booking_versions_are_compared_without_a_pandas_udf(lake, capsys):
    booked_at = parse_utc("2026-01-05")
    write_inbox_rows(
        lake,
        APPOINTMENTS,
        "first",
        [("B1", "L1", booked_at, "done", "cut", 10.0, booked_at)],
    )
    query = kpis.keep_daily_bookings(lake)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "InPandas" not in plan
