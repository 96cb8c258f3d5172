"""Tests for loads, merges and compaction: stored rows, untouched partitions and crash recovery."""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from leadlake import ADS_SPEND, APPOINTMENTS, LEADS, MESSAGES
from leadlake.operators.compaction import compact
from leadlake.operators.event_days import filter_date_range, with_event_day
from leadlake.plans import changes, curated, workflow
from leadlake.plans.ingest import LoadOptions, high_water_mark, ingest
from leadlake.sources import catalog
from leadlake.sources.files import FileSystem
from leadlake.sources.tables import Table, TableSpec, IncompleteWriteError
from tests.comparison import assert_rows, damaged, list_data_files, count_rows_by_value
from tests.made_up import parse_utc, create_deliveries_df, write_landing_csv

DECEMBER_31 = "y=2025/m=12/d=31"
JANUARY_1 = "y=2026/m=1/d=1"
JANUARY_2 = "y=2026/m=1/d=2"


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_after(renames: int) -> Iterator[None]:
    original_rename, completed = FileSystem.rename, []

    def rename_or_crash(fs: FileSystem, src: str, dst: str) -> None:
        if len(completed) == renames:
            raise SimulatedCrash
        completed.append(original_rename(fs, src, dst))

    with patch.object(FileSystem, "rename", rename_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


def make_csv_line(msg_id: str, event_time: str) -> str:
    return f"{msg_id},L1,sms,{event_time}:00Z,lead"


def make_message(msg_id: str, event_time: str, landed_at: str = "2026-02-01") -> tuple:
    return msg_id, "L1", "sms", parse_utc(event_time), "lead", parse_utc(landed_at)


def read_stored_ids(table: Table) -> list[str]:
    return sorted(
        msg_id for (msg_id,) in count_rows_by_value(table.read(), "msg_id").elements()
    )


def ingest_messages(lake, mode: str, **options) -> int:
    return ingest(lake, mode, [MESSAGES], LoadOptions(**options)).total_rows


def test_unknown_mode_fails_with_usage(lake):
    with pytest.raises(
        ValueError, match=r"usage: ingest \[FullLoad\|IncrementalLoad\]"
    ):
        ingest(lake, "Everything")


def test_full_load_overwrites_only_partitions_present_in_input(lake):
    write_landing_csv(
        lake,
        MESSAGES,
        "a.csv",
        make_csv_line("a", "2025-12-31T23:59"),
        make_csv_line("b", "2026-01-01T00:00"),
    )
    assert ingest_messages(lake, "FullLoad") == ingest_messages(lake, "FullLoad") == 2
    table = lake.source(MESSAGES)
    untouched_files = list_data_files(table, DECEMBER_31)
    next_batch_lake = replace(lake, landing_root=lake.path("later"))
    write_landing_csv(
        next_batch_lake, MESSAGES, "b.csv", make_csv_line("c", "2026-01-01T12:00")
    )
    ingest_messages(next_batch_lake, "FullLoad")
    assert read_stored_ids(table) == ["a", "c"]
    assert list_data_files(table, DECEMBER_31) == untouched_files
    assert all(path.name.endswith(".snappy.parquet") for path in list_data_files(table))
    ingest_messages(next_batch_lake, "FullLoad", drop_absent_days=True)
    assert read_stored_ids(table) == ["c"]


def test_incremental_load_ingests_only_rows_after_high_water_mark(lake):
    table = lake.source(MESSAGES)
    assert high_water_mark(table, MESSAGES) is None
    write_landing_csv(
        lake,
        MESSAGES,
        "a.csv",
        make_csv_line("a", "2025-09-30T10:00"),
        make_csv_line("b", "2025-10-09T10:00"),
    )
    ingest_messages(lake, "IncrementalLoad")
    assert high_water_mark(table, MESSAGES) == parse_utc("2025-10-09T10:00")
    event_times = {
        "late": "2025-10-01T10:00",
        "level": "2025-10-09T10:00",
        "new": "2025-10-09T10:01",
    }
    write_landing_csv(
        lake, MESSAGES, "b.csv", *(make_csv_line(*item) for item in event_times.items())
    )
    assert ingest_messages(lake, "IncrementalLoad") == 1
    files = list_data_files(table)
    assert ingest_messages(lake, "IncrementalLoad") == 0
    assert (read_stored_ids(table), list_data_files(table)) == (
        ["a", "b", "new"],
        files,
    )


def test_lookback_ingests_late_rows_without_duplicating_keys(lake):
    write_landing_csv(
        lake,
        MESSAGES,
        "a.csv",
        make_csv_line("a", "2026-01-01T10:00"),
        make_csv_line("b", "2026-01-10T10:00"),
    )
    ingest_messages(lake, "IncrementalLoad", lookback_days=2)
    event_times = {
        "a": "2026-01-11T10:00",
        "b": "2026-01-09T10:00",
        "late": "2026-01-08T10:00",
        "too late": "2026-01-08T09:59",
    }
    next_batch_lake = replace(lake, landing_root=lake.path("later"))
    write_landing_csv(
        next_batch_lake,
        MESSAGES,
        "b.csv",
        *(make_csv_line(*item) for item in event_times.items()),
    )
    assert [
        ingest_messages(next_batch_lake, "IncrementalLoad", lookback_days=2)
        for _ in range(2)
    ] == [1, 0]
    stored_df = lake.source(MESSAGES).read().select("msg_id", "channel", "d")
    assert_rows(stored_df, [("a", "sms", 1), ("b", "sms", 10), ("late", "sms", 8)])


def test_lookback_includes_boundary_day_and_reports_older_rows(lake):
    options = LoadOptions(lookback_days=7)
    write_landing_csv(lake, ADS_SPEND, "a.csv", "a,2026-01-10,1")
    ingest(lake, "IncrementalLoad", [ADS_SPEND], options)
    write_landing_csv(
        lake, ADS_SPEND, "b.csv", "a,2026-01-03,2", "a,2026-01-02,3", "a,2026-01-02,4"
    )
    report = ingest(lake, "IncrementalLoad", [ADS_SPEND], options)
    assert "ads_spend: 1 records too late" in str(report)
    assert_rows(lake.source(ADS_SPEND).read().select("d"), [(10,), (3,)])


def test_duplicate_outside_lookback_does_not_suppress_new_row(lake):
    write_landing_csv(lake, MESSAGES, "a.csv", make_csv_line("a", "2026-01-10T10:00"))
    ingest_messages(lake, "IncrementalLoad", lookback_days=2)
    write_landing_csv(
        lake,
        MESSAGES,
        "b.csv",
        make_csv_line("b", "2026-01-01T10:00"),
        make_csv_line("b", "2026-01-11T10:00"),
    )
    assert ingest_messages(lake, "IncrementalLoad", lookback_days=2) == 1
    assert_rows(
        lake.source(MESSAGES).read().select("msg_id", "d"), [("a", 10), ("b", 11)]
    )


def test_negative_lookback_is_rejected():
    with pytest.raises(ValueError, match="negative lookback"):
        LoadOptions(lookback_days=-1)


def test_failed_quality_gate_leaves_table_and_high_water_mark_unchanged(lake):
    def reject_batch(feed, write_result) -> None:
        raise SimulatedCrash(f"{write_result.rows} {feed.name}")

    write_landing_csv(lake, MESSAGES, "a.csv", make_csv_line("a", "2026-01-01T10:00"))
    ingest_messages(lake, "IncrementalLoad")
    write_landing_csv(
        lake,
        MESSAGES,
        "b.csv",
        make_csv_line("b", "2026-01-02T10:00"),
        make_csv_line("c", "2026-01-10T10:00"),
    )
    with pytest.raises(SimulatedCrash, match="2 messages"):
        ingest_messages(lake, "IncrementalLoad", gate=reject_batch)
    table = lake.source(MESSAGES)
    assert (high_water_mark(table, MESSAGES), read_stored_ids(table)) == (
        parse_utc("2026-01-01T10:00"),
        ["a"],
    )
    assert ingest_messages(lake, "IncrementalLoad") == 2


@pytest.mark.parametrize("renames_before_stop", [0, 1, 2])
def test_interrupted_load_recovers_without_data_loss_or_duplicates(
    lake, monkeypatch, renames_before_stop
):
    write_landing_csv(lake, MESSAGES, "a.csv", make_csv_line("a", "2026-01-01T10:00"))
    ingest_messages(lake, "IncrementalLoad")
    write_landing_csv(
        lake,
        MESSAGES,
        "b.csv",
        make_csv_line("b", "2026-01-02T10:00"),
        make_csv_line("c", "2026-01-10T10:00"),
    )
    with stopping_after(renames_before_stop):
        ingest_messages(lake, "IncrementalLoad")
    with suppress(IncompleteWriteError):
        assert read_stored_ids(lake.source(MESSAGES)) == ["a"]
    ingest_messages(lake, "IncrementalLoad")
    assert read_stored_ids(lake.source(MESSAGES)) == ["a", "b", "c"]


@pytest.mark.parametrize("renames_before_stop", [0, 1, 2])
def test_interrupted_overwrite_never_exposes_an_empty_table(lake, renames_before_stop):
    table = lake.table(TableSpec("scratch.numbers", "id bigint"))
    table.overwrite(lake.spark.range(1))
    with stopping_after(renames_before_stop):
        table.overwrite(lake.spark.range(5, 7))
    with suppress(IncompleteWriteError):
        assert_rows(table.read(), [(0,)])
    table.finish_writes()
    assert_rows(table.read(), [(5,), (6,)] if renames_before_stop else [(0,)])


def test_failed_rebuild_preserves_existing_rows(lake):
    table = lake.table(TableSpec("scratch.numbers", "id bigint"))
    catalog.publish(table, lake.spark.range(2))
    with pytest.raises(Exception, match="stopped on purpose"):
        catalog.publish(
            table, lake.spark.sql("SELECT raise_error('stopped on purpose') AS id")
        )
    assert_rows(catalog.open_table(table), [(0,), (1,)])


def test_retried_task_writes_and_counts_rows_exactly_once(lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped on purpose")

    table = lake.table(TableSpec("scratch.numbers", "id bigint"))
    numbers_df = lake.spark.range(100, numPartitions=2).mapInArrow(
        fail_first_attempt, table.spec.schema
    )
    assert table.append(numbers_df).rows == 100
    assert_rows(table.read(), [(number,) for number in range(100)])


def test_date_range_filter_prunes_partitions(lake):
    rows = [
        make_message("a", "2025-12-30"),
        make_message("b", "2025-12-31"),
        make_message("c", "2026-01-01"),
    ]
    table = lake.raw_source(MESSAGES)
    table.overwrite(
        with_event_day(create_deliveries_df(lake.spark, MESSAGES, rows), MESSAGES)
    )
    for path in list_data_files(table, "y=2025/m=12/d=30"):
        path.write_bytes(b"deliberately damaged for this test")
    filtered_df = filter_date_range(
        table.read(), datetime.date(2025, 12, 31), datetime.date(2026, 1, 5)
    )
    assert_rows(filtered_df.select("msg_id"), [("b",), ("c",)])


def test_message_merge_is_idempotent(lake):
    first_df = create_deliveries_df(
        lake.spark, MESSAGES, [make_message("a", "2026-01-02")]
    )
    duplicate_and_late_rows = [
        make_message("a", "2026-01-01"),
        make_message("b", "2025-12-31"),
    ]
    second_df = create_deliveries_df(lake.spark, MESSAGES, duplicate_and_late_rows)
    insert_counts = [
        changes.merge_messages(lake, df).rows for df in (first_df, second_df, second_df)
    ]
    assert insert_counts == [1, 1, 0]
    assert not list_data_files(lake.table(changes.MERGED_MESSAGES), JANUARY_1)


def test_upsert_moves_rebooking_to_new_partition_and_ignores_stale_batch(lake):
    def make_booking(booking_id: str, day: str, landed_at: str) -> tuple:
        return (
            booking_id,
            "L1",
            parse_utc(day),
            "booked",
            "cut",
            None,
            parse_utc(landed_at),
        )

    rows = [
        make_booking("stays", "2025-12-31", "2026-01-01"),
        make_booking("moves", "2026-01-01", "2026-01-01"),
    ]
    first_df = create_deliveries_df(lake.spark, APPOINTMENTS, rows)
    second_df = create_deliveries_df(
        lake.spark, APPOINTMENTS, [make_booking("moves", "2026-01-02", "2026-02-01")]
    )
    table = lake.table(changes.CURRENT_APPOINTMENTS)
    changes.upsert_bookings(lake, first_df)
    untouched_files = list_data_files(table, DECEMBER_31)
    changes.upsert_bookings(lake, second_df)
    files = list_data_files(table)
    changes.upsert_bookings(lake, first_df)
    assert_rows(table.read().select("booking_id", "d"), [("stays", 31), ("moves", 2)])
    assert (list_data_files(table, DECEMBER_31), list_data_files(table)) == (
        untouched_files,
        files,
    )


def test_restated_spend_counts_each_delivery_once(lake):
    day = datetime.date(2026, 1, 1)
    other_day = datetime.date(2026, 1, 2)
    first_batch = [
        ("a", day, 5.0, parse_utc("2026-01-02")),
        ("a", other_day, 1.0, parse_utc("2026-01-03")),
    ]
    second_batch = [("a", day, None, parse_utc("2026-02-02"))]
    table = lake.table(changes.RESTATED_SPEND)
    changes.upsert_spend(lake, create_deliveries_df(lake.spark, ADS_SPEND, first_batch))
    untouched_files = list_data_files(table, JANUARY_2)
    for rows in (second_batch, first_batch + second_batch):
        changes.upsert_spend(lake, create_deliveries_df(lake.spark, ADS_SPEND, rows))
    stored_df = table.read().select("dt", "spend", "first_spend", "deliveries")
    assert_rows(stored_df, [(day, None, 5.0, 2), (other_day, 1.0, 1.0, 1)])
    assert list_data_files(table, JANUARY_2) == untouched_files


def test_spend_upsert_handles_out_of_order_batches(lake):
    day = datetime.date(2026, 1, 1)
    for spend, landed_at in ((9.0, "2026-02-02"), (5.0, "2026-01-02")):
        batch_df = create_deliveries_df(
            lake.spark, ADS_SPEND, [("a", day, spend, parse_utc(landed_at))]
        )
        changes.upsert_spend(lake, batch_df)
    stored_df = lake.table(changes.RESTATED_SPEND).read()
    assert_rows(stored_df.select("spend", "first_spend", "deliveries"), [(9.0, 5.0, 2)])


def test_campaign_surrogate_keys_are_stable(lake):
    for names in (["m", "z"], ["a", "m"], ["a", "m"]):
        leads_df = create_deliveries_df(
            lake.spark, LEADS, [("L1", None, None, None, name) for name in names]
        )
        changes.extend_campaign_keys(lake, leads_df, datetime.date(2026, 1, 1))
    stored_df = lake.table(changes.STABLE_CAMPAIGN_KEYS).read()
    assert_rows(stored_df.select("campaign", "sk"), [("m", 1), ("z", 2), ("a", 3)])


def test_message_kpi_refresh_reads_and_rewrites_only_affected_partitions(lake):
    def create_messages_df(rows: list):
        return with_event_day(
            create_deliveries_df(lake.spark, MESSAGES, rows), MESSAGES
        )

    source = lake.raw_source(MESSAGES)
    table = lake.table(changes.CHANNEL_MESSAGES_BY_DAY)
    source.append(
        create_messages_df(
            [make_message("a", "2025-12-31"), make_message("b", "2026-01-01")]
        )
    )
    changes.build_message_kpi(lake, source.read())
    affected_partitions = source.append(
        create_messages_df([make_message("c", "2026-01-01")])
    ).partitions
    with damaged(
        list_data_files(source, DECEMBER_31) | list_data_files(table, DECEMBER_31)
    ):
        for _ in range(2):
            changes.refresh_message_kpi(lake, source, affected_partitions)
    assert_rows(table.read().select("d", "total_messages"), [(31, 1), (1, 2)])


def test_compaction_merges_small_files_and_keeps_every_row(lake):
    table = lake.raw_source(MESSAGES)
    duplicates = [make_message("same", "2026-01-01")] * 50
    for rows in (
        [*duplicates, make_message("alone", "2025-12-31")],
        duplicates,
        duplicates,
    ):
        table.append(
            with_event_day(create_deliveries_df(lake.spark, MESSAGES, rows), MESSAGES)
        )
    rows_before = count_rows_by_value(table.read())
    untouched_files = list_data_files(table, DECEMBER_31)
    partition_bytes = sum(
        path.stat().st_size for path in list_data_files(table, JANUARY_1)
    )
    compact(table, target_bytes=partition_bytes - 1)
    assert len(list_data_files(table, JANUARY_1)) <= 2
    compact(table)
    assert len(list_data_files(table, JANUARY_1)) == 1
    assert (count_rows_by_value(table.read()), list_data_files(table, DECEMBER_31)) == (
        rows_before,
        untouched_files,
    )


def test_dropping_a_table_keeps_its_files(lake):
    table = lake.table(TableSpec("scratch.numbers", "id bigint"))
    catalog.publish(table, lake.spark.range(3))
    catalog.drop(lake.spark, table.spec.name)
    with pytest.raises(catalog.TableCheckError, match="not in the catalog"):
        catalog.check_table(table)
    assert table.read().count() == 3


def test_managed_table_with_same_name_is_not_dropped(lake):
    lake.spark.range(3).write.saveAsTable("default.someone_elses")
    with pytest.raises(catalog.TableCheckError, match="not an external table"):
        catalog.declare(lake.table(TableSpec("default.someone_elses", "id bigint")))
    assert lake.spark.table("default.someone_elses").count() == 3


def test_missing_source_layer_fails_without_writing_curated_layer(lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        curated.build_curated(lake)
    assert not Path(lake.path("curated")).exists()


def test_failed_load_stops_downstream_stages(lake):
    write_landing_csv(lake, MESSAGES, "a.csv", make_csv_line("a", "2026-01-01T10:00"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        workflow.run_all_layers(lake)
    assert not lake.source(LEADS).exists() and not Path(lake.path("curated")).exists()
