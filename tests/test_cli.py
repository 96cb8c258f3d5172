"""End-to-end CLI tests, from landing file ingestion to report export."""

from __future__ import annotations

from pathlib import Path

import pytest

from leadlake import ADS_SPEND, APPOINTMENTS, LEADS, MESSAGES
from leadlake.cli import main
from leadlake.jobs.registry import discover_jobs
from leadlake.plans import report
from leadlake.plans.consumption import FACT_DAILY_BOOKINGS
from leadlake.streaming.messages import TAGGED_MESSAGES
from tests.comparison import assert_rows
from tests.made_up import parse_utc, write_landing_csv, write_inbox_rows


@pytest.fixture
def command(lake, capsys):
    write_landing_csv(lake, LEADS, "a.csv", *["L1,2026-01-01T09:00:00Z,SMS,,brand"] * 2)
    write_landing_csv(
        lake, MESSAGES, "a.csv", "m1,L1,sms,2026-01-01T09:05:00Z,lead", "broken"
    )
    write_landing_csv(
        lake, APPOINTMENTS, "a.csv", "B1,L1,2026-01-02T10:00:00Z,done,cut,30"
    )
    write_landing_csv(lake, ADS_SPEND, "a.csv", "brand,2026-01-01,12.5")

    def run_cli(*arguments: str) -> str:
        main([*arguments, "--root", lake.root], lake.spark)
        return capsys.readouterr().out

    return run_cli


def read_export(lake) -> str:
    (path,) = Path(report.export_folder(lake)).glob("*.csv")
    return path.read_text()


@pytest.mark.parametrize(
    "arguments", [[], ["ingest", "Everything", "--root", "x"], ["ingest"]]
)
def test_invalid_arguments_exit_with_usage(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_cleaned_pipeline_runs_end_to_end(lake, command):
    assert "total: 4 rows written" in command("ingest", "FullLoad")
    incremental_output = command("all", "IncrementalLoad")
    assert "consumption.fact_daily_bookings: 1 rows" in incremental_output
    assert command("all", "FullLoad") == incremental_output
    assert "messages: 1 files before, 1 after" in command("compact")
    command("report")
    assert read_export(lake) == "2026-01-01,brand,12.5,1,1\n"


def test_raw_and_legacy_pipelines_keep_duplicates(lake, command):
    command("raw-source")
    assert "curated.f_interactions: 2 rows" in command("curated", "--source", "raw")
    assert "consumption.fact_daily_spend: 1 rows" in command("consumption")
    command("legacy")
    command("report", "--source", "legacy")
    assert read_export(lake) == "2026-01-01,brand,12.5,2,1\n"
    write_landing_csv(lake, ADS_SPEND, "a.csv", "brand,2026-01-01,n/a")
    command("legacy")
    command("report", "--source", "legacy", "--null-text", "NULL")
    assert read_export(lake) == "2026-01-01,brand,NULL,2,1\n"


def test_stale_layers_are_reported_and_can_be_queried(lake, command):
    command("all", "FullLoad")
    assert "agree" in command("reconcile")
    write_landing_csv(
        lake, APPOINTMENTS, "b.csv", "B2,L1,2026-01-01T10:00:00Z,done,cut,5"
    )
    assert "total: 1 rows" in command(
        "ingest", "IncrementalLoad", "--lookback-days", "3"
    )
    with pytest.raises(SystemExit, match="differ on:\nappointments 2026-01-01$"):
        command("reconcile")
    assert {"landing.leads", "curated.f_bookings"} <= set(command("register").split())
    assert "30.0" in command(
        "sql", "SELECT total_revenue FROM consumption.fact_daily_bookings"
    )


def test_stale_spend_kpi_is_detected_and_refreshed(lake, command):
    command("all", "FullLoad")
    write_landing_csv(lake, ADS_SPEND, "b.csv", "brand,2026-01-02,100")
    command("ingest", "IncrementalLoad")
    with pytest.raises(SystemExit, match="differ on:\nads_spend 2026-01-02$"):
        command("reconcile")
    assert "consumption.fact_daily_spend: 2 rows" in command("all", "IncrementalLoad")


def test_merge_propagates_to_kpis(lake, command):
    command("all", "FullLoad")
    booked_at = parse_utc("2026-01-02T10:00")
    write_inbox_rows(
        lake,
        APPOINTMENTS,
        "a",
        [("B1", "L1", booked_at, "done", "cut", 99.0, booked_at)],
    )
    command("merge", "appointments", lake.inbox_folder(APPOINTMENTS))
    command("curated")
    command("consumption")
    assert_rows(lake.table(FACT_DAILY_BOOKINGS).read(), [(booked_at.date(), 1, 99.0)])


def test_typed_deliveries_are_merged_and_streamed(lake, command):
    sent_at = parse_utc("2026-01-05")
    write_inbox_rows(
        lake, MESSAGES, "a", [("m2", "L1", "sms", sent_at, "lead", sent_at)]
    )
    merge_outputs = [
        command("merge", "messages", lake.inbox_folder(MESSAGES)) for _ in range(2)
    ]
    assert "1 rows written" in merge_outputs[0] and "0 rows written" in merge_outputs[1]
    command("ingest", "FullLoad")
    command("stream", "tagged-messages")
    assert "brand" in command("sql", "SELECT campaign FROM live.tagged_messages")
    assert_rows(
        lake.table(TAGGED_MESSAGES).read().select("msg_id", "campaign"),
        [("m2", "brand")],
    )


def test_jobs_are_listed_and_run(spark, small_archive, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    output_path = str(tmp_path / "result")
    main(
        [
            "job",
            "hourly_message_load",
            "--archive",
            small_archive,
            "--output",
            output_path,
        ],
        spark,
    )
    assert spark.read.parquet(output_path).count() == 168
