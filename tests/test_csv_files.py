"""Tests for the three landing CSV readers and CSV export. Data is synthetic and often malformed."""

from __future__ import annotations

import csv
import datetime
from collections import Counter
from pathlib import Path

from leadlake import ADS_SPEND, APPOINTMENTS, MESSAGES
from leadlake.plans import landing
from leadlake.sources import csv_files
from leadlake.sources.archive import Archive
from tests.comparison import assert_rows, get_physical_plan
from tests.made_up import (
    parse_utc,
    create_df,
    write_landing_csv,
    generate_edge_case_tables,
)
from tests.thresholds import disable_partition_coalescing

EXPECTED_ERROR_BY_LINE = {
    "b1,l1,2025-10-01T08:00:00Z,done,cut,10.5": None,
    '"b2","l,""2""",2025-10-01T23:59:59Z,"",cut,-3': None,
    " b3 , ,,done,cut,": None,
    "b4,l1,2025-10-01T09:00:00Z,done,cut,abc": "bad_number",
    "b5,l1,2025-10-01T09:00:00Z,done,cut,12d": "bad_number",
    "b6,l1,2025-10-01 09:00:00,done,cut,3": "bad_time",
    "b7,l1,2025-02-29T09:00:00Z,done,cut,n/a": "bad_time",
    "b8,l1,2025-10-01T24:00:00Z,done,cut,3": "bad_time",
    "b9,l1,2025-10-01T09:00:00Z,done": "field_count",
    "b10,l1,2025-10-01T09:00:00Z,done,cut,3,": "field_count",
    ",".join(APPOINTMENTS.fields): "bad_time",
}


def read_strict(lake):
    write_landing_csv(lake, APPOINTMENTS, "a.csv", *EXPECTED_ERROR_BY_LINE, "")
    return csv_files.read_strict(
        lake.spark.read, lake.landing_folder(APPOINTMENTS), APPOINTMENTS
    )


def test_strict_reader_keeps_only_well_formed_records(lake):
    expected = [
        ("b1", "l1", parse_utc("2025-10-01T08:00"), "done", "cut", 10.5),
        ("b2", 'l,"2"', parse_utc("2025-10-01T23:59:59"), None, "cut", -3.0),
        (" b3 ", " ", None, "done", "cut", None),
    ]
    assert_rows(read_strict(lake), expected)


def test_strict_reader_drops_malformed_lines_when_all_columns_are_pruned(lake):
    assert read_strict(lake).count() == 3


def test_validation_reports_reason_for_each_rejected_line(spark):
    lines_df = create_df(
        spark, [[line] for line in EXPECTED_ERROR_BY_LINE], "line string"
    )
    validated_df = csv_files.validate_lines(lines_df, APPOINTMENTS)
    assert_rows(
        validated_df.select("line", "fault"), list(EXPECTED_ERROR_BY_LINE.items())
    )


def test_lenient_readers_pad_missing_fields_and_drop_extra_fields(lake):
    write_landing_csv(lake, ADS_SPEND, "a.csv", '"a,b",2025-10-01,1', "c", "d,,2,more")
    write_landing_csv(lake, ADS_SPEND, "notes.txt", "not,a,delivery")
    folder = lake.landing_folder(ADS_SPEND)
    common_rows = [("c", None, None), ("d", None, "2")]
    quoted_df = csv_files.read_quoted(lake.spark, folder, ADS_SPEND)
    delimited_df = csv_files.read_delimited(lake.spark, folder, ADS_SPEND)
    assert_rows(quoted_df, [("a,b", "2025-10-01", "1"), *common_rows])
    assert_rows(delimited_df, [('"a', 'b"', "2025-10-01"), *common_rows])


def test_restored_files_contain_archived_lines(lake, odd_archive):
    Archive(lake.spark, odd_archive).restore_landing(lake, [MESSAGES])
    files = Path(lake.landing_folder(MESSAGES)).glob("*.csv")
    restored = [
        line for path in files for line in path.read_text("utf-8").split("\n")[1:]
    ]
    archived = [
        line
        for _, line_no, line, _ in generate_edge_case_tables()["messages_csv"]
        if line_no > 1
    ]
    assert " " in archived and Counter(filter(None, restored)) == Counter(
        filter(None, archived)
    )


def test_readers_and_tables_preserve_whitespace_only_lines(lake):
    header = ",".join(ADS_SPEND.fields)
    write_landing_csv(
        lake, ADS_SPEND, "a.csv", "  ", "a,2025-10-01,1", "", header, "\t"
    )
    landing.register_landing(lake)
    landing.register_delimited(lake)
    readers = (csv_files.read_quoted, csv_files.read_delimited)
    dfs = [
        read(lake.spark, lake.landing_folder(ADS_SPEND), ADS_SPEND) for read in readers
    ]
    dfs += map(lake.spark.table, ["landing.ads_spend", "landing.ads_spend_csv"])
    expected = [("  ", None), ("a", "2025-10-01"), ("campaign", "dt"), ("\t", None)]
    for df in dfs:
        assert df.count() == len(expected)
        assert_rows(df.select("campaign", "dt"), expected)


def test_export_writes_single_sorted_file_that_round_trips(spark, tmp_path):
    first = datetime.date(2025, 12, 31)
    second = datetime.date(2026, 1, 1)
    sorted_rows = [
        (None, "z"),
        (first, None),
        (first, ""),
        (first, " a "),
        (second, 'a,"b"'),
    ]
    df = create_df(
        spark, reversed(sorted_rows), "dt date, campaign string"
    ).repartition(3)
    csv_files.export(df.limit(1), str(tmp_path / "out"), ["dt"])
    csv_files.export(df, str(tmp_path / "out"), ["dt", "campaign"], null_text="\\N")
    (path,) = (tmp_path / "out").glob("*.csv")
    expected = [
        ["\\N" if value is None else str(value) for value in row] for row in sorted_rows
    ]
    assert list(csv.reader(path.read_text("utf-8").splitlines())) == expected


def export_and_read_numbers(spark, folder: Path, single_file: bool) -> list[list[int]]:
    with disable_partition_coalescing(spark):
        csv_files.export(
            spark.range(100).repartition(4), str(folder), ["id"], single_file
        )
    return [
        list(map(int, path.read_text().split()))
        for path in sorted(folder.glob("*.csv"))
    ]


def test_multi_file_export_is_sorted_by_file_name(spark, tmp_path):
    parts = export_and_read_numbers(spark, tmp_path / "out", single_file=False)
    assert len(parts) > 1 and sum(parts, []) == list(range(100))


def test_single_file_export_is_sorted_across_partitions_and_blocks(
    spark, tmp_path, monkeypatch
):
    plans, text_blocks = [], csv_files.text_blocks

    def capture_plan(*args):
        plans.append(get_physical_plan(blocks := text_blocks(*args)))
        return blocks

    monkeypatch.setattr(csv_files, "LINES_PER_EXPORT_BLOCK", 5)
    monkeypatch.setattr(csv_files, "text_blocks", capture_plan)
    assert export_and_read_numbers(spark, tmp_path / "out", single_file=True) == [
        list(range(100))
    ]
    assert "rangepartitioning" in plans[0] and "SinglePartition" not in plans[0]
