"""Test data builders for feed deliveries. All IDs, names and malformed lines are synthetic."""

from __future__ import annotations

import datetime
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from leadlake import FEEDS, Feed, Lake
from leadlake.functions.schemas import column_types
from leadlake.sources.archive import LINES_SCHEMA, delivery_schema

UTC = datetime.timezone.utc
ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}

START_TIME = datetime.datetime(2025, 12, 1, tzinfo=UTC)
# Day and second offsets that fall exactly on, or one second from, the jobs' time boundaries.
DAY_OFFSETS = (0, 7, 19, 30, 31, 37, 38, 56)
SECOND_OFFSETS = (0, 1, 900, 901, 1_800, 3_600, 5_401, 43_200, 86_399)
DELAY_SECONDS = (0, 3_600, 86_400, 86_401, 20 * 86_400)

GUEST_LEAD_ID = "L0"
BLANK_VALUES = (None, "", "  ")
CAMPAIGNS = ("brand", "Brand", 'the "big", sale', "été", "～wide", "😀 smile", "quiet")
CHANNELS = ("sms", "SMS", "CAFÉ", "café", "app")
SERVICES = ("cut", "colour, long", "shave")
MALFORMED_VALUES = (
    "n/a",
    "2025-11-31",
    "2025-12-03 14:05:00",
    "03/11/2025",
    "$12.50",
    "12,50",
)


def parse_utc(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    types = column_types(schema)
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in types.items()]
    )
    return pa.Table.from_pylist([dict(zip(types, row)) for row in rows], arrow_schema)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_deliveries_df(
    spark: SparkSession, feed: Feed, rows: Iterable[Sequence]
) -> DataFrame:
    return create_df(spark, rows, delivery_schema(feed))


def write_landing_csv(lake: Lake, feed: Feed, name: str, *lines: str) -> None:
    """Write a CSV file with a header to the feed's landing folder."""
    path = Path(lake.landing_folder(feed), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(feed.fields), *lines, ""]), "utf-8")


def write_inbox_rows(
    lake: Lake, feed: Feed, name: str, rows: Iterable[Sequence]
) -> None:
    """Write rows to the feed's inbox as a Parquet file with the delivery schema."""
    path = Path(lake.inbox_folder(feed), f"{name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, delivery_schema(feed)), path)


def write_archive(archive_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write a Parquet archive and return its path. Omitted tables are written empty."""
    for feed in FEEDS:
        schemas = {feed.name: delivery_schema(feed), f"{feed.name}_csv": LINES_SCHEMA}
        for name, schema in schemas.items():
            pq.write_table(
                create_arrow_table(tables.get(name, []), schema),
                archive_dir / f"{name}.parquet",
            )
    return str(archive_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate tables with nulls, blanks, padding, ties, duplicates and skew (a third of rows on one key)."""
    rng = random.Random(seed)

    def maybe_corrupt(text: str) -> str | None:
        variants = (
            *BLANK_VALUES,
            f" {text} ",
            f"{text} ",
            f"\t{text}",
            f"{text}\u00a0",
        )
        return rng.choice(variants) if rng.random() < 0.15 else text

    def sample_skewed_key(prefix: str, cardinality: int) -> str | None:
        return maybe_corrupt(
            f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"
        )

    def sample_value(*choices: str) -> str | None:
        return maybe_corrupt(rng.choice(choices))

    def sample_timestamp() -> datetime.datetime:
        return START_TIME + datetime.timedelta(
            rng.choice(DAY_OFFSETS), rng.choice(SECOND_OFFSETS)
        )

    def sample_amount() -> float | None:
        return rng.choice((None, 0.0, -5.0, 10.0, 10.0, 12.25, 20.0, 20.0, 31.5, 400.0))

    def generate_events(count: int, make_row) -> list[tuple]:
        rows = []
        for _ in range(count):
            event_time = sample_timestamp()
            landed_at = event_time + datetime.timedelta(
                seconds=rng.choice(DELAY_SECONDS)
            )
            event_time = rng.choices(
                (event_time, None, parse_utc("1970-01-01")), (94, 4, 2)
            )[0]
            rows.append((*make_row(event_time), landed_at))
        return rows + rng.sample(rows, count // 10)

    def make_lead(event_time):
        return (
            sample_skewed_key("L", 60),
            event_time,
            sample_value(*CHANNELS),
            sample_value("ads", "referral"),
            sample_value(*CAMPAIGNS[:-1]),
        )

    def make_message(event_time):
        lead_id = sample_skewed_key("L", 70)
        numeric_channel = str(rng.randrange(300))
        channel = sample_value(*CHANNELS, numeric_channel)
        return (
            sample_skewed_key("m", 900),
            lead_id,
            channel,
            event_time,
            sample_value("lead", "lead", "agent", "system", "7"),
        )

    def make_booking(event_time):
        status = sample_value("booked", "done", "done", "no_show")
        return (
            sample_skewed_key("B", 120),
            sample_skewed_key("L", 70),
            event_time,
            status,
            sample_value(*SERVICES),
            sample_amount(),
        )

    def make_spend_report(campaign: str, day: int) -> tuple:
        reported_at = START_TIME + datetime.timedelta(day)
        landed_at = reported_at + datetime.timedelta(seconds=rng.choice(DELAY_SECONDS))
        return (
            maybe_corrupt(campaign),
            reported_at.date() if rng.random() < 0.97 else None,
            sample_amount(),
            landed_at,
        )

    tables = {
        "leads": generate_events(200, make_lead),
        "messages": generate_events(600, make_message),
        "appointments": generate_events(250, make_booking),
        "ads_spend": [
            make_spend_report(campaign, day)
            for campaign in CAMPAIGNS[1:]
            for day in range(18, 40)
            for _ in range(rng.choice((0, 1, 1, 1, 1, 1, 2, 3)))
        ],
    }
    csv_tables = {
        f"{feed.name}_csv": _generate_edge_case_lines(rng, feed, tables[feed.name])
        for feed in FEEDS
    }
    return tables | csv_tables


def _generate_edge_case_lines(
    rng: random.Random, feed: Feed, rows: Sequence[tuple]
) -> list[tuple]:
    def format_field(value: object) -> str:
        if isinstance(value, datetime.datetime):
            value = value.strftime("%Y-%m-%dT%H:%M:%SZ")
        text = "" if value is None else str(value)
        text = rng.choice(MALFORMED_VALUES) if rng.random() < 0.03 else text
        should_quote = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    header, lines_by_month = ",".join(feed.fields), {}
    for *values, landed_at in rows:
        fields = [format_field(value) for value in values]
        line = ",".join(fields)
        malformed_lines = (
            "",
            " ",
            header,
            f"{line},",
            f"{line},more",
            ",".join(fields[:-1]),
            "#x",
        )
        month = landed_at.replace(day=1, hour=0, minute=0, second=0)
        output_line = rng.choice(malformed_lines) if rng.random() < 0.1 else line
        lines_by_month.setdefault(month, [header]).append(output_line)
    return [
        (f"{month:%Y-%m}.csv", line_no, line, month)
        for month, lines in lines_by_month.items()
        for line_no, line in enumerate(lines, start=1)
    ]
