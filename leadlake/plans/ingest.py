"""Full and incremental ingestion of landed CSV files into the cleaned source layer."""

from __future__ import annotations

import datetime
import enum
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from leadlake.feeds import ADS_SPEND, FEEDS, Feed
from leadlake.lake import Lake
from leadlake.operators.cleaning import get_loadable_records, trim_and_drop_missing
from leadlake.operators.dedupe import get_earliest_records, event_order
from leadlake.operators.event_days import (
    DAY_PARTITIONS,
    DAY_SCHEMA,
    event_instant,
    with_event_day,
)
from leadlake.operators.merge import deduplicate_new_records
from leadlake.session import run_concurrently, working_copy
from leadlake.sources.csv_files import read_strict
from leadlake.sources.tables import Table, TableSpec, WriteResult

log = logging.getLogger(__name__)

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)

SUMMED_SPEND = TableSpec(
    "source.ads_spend_summed",
    f"{ADS_SPEND.schema}, report_count bigint, {DAY_SCHEMA}",
    DAY_PARTITIONS,
)


class LoadMode(enum.Enum):
    """How a load handles existing data."""

    FULL = "FullLoad"
    INCREMENTAL = "IncrementalLoad"

    @classmethod
    def _missing_(cls, value: object):
        modes = "|".join(mode.value for mode in cls)
        raise ValueError(f"unknown load mode {value!r}; usage: ingest [{modes}]")


@dataclass(frozen=True)
class LoadOptions:
    """Options that override the default load behavior.

    Attributes:
        in_order: Load feeds sequentially instead of concurrently.
        drop_absent_days: In a full load, overwrite the whole table, not only the days in the input.
        lookback_days: In an incremental load, also accept rows up to and including this many days
            before the high-water mark, at the cost of checking every key against the table.
        gate: Validation callback for incremental loads, run after each feed's rows are staged but
            before they are committed. If it raises, the load aborts without committing those rows.
    """

    in_order: bool = False
    drop_absent_days: bool = False
    lookback_days: int | None = None
    gate: Callable[[Feed, WriteResult], None] | None = None

    def __post_init__(self) -> None:
        if self.lookback_days is not None and self.lookback_days < 0:
            raise ValueError("a negative lookback would skip rows that are on time")


DEFAULT_LOAD_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadReport:
    """Per-feed write results and, with a lookback, counts of new records older than its window."""

    written: dict[str, WriteResult]
    too_late: dict[str, int]

    @property
    def total_rows(self) -> int:
        return sum(result.rows for result in self.written.values())

    def __str__(self) -> str:
        feed_lines = [
            f"{name}: {result.rows} rows written"
            for name, result in self.written.items()
        ]
        feed_lines += [
            f"{name}: {count} records too late" for name, count in self.too_late.items()
        ]
        return "\n".join([*feed_lines, f"total: {self.total_rows} rows written"])


def ingest(
    lake: Lake,
    mode: LoadMode | str,
    feeds: Sequence[Feed] = FEEDS,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadReport:
    """Load the feeds' landing folders into their source tables.

    ``FullLoad`` overwrites the day partitions present in the input and preserves all others.
    ``IncrementalLoad`` appends rows strictly after the high-water mark. Without a lookback it
    skips late-arriving rows, including redelivered spend for the latest day; the merges in
    :mod:`leadlake.plans.changes` never do. Both modes are safe to rerun after an interruption.
    """
    load_fn = _full_load if LoadMode(mode) is LoadMode.FULL else _incremental_load

    def load_feed(feed: Feed) -> tuple[str, WriteResult, int]:
        return feed.name, *load_fn(lake, feed, options)

    results = (
        list(map(load_feed, feeds))
        if options.in_order
        else run_concurrently(lake.spark, load_feed, feeds)
    )
    report = LoadReport(
        {name: written for name, written, _ in results},
        {name: late_count for name, _, late_count in results if late_count},
    )
    log.info("%s finished\n%s", LoadMode(mode).value, report)
    return report


def read_landed_records(lake: Lake, feed: Feed) -> DataFrame:
    """Read the well-formed records in the feed's landing folder without cleaning them."""
    return read_strict(lake.spark.read, lake.landing_folder(feed), feed)


def landed_rows(lake: Lake, feed: Feed) -> DataFrame:
    """Read the feed's landing folder and transform its records into source rows."""
    return source_rows(read_landed_records(lake, feed), feed)


def source_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Clean records, keep the earliest timestamped record per key and add the date columns."""
    return with_event_day(
        get_earliest_records(get_loadable_records(records, feed), feed), feed
    )


def stage_new_rows(
    records: DataFrame, table: Table, feed: Feed, lookback_days: int | None = None
) -> tuple[Staged, int]:
    """Stage the rows for an incremental load and count new records older than the lookback window.

    Records before the load window are never written, so their payload columns are nulled and only
    their keys and event times are shuffled. Without a lookback, they are assumed to be stored
    already and suppress later duplicates of their key. With a lookback, keys are checked against
    the table, and duplicates inside the window take precedence.
    """
    watermark = high_water_mark(table, feed)
    if watermark is None:
        return table.stage(source_rows(records, feed)), 0
    if lookback_days is None:
        in_window = event_instant(feed) > lit(watermark)
    else:
        in_window = event_instant(feed) >= lit(
            watermark - datetime.timedelta(days=lookback_days)
        )
    payload_cols = set(feed.fields) - {*feed.key, feed.event_time}
    pruned = get_loadable_records(records, feed).withColumns(
        {name: when(in_window, col(name)) for name in payload_cols}
    )
    if lookback_days is None:
        return (
            table.stage(
                with_event_day(
                    get_earliest_records(pruned, feed).filter(in_window), feed
                )
            ),
            0,
        )
    order_by = [in_window.desc(), *event_order(feed)]
    with working_copy(
        deduplicate_new_records(pruned, table.read(), feed.key, order_by)
    ) as new_records:
        staged = table.stage(with_event_day(new_records.filter(in_window), feed))
        return staged, new_records.filter(~in_window).count()


def high_water_mark(table: Table, feed: Feed) -> datetime.datetime | None:
    """Return the latest stored event time, or None for a missing or empty table.

    Only the latest day partition is read, so the cost does not grow with the table's history. An
    unreadable table raises an error, because treating it as empty would load all the data again.
    """
    table.finish_writes()
    for folder in _list_day_partitions_desc(table, table.path, DAY_PARTITIONS):
        partition_rows = table.spark.read.schema(feed.schema).parquet(folder)
        (max_micros,) = partition_rows.select(
            F.max(unix_micros(event_instant(feed)))
        ).first()
        if max_micros is not None:
            return EPOCH + datetime.timedelta(microseconds=max_micros)
    return None


def load_summed_spend(lake: Lake, ads_spend: DataFrame) -> Table:
    """Load spend by summing reports per campaign and day instead of deduplicating them.

    This suits platforms that report in increments rather than restating the day's total.
    """
    summed = (
        trim_and_drop_missing(ads_spend, "dt")
        .groupBy(*ADS_SPEND.key)
        .agg(F.sum("spend").alias("spend"), F.count("*").alias("report_count"))
    )
    table = lake.table(SUMMED_SPEND)
    table.overwrite_partitions(with_event_day(summed, ADS_SPEND))
    return table


def _full_load(lake: Lake, feed: Feed, options: LoadOptions) -> tuple[WriteResult, int]:
    table = lake.source(feed)
    write_fn = (
        table.overwrite if options.drop_absent_days else table.overwrite_partitions
    )
    return write_fn(landed_rows(lake, feed)), 0


def _incremental_load(
    lake: Lake, feed: Feed, options: LoadOptions
) -> tuple[WriteResult, int]:
    table = lake.source(feed)
    records = read_landed_records(lake, feed)
    staged, late_count = stage_new_rows(records, table, feed, options.lookback_days)
    if options.gate:
        options.gate(feed, staged.written)
    return table.take_in(staged), late_count


def _list_day_partitions_desc(
    table: Table, folder: str, partition_cols: Sequence[str]
) -> Iterator[str]:
    if not partition_cols:
        yield folder
        return
    values = (
        name.removeprefix(f"{partition_cols[0]}=") for name in table.files.names(folder)
    )
    for value in sorted(filter(str.isdigit, values), key=int, reverse=True):
        yield from _list_day_partitions_desc(
            table, f"{folder}/{partition_cols[0]}={value}", partition_cols[1:]
        )
