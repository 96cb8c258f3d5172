"""Archive of all historical feed deliveries and their landing timestamps.

An archive is a directory with two Parquet tables per feed. ``<feed>.parquet`` holds the typed
deliveries, and ``<feed>_csv.parquet`` holds the CSV deliveries as one row per line of each file.
Restoring them into a lake, in full or period by period, allows any load to be replayed.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, FEEDS, LEADS, MESSAGES, Feed
from leadlake.functions.dates import utc_date, utc_midnight
from leadlake.functions.frames import union_by_name
from leadlake.lake import Lake
from leadlake.session import run_concurrently
from leadlake.sources.files import FileSystem

LINES_SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp"
HEADER_LINE_NO = 1


def delivery_schema(feed: Feed) -> str:
    """Return the DDL schema of a feed's typed deliveries."""
    return f"{feed.schema}, landed_at timestamp"


@dataclass(frozen=True)
class Period:
    """A half-open range ``[since, before)`` of UTC landing dates. None means unbounded."""

    since: datetime.date | None = None
    before: datetime.date | None = None

    def holds(self, landed_at: Column) -> Column:
        in_period = lit(True)
        if self.since:
            in_period &= landed_at >= utc_midnight(self.since)
        if self.before:
            in_period &= landed_at < utc_midnight(self.before)
        return in_period


ALL_TIME = Period()


@dataclass(frozen=True)
class Archive:
    """Read-only access to the archive in ``folder``."""

    spark: SparkSession
    folder: str

    def rows(self, feed: Feed, landed: Period = ALL_TIME) -> DataFrame:
        """Read a feed's typed deliveries without cleaning them."""
        return self._read(feed.name, delivery_schema(feed), landed)

    def lines(self, feed: Feed, landed: Period = ALL_TIME) -> DataFrame:
        """Read the lines of a feed's CSV deliveries, including headers."""
        return self._read(f"{feed.name}_csv", LINES_SCHEMA, landed)

    @property
    def leads(self) -> DataFrame:
        return self.rows(LEADS)

    @property
    def messages(self) -> DataFrame:
        return self.rows(MESSAGES)

    @property
    def appointments(self) -> DataFrame:
        return self.rows(APPOINTMENTS)

    @property
    def ads_spend(self) -> DataFrame:
        return self.rows(ADS_SPEND)

    def calendar_periods(self, feeds: Sequence[Feed], unit: str) -> list[Period]:
        """Return one period per ``week`` or ``month`` with typed deliveries, oldest first."""
        start = trunc(utc_date("landed_at"), unit).alias("start")
        starts_df = union_by_name(
            self.rows(feed).select(start) for feed in feeds
        ).distinct()
        dates = sorted(day for (day,) in starts_df.collect())
        return [
            Period(since, before) for since, before in zip(dates, [*dates[1:], None])
        ]

    def restore_landing(
        self, lake: Lake, feeds: Sequence[Feed] = FEEDS, landed: Period = ALL_TIME
    ) -> None:
        """Append a period's CSV deliveries to the lake's landing directories.

        No load depends on file boundaries or line order, so each task writes its input lines with
        its own header. This avoids a shuffle regardless of delivery size.
        """

        def restore_feed(feed: Feed) -> None:
            data_lines_df = self.lines(feed, landed).filter(
                col("line_no") != HEADER_LINE_NO
            )
            _write_lines(
                data_lines_df, ",".join(feed.fields), lake.landing_folder(feed)
            )

        run_concurrently(self.spark, restore_feed, feeds)

    def restore_inbox(
        self, lake: Lake, feeds: Sequence[Feed] = FEEDS, landed: Period = ALL_TIME
    ) -> None:
        """Append a period's typed deliveries to the lake's inbox."""

        def restore_feed(feed: Feed) -> None:
            self.rows(feed, landed).write.mode("append").parquet(
                lake.inbox_folder(feed)
            )

        run_concurrently(self.spark, restore_feed, feeds)

    def play_inbox(self, lake: Lake, feed: Feed, unit: str) -> Iterator[str]:
        """Replay a feed's typed deliveries into the inbox, one ``week`` or ``month`` at a time.

        The archive is read once for all periods. Files are staged next to the inbox and moved in
        oldest period first. Each iteration yields the period's start date.
        """
        inbox = lake.inbox_folder(feed)
        staging = lake.path("inbox", f"_waiting-{uuid.uuid4().hex}")
        fs = FileSystem(self.spark, inbox)
        df = self.rows(feed).withColumn("start", trunc(utc_date("landed_at"), unit))
        try:
            df.filter("start IS NOT NULL").write.partitionBy("start").parquet(staging)
            fs.make_folder(inbox)
            for partition in fs.names(staging):
                start_date = partition.removeprefix("start=")
                # A task reuses file names across partitions, so prefix them to avoid collisions.
                for name in fs.names(f"{staging}/{partition}"):
                    fs.rename(
                        f"{staging}/{partition}/{name}", f"{inbox}/{start_date}-{name}"
                    )
                yield start_date
        finally:
            fs.remove_own(staging)

    def _read(self, name: str, schema: str, landed: Period) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        return df if landed == ALL_TIME else df.filter(landed.holds(col("landed_at")))


def split_into_periods(
    deliveries: Sequence[DataFrame], max_periods: int
) -> list[Period]:
    """Split the timeline into up to ``max_periods`` periods with similar landing date counts."""
    dates_df = union_by_name(
        df.select(utc_date("landed_at").alias("day")) for df in deliveries
    )
    dates = sorted(day for (day,) in dates_df.distinct().collect())
    split_indices = sorted(
        {len(dates) * i // max_periods for i in range(max_periods)} - {0}
    )
    bounds = [dates[index] for index in split_indices]
    return [
        Period(since, before) for since, before in zip([None, *bounds], [*bounds, None])
    ]


def _write_lines(lines_df: DataFrame, header: str, folder: str) -> None:
    # Write lines verbatim by using one column, no quoting, and separator and comment characters
    # that never occur in a line. Only empty lines are dropped, and every reader skips those anyway.
    (
        lines_df.select(col("line").alias(header))
        .write.mode("append")
        .options(
            header=True,
            sep="\n",
            comment="\r",
            quote="",
            emptyValue="",
            escapeQuotes=False,
        )
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(folder)
    )
