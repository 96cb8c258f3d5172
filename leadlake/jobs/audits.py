"""Data quality reports over all four feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.feeds import FEEDS, Feed
from leadlake.jobs.common import union_per_feed
from leadlake.lake import Lake
from leadlake.quality import lines, records
from leadlake.sources.archive import Archive


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the CSV lines that the strict load rejects; return them with rejection reasons."""
    archive = Archive(spark, folder)
    table = lines.quarantine(
        Lake.fresh(spark), {feed: archive.lines(feed) for feed in FEEDS}
    )
    return table.read().select("feed", "file_name", "line_no", "line", "reason")


def load_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count CSV lines by outcome: header, empty, malformed, no event time, duplicate or written."""
    return union_per_feed(
        lambda feed: lines.count_lines_by_outcome(
            Archive(spark, folder).lines(feed), feed
        )
    )


def high_water_mark_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count late-arriving rows behind the high-water mark, per feed and landing date."""
    return union_per_feed(
        lambda feed: records.count_late_arrivals(
            Archive(spark, folder).rows(feed), feed
        )
    )


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feed's share of landed and of final records by days since the event.

    CSV arrivals indicate the lookback window an incremental load needs. Each record's last arrival
    indicates how long a day's KPIs keep changing.
    """
    archive = Archive(spark, folder)
    return union_per_feed(
        lambda feed: records.measure_completeness(
            archive.rows(feed), archive.lines(feed), feed
        )
    )


def missing_spend_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each campaign's spend data, with the touchpoints the daily summary omits."""
    archive = Archive(spark, folder)
    return records.find_spend_gaps(archive.ads_spend, archive.leads)


def source_branch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily row counts and amounts between the raw and cleaned source layers."""
    return union_per_feed(
        lambda feed: records.measure_cleaning_impact(
            Archive(spark, folder).rows(feed), feed
        )
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each string column for missing, padded, long and most frequent values."""
    return union_per_feed(
        lambda feed: records.profile_text_columns(
            Archive(spark, folder).rows(feed), feed
        )
    )


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate record keys, distinguishing exact duplicates from conflicting versions."""
    return union_per_feed(
        lambda feed: records.find_duplicate_keys(
            Archive(spark, folder).rows(feed), feed
        )
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan foreign keys: lead IDs and campaigns missing from the referenced feed."""
    archive = Archive(spark, folder)

    def find_orphans(feed: Feed) -> DataFrame:
        foreign_key, parent_feed = records.FOREIGN_KEYS[feed]
        return records.find_orphan_keys(
            archive.rows(feed), foreign_key, archive.rows(parent_feed)
        )

    return union_per_feed(find_orphans)
