"""Legacy ``src_<feed>`` tables, which store timestamps and revenue as strings.

There are two layouts: partitioned by a single date column in database ``default``, and
unpartitioned in database ``flat``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadlake.feeds import FEEDS, Feed
from leadlake.functions.parsing import format_timestamp, parse_date_prefix, parse
from leadlake.functions.schemas import to_schema
from leadlake.lake import Lake
from leadlake.session import run_concurrently
from leadlake.sources import catalog
from leadlake.sources.csv_files import read_delimited
from leadlake.sources.tables import Table, TableSpec, WriteResult

# The only non-string columns in the legacy tables.
TYPED_COLUMNS = {"dt": "date", "spend": "double"}


def dated_table(lake: Lake, feed: Feed) -> Table:
    """Return the feed's legacy table partitioned by ``dt``."""
    columns = [*(name for name in feed.fields if name != "dt"), "dt"]
    return lake.table(TableSpec(f"default.src_{feed.name}", _schema(columns), ("dt",)))


def flat_table(lake: Lake, feed: Feed) -> Table:
    """Return the feed's unpartitioned legacy table."""
    return lake.table(TableSpec(f"flat.src_{feed.name}", _schema(feed.fields)))


def to_dated_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Derive ``dt`` from the event time's date prefix and cast spend to double."""
    dated_df = raw_df.withColumn("dt", parse_date_prefix(col(feed.event_time)))
    if "spend" not in feed.fields:
        return dated_df
    return dated_df.withColumn("spend", parse(col("spend"), "double"))


def build_dated_tables(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> dict[str, int]:
    """Load the landing files as plain delimited text, overwriting the date partitions they cover.

    Returns the rows written per table.
    """

    def build_table(feed: Feed) -> tuple[str, int]:
        table = dated_table(lake, feed)
        raw_df = read_delimited(lake.spark, lake.landing_folder(feed), feed)
        catalog.register_if_absent(table)
        result = table.overwrite_partitions(to_dated_rows(raw_df, feed))
        catalog.discover_partitions(table)
        return table.spec.name, result.rows

    return dict(run_concurrently(lake.spark, build_table, feeds))


def write_flat_table(lake: Lake, feed: Feed, df: DataFrame) -> WriteResult:
    """Overwrite the unpartitioned table with typed records, formatting timestamps as strings."""
    if not feed.is_daily:
        df = df.withColumn(feed.event_time, format_timestamp(col(feed.event_time)))
    return flat_table(lake, feed).overwrite(df)


def register_flat(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> None:
    """Register the unpartitioned tables, skipping any that are already in the catalog."""
    for feed in feeds:
        catalog.register_if_absent(flat_table(lake, feed))


def read_flat_table(lake: Lake, feed: Feed) -> DataFrame:
    """Read the feed's unpartitioned table through the catalog, with the event date as ``dt``."""
    df = catalog.open_table(flat_table(lake, feed))
    return (
        df
        if feed.is_daily
        else df.withColumn("dt", parse_date_prefix(col(feed.event_time)))
    )


def _schema(columns: Sequence[str]) -> str:
    return to_schema({name: TYPED_COLUMNS.get(name, "string") for name in columns})
