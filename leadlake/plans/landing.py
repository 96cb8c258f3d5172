"""Landing tables and the raw source layer built directly from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadlake.feeds import FEEDS, Feed
from leadlake.functions.parsing import parse_leniently
from leadlake.functions.schemas import to_schema
from leadlake.lake import Lake
from leadlake.operators.event_days import with_event_day
from leadlake.session import run_concurrently
from leadlake.sources import catalog
from leadlake.sources.csv_files import (
    DELIMITED_OPTIONS,
    MULTILINE_OPTIONS,
    QUOTED_CSV_OPTIONS,
    read_quoted,
    text_schema,
)
from leadlake.sources.tables import Table, TableSpec


def landing_name(feed: Feed) -> str:
    return f"landing.{feed.name}"


def register_landing(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> None:
    """Register each landing directory as an external CSV table with string columns."""
    for feed in feeds:
        spec = TableSpec(landing_name(feed), text_schema(feed))
        table = Table(lake.spark, spec, lake.landing_folder(feed))
        catalog.declare(table, "csv", QUOTED_CSV_OPTIONS | MULTILINE_OPTIONS)


def delimited_table(lake: Lake, feed: Feed) -> Table:
    """Return ``landing.<feed>_csv``, split on every comma. All columns except spend are strings."""
    types = {name: "double" if name == "spend" else "string" for name in feed.fields}
    spec = TableSpec(f"{landing_name(feed)}_csv", to_schema(types))
    return Table(lake.spark, spec, lake.landing_folder(feed))


def register_delimited(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> None:
    """Register the plain delimited tables, skipping any that are already in the catalog."""
    for feed in feeds:
        table = delimited_table(lake, feed)
        catalog.register_if_absent(table, "csv", DELIMITED_OPTIONS | MULTILINE_OPTIONS)


def to_raw_source_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast strings to the feed's types and add event date columns. Invalid values become null."""
    typed_cols = [
        parse_leniently(col(name), dtype).alias(name)
        for name, dtype in feed.types.items()
    ]
    return with_event_day(raw_df.select(*typed_cols), feed)


def build_raw_source(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> dict[str, int]:
    """Overwrite ``source.<feed>_pq`` with all landed records.

    Duplicates and records without an event time are kept. Returns the rows written per table.
    """

    def build_table(feed: Feed) -> tuple[str, int]:
        table = lake.raw_source(feed)
        raw_df = read_quoted(lake.spark, lake.landing_folder(feed), feed)
        return (
            table.spec.name,
            catalog.publish(table, to_raw_source_rows(raw_df, feed)).rows,
        )

    return dict(run_concurrently(lake.spark, build_table, feeds))
