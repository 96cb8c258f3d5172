"""Table discovery and catalog registration, so a new session can query stored tables by name."""

from __future__ import annotations

from leadlake.analytics import attribution, bookings, sketches
from leadlake.feeds import FEEDS
from leadlake.lake import Lake
from leadlake.models import revenue, segments
from leadlake.plans import (
    changes,
    consumption,
    curated,
    ingest,
    landing,
    legacy,
    report,
)
from leadlake.quality import lines
from leadlake.session import run_concurrently
from leadlake.sources import catalog
from leadlake.sources.tables import Table, TableSpec
from leadlake.streaming import kpis, leads, messages

LAYER_MODULES = (ingest, changes, curated, consumption, report, lines)
PRODUCT_MODULES = (
    attribution,
    bookings,
    sketches,
    revenue,
    segments,
    kpis,
    leads,
    messages,
)
FEED_LAYOUTS = (Lake.source, Lake.raw_source, legacy.dated_table, legacy.flat_table)


def list_stored_tables(lake: Lake) -> list[Table]:
    """Return the Parquet tables defined by the library that exist in the lake."""
    module_values = (
        value
        for module in LAYER_MODULES + PRODUCT_MODULES
        for value in vars(module).values()
    )
    specs = dict.fromkeys(
        value for value in module_values if isinstance(value, TableSpec)
    )
    feed_tables = (layout(lake, feed) for layout in FEED_LAYOUTS for feed in FEEDS)
    return [
        table for table in [*feed_tables, *map(lake.table, specs)] if table.exists()
    ]


def register_all(lake: Lake) -> list[str]:
    """Register the landing tables and all stored tables in the catalog and return their names."""
    stored_tables = list_stored_tables(lake)
    landing.register_landing(lake)
    landing.register_delimited(lake)
    run_concurrently(lake.spark, catalog.declare, stored_tables)
    tables = [*(landing.delimited_table(lake, feed) for feed in FEEDS), *stored_tables]
    return [*map(landing.landing_name, FEEDS), *(table.spec.name for table in tables)]
