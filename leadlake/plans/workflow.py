"""Workflow orchestration: build the layers in dependency order.

A failing stage raises, so downstream stages do not run. Layers exchange data only through stored
tables and every stage is idempotent, so a failed workflow can simply be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from leadlake.feeds import FEEDS, Feed
from leadlake.lake import Lake
from leadlake.plans import changes, consumption, curated, refresh
from leadlake.plans.ingest import DEFAULT_LOAD_OPTIONS, LoadMode, LoadOptions, ingest
from leadlake.session import run_concurrently
from leadlake.sources import catalog

log = logging.getLogger(__name__)


def register_source(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> None:
    """Register each loaded feed as ``source.<feed>_src``, including all its partitions."""
    run_concurrently(lake.spark, catalog.declare, map(lake.source, feeds))


def discover_source_days(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> None:
    """Discover date partitions added since the source tables were registered."""
    run_concurrently(lake.spark, catalog.discover_partitions, map(lake.source, feeds))


def check_source(lake: Lake) -> dict[str, int]:
    """Check that the source tables are registered and queryable, and return their row counts."""
    return catalog.check_tables(lake.spark, [lake.source(feed) for feed in FEEDS])


def load_and_register(
    lake: Lake,
    mode: LoadMode | str = LoadMode.FULL,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> dict[str, int]:
    """Load, register and check the source layer; return the row count of each table."""
    ingest(lake, mode, FEEDS, options)
    register_source(lake)
    return check_source(lake)


def run_all_layers(
    lake: Lake,
    mode: LoadMode | str = LoadMode.FULL,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    by_day: bool = True,
) -> dict[str, int]:
    """Run the pipeline from landing files to KPI tables; return each table's verified row count.

    Args:
        by_day: Partition fact tables by date and rewrite only changed partitions. If the lake is
            always fully rebuilt, unpartitioned tables are faster.
    """
    counts = load_and_register(lake, mode, options)
    kpi_specs = [
        spec
        for spec in consumption.DERIVATIONS
        if by_day or spec in consumption.CONSUMPTION_TABLES or lake.table(spec).exists()
    ]
    if by_day:
        refresh_layers(lake)
        counts |= catalog.check_tables(
            lake.spark, [*map(lake.table, curated.CURATED_TABLES)]
        )
    else:
        counts |= curated.build_curated(lake)
        consumption.build_consumption(lake, specs=kpi_specs)
    counts |= catalog.check_tables(lake.spark, [*map(lake.table, kpi_specs)])
    log.info("all layers built: %s", counts)
    return counts


def apply_changes(lake: Lake, updates: Mapping[Feed, DataFrame]) -> dict[str, int]:
    """Upsert typed records into the source layer and refresh the affected downstream partitions."""
    run_concurrently(
        lake.spark,
        lambda feed: changes.merge_records(lake, feed, updates[feed]),
        updates,
    )
    register_source(lake)
    return refresh_layers(lake)


def refresh_layers(lake: Lake) -> dict[str, int]:
    """Refresh the curated layer, then the consumption layer; return the rows written per table."""
    return refresh.refresh_curated(lake) | refresh.refresh_consumption(lake)
