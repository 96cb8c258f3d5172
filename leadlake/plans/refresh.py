"""Incremental refresh that propagates changed source partitions to the KPI tables.

Each derived table has a manifest of the upstream files it was built from, by partition. Writes
always produce new file names, so comparing the manifest with the current files identifies the
partitions changed by a load, merge or purge, and the files appended to them. Partitions are marked
unknown in the manifest while being written, so rerunning an interrupted refresh rebuilds them.
"""

from __future__ import annotations

import datetime
import json
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from leadlake.functions.frames import union_by_name
from leadlake.lake import Lake
from leadlake.plans import consumption, curated
from leadlake.session import run_concurrently
from leadlake.sources import catalog
from leadlake.sources.tables import NULL_PARTITION, Table, TableSpec, WriteResult

MANIFEST_FILE = "_built_from_files.json"

# Maps each partition to its file names, or to None if they are unknown.
PartitionFiles = dict[str, list[str] | None]


def refresh_curated(
    lake: Lake, specs: Sequence[TableSpec] = curated.CURATED_TABLES
) -> dict[str, int]:
    """Refresh curated tables from the stored source layer; return the rows written per table."""

    def refresh_table(spec: TableSpec) -> tuple[str, int]:
        feed, transform = curated.DERIVATIONS[spec]
        result = refresh(
            lake.table(spec), lake.source(feed), transform, row_by_row=bool(spec.day)
        )
        return spec.name, result.rows

    return dict(run_concurrently(lake.spark, refresh_table, specs))


def refresh_consumption(lake: Lake) -> dict[str, int]:
    """Refresh all consumption tables from the curated layer; return the rows written per table."""

    def refresh_table(spec: TableSpec) -> tuple[str, int]:
        upstream, transform = consumption.DERIVATIONS[spec]
        reaggregate = consumption.INCREMENTAL_AGGREGATIONS.get(spec)
        return (
            spec.name,
            refresh(
                lake.table(spec), lake.table(upstream), transform, add_up=reaggregate
            ).rows,
        )

    return dict(run_concurrently(lake.spark, refresh_table, consumption.DERIVATIONS))


def refresh(
    target: Table,
    upstream: Table,
    transform: Callable[[DataFrame], DataFrame],
    row_by_row: bool = False,
    add_up: Callable[[DataFrame], DataFrame] | None = None,
) -> WriteResult:
    """Refresh ``target`` by applying ``transform`` to ``upstream``, and register it in the catalog.

    Fact tables are partitioned by date, and only changed partitions are read and written. Dimension
    tables are fully rebuilt on any change. With either option below, partitions with append-only
    changes are updated from just the new files.

    Args:
        row_by_row: Whether ``transform`` only filters and projects. If so, its output stays
            clustered by date, as in the upstream files, and is written without a shuffle.
        add_up: Merges the partial aggregates that ``transform`` produces for the same date.
    """
    target = target.by_day()
    target.finish_writes()
    current = _list_partition_files(upstream)
    manifest = _read_manifest(target)
    previous = manifest or {}
    changed = {
        name
        for name in current | previous
        if current.get(name, []) != previous.get(name, [])
    }
    if manifest is not None and not changed:
        result = WriteResult()
    elif manifest is None or "" in changed or not target.spec.day:
        result = target.overwrite(transform(upstream.require()), arranged=row_by_row)
    else:
        appended = (
            _find_appended_files(current, manifest) if row_by_row or add_up else {}
        )
        _write_manifest(target, manifest | dict.fromkeys(changed))
        if row_by_row:
            result = _refresh_rows(
                target, upstream, transform, changed - appended.keys(), appended
            )
        else:
            result = _refresh_aggregates(
                target, upstream, transform, add_up, changed - appended.keys(), appended
            )
    _write_manifest(target, current)
    catalog.declare(target)
    return result


def _refresh_rows(
    target: Table,
    upstream: Table,
    transform: Callable,
    rewritten: set[str],
    appended: PartitionFiles,
) -> WriteResult:
    """Overwrite partitions that were rewritten upstream, and append the rows from new files."""
    result = WriteResult()
    if rewritten:
        df = transform(upstream.read_partitions(rewritten))
        result += target.overwrite_partitions(
            df, _to_fact_partitions(target, rewritten), arranged=True
        )
    if appended:
        result += target.take_in(
            target.stage(transform(upstream.read_files(appended)), arranged=True)
        )
    return result


def _refresh_aggregates(
    target: Table,
    upstream: Table,
    transform: Callable,
    add_up: Callable | None,
    rewritten: set[str],
    appended: PartitionFiles,
) -> WriteResult:
    """Recompute partitions rewritten upstream, and merge new files into the existing aggregates."""
    totals_df = transform(
        union_by_name(
            [upstream.read_partitions(rewritten), upstream.read_files(appended)]
        )
    )
    if appended:
        totals_df = add_up(
            union_by_name(
                [
                    totals_df,
                    target.read_partitions(_to_fact_partitions(target, appended)),
                ]
            )
        )
    return target.overwrite_partitions(
        totals_df, _to_fact_partitions(target, {*rewritten, *appended})
    )


def _list_partition_files(table: Table) -> PartitionFiles:
    """Return sorted file names by partition. An unpartitioned table has the single key ''."""
    partition_files = defaultdict(list)
    for path in sorted(table.require().inputFiles()):
        *partition_dirs, file_name = path.split("/")[
            -1 - len(table.spec.partition_by) :
        ]
        partition_files["/".join(partition_dirs)].append(unquote(file_name))
    return dict(partition_files)


def _find_appended_files(
    current: PartitionFiles, manifest: PartitionFiles
) -> PartitionFiles:
    """Return the new files in each partition that still has every file listed in the manifest."""
    appended = {}
    for partition, file_names in current.items():
        known_files = manifest.get(partition, [])
        if known_files is not None and set(known_files) < set(file_names):
            appended[partition] = sorted(set(file_names) - set(known_files))
    return appended


def _write_manifest(table: Table, manifest: PartitionFiles) -> None:
    table.files.write_note(f"{table.path}/{MANIFEST_FILE}", json.dumps(manifest))


def _read_manifest(table: Table) -> PartitionFiles | None:
    """Return the table's manifest, or None if it is missing or partially written."""
    try:
        return json.loads(table.files.read_note(f"{table.path}/{MANIFEST_FILE}") or "")
    except json.JSONDecodeError:
        return None


def _to_fact_partitions(fact: Table, partitions: Collection[str]) -> list[str]:
    """Map upstream partitions to the corresponding fact table partitions."""
    return [
        f"{fact.spec.day}={_parse_partition_date(partition)}"
        for partition in partitions
    ]


def _parse_partition_date(partition: str) -> str:
    """Extract the date from a single-date or year/month/day partition path."""
    values = [segment.partition("=")[2] for segment in partition.split("/")]
    if len(values) == 1 or NULL_PARTITION in values:
        return values[0]
    return datetime.date(*map(int, values)).isoformat()
