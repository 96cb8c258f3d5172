"""Idempotent inserts and upserts by key for partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc_nulls_last, lit

from leadlake.functions.frames import prefilter_by_keys, union_by_name, anti_join
from leadlake.operators.dedupe import first_per_key
from leadlake.sources.tables import Table, WriteResult


def deduplicate_new_records(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Return the first incoming row by ``order_by`` for each new key. Null is a valid key.

    Existing keys are included in the deduplication and always rank first, so a single shuffle
    removes both duplicates and keys that are already stored.
    """
    existing_keys = prefilter_by_keys(existing.select(*key), incoming, key).withColumn(
        "_stored", lit(True)
    )
    deduplicated = first_per_key(
        union_by_name([incoming, existing_keys]),
        key,
        [desc_nulls_last("_stored"), *order_by],
    )
    return deduplicated.filter("_stored IS NULL").drop("_stored")


def insert_new(
    table: Table, rows: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> WriteResult:
    """Append the first row by ``order_by`` for each key that is not yet in the table."""
    table.finish_writes()
    return table.append(deduplicate_new_records(rows, table.read(), key, order_by))


def replace_keys(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    within: Collection[str],
    keys: DataFrame | None = None,
) -> WriteResult:
    """Replace existing rows with ``rows`` by key, rewriting only the affected partitions.

    A key may move to another partition. ``rows`` is read several times, so it should be
    materialized with :func:`~leadlake.session.working_copy`.

    Args:
        within: The partitions that contain or will contain these keys.
        keys: The keys whose existing rows are deleted. Defaults to the keys of ``rows``.
    """
    if not table.exists():
        return table.overwrite_partitions(rows)
    if not within:
        return WriteResult()
    unchanged = anti_join(
        table.read_partitions(within), rows if keys is None else keys, key
    )
    return table.overwrite_partitions(
        unchanged.unionByName(rows.select(*unchanged.columns)), within
    )


def upsert_in_place(table: Table, rows: DataFrame, key: Sequence[str]) -> WriteResult:
    """Upsert rows whose key determines their partition, such as daily totals."""
    return replace_keys(table, rows, key, within=table.partitions_of(rows))
