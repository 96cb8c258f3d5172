"""Compact the small files that repeated appends leave in a partitioned table."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, xxhash64

from leadlake.functions.frames import broadcast_if_small
from leadlake.session import checkpoint_reliably
from leadlake.sources.catalog import TableCheckError
from leadlake.sources.tables import Table

TARGET_FILE_BYTES = 128 << 20


def file_counts(table: Table) -> DataFrame:
    """Return each partition's column values, ``partition`` name, and row, file and byte counts."""
    partition_by = table.spec.partition_by
    by_file = table.require().groupBy(
        *partition_by, "_metadata.file_name", "_metadata.file_size"
    )
    return (
        by_file.count()
        .groupBy(*partition_by)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
        .withColumn("partition", table.partition_name())
    )


class CompactionResult(NamedTuple):
    """A table's :func:`file_counts` before and after compaction."""

    before: DataFrame
    after: DataFrame


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
    """Rewrite only the partitions that have more files than their size requires.

    Rows are first copied to a staging directory, and row counts are validated before and after the
    overwrite. The staged copy is deleted only on success, so it remains available for recovery.
    """
    table.finish_writes()
    table.files.make_folder(table.path)
    before = checkpoint_reliably(file_counts(table))
    file_targets = before.withColumn("wanted", ceil(col("bytes") / target_bytes))
    fragmented = file_targets.filter("files > wanted").collect()
    if not fragmented:
        return CompactionResult(before, before)

    spark = table.spark
    partition_by = table.spec.partition_by
    expected = {stats.partition: stats.rows for stats in fragmented}
    staging_dir = table.new_working_folder()
    table.read_partitions(expected).write.parquet(staging_dir)
    staged = spark.read.schema(table.spec.schema).parquet(staging_dir)
    _check_counts(
        table, staged.groupBy(*partition_by).agg(F.count("*").alias("rows")), expected
    )

    # Distribute rows by their position in the staged files, so identical rows are spread out too.
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    num_tasks = math.ceil(sum(stats.bytes for stats in fragmented) / target_bytes)
    repartitioned = (
        staged.withColumns(
            {"partition": table.partition_name(), "_place": position_hash}
        )
        .join(
            broadcast_if_small(file_targets.select("partition", "wanted")), "partition"
        )
        .repartition(
            max(num_tasks, spark.sparkContext.defaultParallelism),
            *partition_by,
            pmod("_place", "wanted"),
        )
    )
    table.overwrite_partitions(repartitioned, arranged=True)
    after = checkpoint_reliably(file_counts(table))
    _check_counts(table, after, expected)
    table.files.remove_own(staging_dir)
    return CompactionResult(before, after)


def _check_counts(table: Table, counts: DataFrame, expected: dict[str, int]) -> None:
    actual = dict(counts.select(table.partition_name(), "rows").collect())
    mismatched = sorted(
        name for name, count in expected.items() if actual.get(name) != count
    )
    if mismatched:
        raise TableCheckError(
            f"compacting {table.spec.name} changed the row count of {mismatched}"
        )
