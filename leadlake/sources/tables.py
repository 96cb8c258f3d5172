"""Snappy Parquet tables with an explicit schema: append, full overwrite and partition overwrite.

A table supports one writer at a time. A partition is identified by its relative path, such as
``y=2025/m=11/d=3``. Tables are partitioned by calendar period or by batch, so partition lists stay
small regardless of row count.

Appends and full overwrites are staged next to the table, committed with a single rename and then
moved into place. A failure before the commit leaves the table unchanged. After a later failure,
reads raise until the next writer completes the move, so readers never see a partial write.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    struct,
    transform,
)

from leadlake.functions.frames import create_literal_df, is_small_input
from leadlake.functions.schemas import column_types
from leadlake.sources.files import FileSystem

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SEALED_APPEND = "-sealed"
SEALED_REPLACEMENT = "-sealed-whole"


class IncompleteWriteError(RuntimeError):
    """Raised when a table has an unfinished write. If the writer has stopped, rerun it."""


@dataclass(frozen=True)
class TableSpec:
    """A table's qualified name (``database.name``), DDL schema and partition columns.

    For fact tables that also support daily partitioning, ``day`` names the date column.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    day: str | None = None

    @property
    def database(self) -> str:
        return self.name.partition(".")[0]

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]

    @property
    def types(self) -> dict[str, str]:
        return column_types(self.schema)


@dataclass(frozen=True)
class WriteResult:
    """The row count and partitions written, observed during the write to avoid a second scan."""

    rows: int = 0
    partitions: frozenset[str] = frozenset()

    def __add__(self, other: WriteResult) -> WriteResult:
        return WriteResult(self.rows + other.rows, self.partitions | other.partitions)


@dataclass(frozen=True)
class StagedWrite:
    """Uncommitted output in the table's layout, in a staging directory invisible to readers."""

    folder: str
    written: WriteResult


@dataclass(frozen=True)
class Table:
    """A :class:`TableSpec` bound to a storage path."""

    spark: SparkSession
    spec: TableSpec
    path: str

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def by_day(self) -> Table:
        """Return this table with daily partitioning, or unchanged if its spec has no ``day``."""
        if not self.spec.day:
            return self
        return replace(self, spec=replace(self.spec, partition_by=(self.spec.day,)))

    def as_stored(self) -> Table:
        """Return this table with daily partitioning if that is its layout in storage."""
        names = self.files.names(self.path) if self.spec.day else []
        return self.by_day() if any("=" in name for name in names) else self

    def exists(self) -> bool:
        """Return whether the table exists. Like all reads, this raises on an unfinished write."""
        if self._sealed():
            raise IncompleteWriteError(f"a write to {self.spec.name} is not finished")
        return self.files.exists(self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it is missing. Other errors propagate."""
        if not self.exists():
            return create_literal_df(self.spark, [], self.spec.schema)
        return self._scan(self.path)

    def require(self) -> DataFrame:
        """Read the table, raising if it is missing so a wrong path cannot empty the next layer."""
        self.exists()
        return self._scan(self.path)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing others, so cost does not grow with history."""
        paths = [f"{self.path}/{partition}" for partition in sorted(partitions)]
        existing_paths = list(filter(self.files.exists, paths)) if self.exists() else []
        if not existing_paths:
            return create_literal_df(self.spark, [], self.spec.schema)
        return self._scan(*existing_paths)

    def read_files(self, names: Mapping[str, Collection[str]]) -> DataFrame:
        """Read files given as a mapping of partition to file names. All files must exist."""
        paths = [
            f"{self.path}/{folder}/{name}" for folder in names for name in names[folder]
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.spec.schema)
        self.exists()
        return self._scan(*paths)

    def partition_name(self, row: Column | None = None) -> Column:
        """Build the partition path from top-level columns, or from the ``row`` struct if given."""
        segments = []
        for name in self.spec.partition_by:
            value = (col(name) if row is None else row[name]).cast("string")
            segments.append(
                concat(lit(f"{name}="), coalesce(value, lit(NULL_PARTITION)))
            )
        return concat_ws("/", *segments)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows belong to."""
        partitions_df = df.select(*self.spec.partition_by).distinct()
        return [
            name for (name,) in partitions_df.select(self.partition_name()).collect()
        ]

    def overwrite(self, df: DataFrame, arranged: bool = False) -> WriteResult:
        """Overwrite the table, keeping its previous data in the sibling ``_replaced`` directory."""
        staged = self.stage(df, arranged)
        self.finish_writes()
        self.files.rename(staged.folder, staged.folder + SEALED_REPLACEMENT)
        self.finish_writes()
        return staged.written

    def overwrite_partitions(
        self, df: DataFrame, covering: Collection[str] = (), arranged: bool = False
    ) -> WriteResult:
        """Dynamically overwrite the partitions present in ``df``, leaving the others untouched.

        Existing files stay in place until the job commits, so ``df`` may read from this table
        and failed tasks can be retried.

        Args:
            df: The rows to write.
            covering: Partitions to overwrite even if ``df`` has no rows for them.
            arranged: Whether the caller has already repartitioned ``df`` for writing.
        """
        self.finish_writes()
        write_result = self._write(
            df if arranged else self._arrange(df), self.path, "dynamic"
        )
        for partition in set(covering) - write_result.partitions:
            folder = f"{self.path}/{partition}"
            if self.files.exists(folder):
                empty_df = create_literal_df(self.spark, [], self.spec.schema)
                empty_df.drop(*self.spec.partition_by).write.mode("overwrite").parquet(
                    folder
                )
        return write_result

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows atomically, so an interrupted write commits either all of them or none."""
        return self.take_in(self.stage(df))

    def append_once(self, write_id: str, df: DataFrame) -> None:
        """Append rows idempotently, skipping the write if ``write_id`` is already committed."""
        self.finish_writes()
        commit_name = write_id + SEALED_APPEND
        if not self.files.exists(f"{self._working_area}/_receipts/{commit_name}"):
            self.files.rename(
                self.stage(df).folder, f"{self._working_area}/{commit_name}"
            )
            self.finish_writes()

    def stage(self, df: DataFrame, arranged: bool = False) -> StagedWrite:
        """Write rows to a new staging directory without committing. Safe to call concurrently."""
        staging_path = self.new_working_folder()
        partitioned_df = df if arranged else self._arrange(df)
        return StagedWrite(
            staging_path, self._write(partitioned_df, staging_path, "static")
        )

    def take_in(self, staged: StagedWrite) -> WriteResult:
        """Commit a staged append with a single rename, then move its files into the table.

        Uncommitted output stays invisible, and :meth:`finish_writes` recovers a write interrupted
        after its commit. An empty write adds no files.
        """
        commit_path = self.new_working_folder() + SEALED_APPEND
        self.files.make_folder(self.path)
        self.files.rename(staged.folder, commit_path)
        if staged.written.rows:
            self.files.merge_folder(commit_path, self.path)
        self.files.remove_own(commit_path)
        return staged.written

    def finish_writes(self) -> None:
        """Move committed writes into place. Writers call this before reading the table."""
        for name in self._sealed():
            commit_path = f"{self._working_area}/{name}"
            if name.endswith(SEALED_APPEND):
                self.files.make_folder(self.path)
                self.files.merge_folder(commit_path, self.path)
                self._move_into(f"{self._working_area}/_receipts", commit_path, name)
            else:
                if self.files.exists(self.path):
                    self._move_into(
                        self._beside("_replaced"), self.path, uuid.uuid4().hex
                    )
                self.files.rename(commit_path, self.path)

    def new_working_folder(self) -> str:
        return f"{self._working_area}/{uuid.uuid4().hex}"

    @property
    def _working_area(self) -> str:
        return self._beside("_staging")

    def _beside(self, sibling_name: str) -> str:
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/{sibling_name}/{name}"

    def _sealed(self) -> list[str]:
        names = self.files.names(self._working_area)
        return [
            name for name in names if name.endswith((SEALED_APPEND, SEALED_REPLACEMENT))
        ]

    def _move_into(self, dst_parent: str, src: str, name: str) -> None:
        self.files.make_folder(dst_parent)
        self.files.rename(src, f"{dst_parent}/{name}")

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.spec.schema)
        if paths != (self.path,):
            reader = reader.options(basePath=self.path)
        return reader.parquet(*paths).selectExpr(*self.spec.types)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, letting Spark split large partitions across tasks.

        Rebalancing would coalesce a small write into one task that creates its files sequentially,
        so small inputs are repartitioned across the available cores instead.
        """
        if not self.spec.partition_by:
            return df
        if is_small_input(df):
            parallelism = self.spark.sparkContext.defaultParallelism
            return df.repartition(parallelism, *self.spec.partition_by)
        return df.hint("rebalance", *self.spec.partition_by)

    def _write(self, df: DataFrame, folder: str, overwrite_mode: str) -> WriteResult:
        agg_exprs = [count(lit(1)).alias("rows")]
        if self.spec.partition_by:
            values = collect_set(struct(*self.spec.partition_by))
            agg_exprs.append(
                transform(values, lambda row: self.partition_name(row)).alias("in")
            )
        observation = Observation()
        casts = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.spec.types.items()
        ]
        (
            df.selectExpr(*casts)
            .observe(observation, *agg_exprs)
            .write.mode("overwrite")
            .options(compression="snappy", partitionOverwriteMode=overwrite_mode)
            .partitionBy(*self.spec.partition_by)
            .parquet(folder)
        )
        metrics = observation.get
        return WriteResult(metrics["rows"], frozenset(metrics.get("in", ())))
