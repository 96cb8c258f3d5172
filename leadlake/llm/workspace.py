"""Intermediate tables materialized in the cluster's shared directory.

Materializing a table truncates lineage, survives executor loss and gives Spark accurate size
statistics. The table also has no partitioning that a later join would have to preserve, so adaptive
query execution can split skewed keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadlake.llm.batches import CHUNK_BYTES
from leadlake.session import new_shared_path
from leadlake.sources.files import FileSystem

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Small row groups limit reader and writer memory usage and keep files splittable.
TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}
# Target bytes of corpus text per task and per summary table file.
TEXT_BYTES_PER_TASK = 40 << 20
TEXT_BYTES_PER_SUMMARY_FILE = 128 << 20


class Workspace:
    """Context manager that tracks one operator run's temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard(*[table for table, _ in self._tables])

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as Parquet and return a DataFrame that reads it back."""
        folder = new_shared_path(self.spark, "work")
        table = _write(frame, folder)
        self._tables.append((table, folder))
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            index = next(
                i
                for i, (stored_table, _) in enumerate(self._tables)
                if stored_table is table
            )
            _, folder = self._tables.pop(index)
            FileSystem(self.spark, folder).remove_own(folder)


class CorpusWorkspace(Workspace):
    """A workspace whose file count scales with corpus size instead of shuffle partition count.

    Each file needs its own writer and buffers. On a mounted disk, Hadoop without its native library
    also spawns subprocesses from the executor to set each file's permissions.

    Attributes:
        text_tasks: Number of tasks for processing the texts, a multiple of the core count.
        summary_files: Number of files for a table that is much smaller than the corpus.
    """

    def __init__(self, spark: SparkSession, text_bytes: int):
        super().__init__(spark)
        cores = spark.sparkContext.defaultParallelism
        text_bytes = max(1, text_bytes)
        self.text_tasks = cores * math.ceil(text_bytes / (cores * TEXT_BYTES_PER_TASK))
        self.summary_files = math.ceil(text_bytes / TEXT_BYTES_PER_SUMMARY_FILE)

    def store_in_chunks(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame``, limiting Arrow batches sent to Python UDFs to ``CHUNK_BYTES``."""
        with _temporary_conf(self.spark, BATCH_BYTES_SETTING, str(CHUNK_BYTES)):
            return self.store(frame)

    def store_summary(self, frame: DataFrame) -> DataFrame:
        """Materialize a small table in a few files, regardless of its upstream partition count."""
        return self.store(frame.repartition(self.summary_files))


def store_result(frame: DataFrame) -> DataFrame:
    """Materialize a table that backs a returned DataFrame and so must outlive the workspace."""
    return _write(frame, new_shared_path(frame.sparkSession, "result"))


def _write(frame: DataFrame, folder: str) -> DataFrame:
    with _shuffle_cleanup_enabled(frame.sparkSession):
        frame.write.options(**TABLE_OPTIONS).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete shuffle files when a query ends rather than on garbage collection."""
    return _temporary_conf(spark, SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
