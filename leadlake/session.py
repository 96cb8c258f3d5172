"""Spark session setup, shared checkpoint storage and concurrent job execution.

The library preserves the configuration of any session passed to it. Results do not depend on the
session time zone.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from leadlake.sources.files import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

STATE_STORE_SETTINGS = {
    # RocksDB keeps streaming state off-heap, and each micro-batch uploads only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Partitioned writes rely on AQE to split large date partitions and coalesce small ones.
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default INT96, this type has statistics, enabling data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **STATE_STORE_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("leadlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    A streaming query started in the context retains them because it clones the session.
    """
    with _settings_lock:
        missing_keys = [name for name in settings if spark.conf.get(name, None) is None]
        try:
            for name in missing_keys:
                spark.conf.set(name, settings[name])
            yield
        finally:
            for name in missing_keys:
                spark.conf.unset(name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives their loss.

    This is ``spark.checkpoint.dir`` or the context's checkpoint directory. Only a local-mode
    session may leave both unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that the cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadlake-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to reliable storage so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def working_copy(
    frame: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``frame`` in the shared directory and delete the copy when the context exits.

    A checkpoint inherits its plan's size estimate, which is far too large after a join. This copy
    is Parquet, so Spark knows its actual size when planning the next join.

    Args:
        reader: The session used to read the copy. Defaults to the session of ``frame``.
    """
    spark = reader or frame.sparkSession
    temp_path = new_shared_path(spark, "copy")
    try:
        frame.write.parquet(temp_path)
        yield spark.read.schema(frame.schema).parquet(temp_path)
    finally:
        FileSystem(spark, temp_path).remove_own(temp_path)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on the items concurrently and return the results in input order.

    This lets small feeds use the cores that a large one leaves idle. All jobs finish before the
    first failure, if any, is raised.
    """
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
