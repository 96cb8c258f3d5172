"""Lowered size thresholds, so that small inputs take the paths meant for large ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from leadlake.functions import frames
from leadlake.operators import skew


def lower_skew_thresholds() -> AbstractContextManager:
    """A key of a dozen rows is salted and sliced."""
    return patch.multiple(skew, HOT_KEY_ROWS=12, PROBE_FRACTION=1.0)


@contextmanager
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Joins are shuffled, writes rebalanced, and merges take in all stored keys."""
    with patch.multiple(frames, SMALL_INPUT_BYTES=0, MOST_BROADCAST_ROWS=0):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield


def disable_partition_coalescing(spark: SparkSession) -> AbstractContextManager:
    """The partitions of a small shuffle are not merged into one."""
    return setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
