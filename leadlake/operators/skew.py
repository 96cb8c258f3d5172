"""Data skew handling: detect hot keys, which account for a large share of the rows.

Joins and windows process hot keys separately and use the cheaper standard plan for the rest. The
list of hot keys affects only how rows are distributed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, when

from leadlake.functions.frames import get_input_file_bytes

HOT_KEY_ROWS = 50_000
# Any key ranked beyond this limit accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
PROBE_FRACTION = 0.01
# A task can easily handle this many rows per key, so it is not skew even in a tiny dataset.
MIN_SKEW_ROWS = 200
# Compressed input per task. Sorting and grouping it takes many times as much memory.
TASK_INPUT_BYTES = 8 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def even_share(spark: SparkSession, rows: int) -> int:
    """Return the rows per partition in an evenly distributed shuffle, at least ``MIN_SKEW_ROWS``."""
    return max(MIN_SKEW_ROWS, rows // get_shuffle_partitions(spark))


def find_hot_keys_from_counts(key_counts: DataFrame, key: str, count_col: str) -> list:
    """Return keys whose count exceeds :func:`even_share`; always fewer than the shuffle partitions."""
    threshold = even_share(
        key_counts.sparkSession, key_counts.agg(F.sum(count_col)).first()[0] or 0
    )
    return [
        row[key]
        for row in key_counts.filter(col(count_col) > threshold).select(key).collect()
    ]


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the most frequent keys, including None, with an estimated ``HOT_KEY_ROWS`` or more rows."""
    sample_counts = rows.select(key).sample(PROBE_FRACTION, seed=0).groupBy(key).count()
    hot_counts = sample_counts.filter(col("count") >= HOT_KEY_ROWS * PROBE_FRACTION)
    return [row[key] for row in hot_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def is_hot(key: str, hot: Sequence) -> Column:
    """Return a predicate for whether a row's key is in ``hot``. It never evaluates to null."""
    is_non_null_hot_key = col(key).isin([value for value in hot if value is not None])
    return when(isnull(key), None in hot).otherwise(is_non_null_hot_key)


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the input size."""
    num_partitions = math.ceil(get_input_file_bytes(rows) / TASK_INPUT_BYTES)
    if num_partitions < 2:
        return rows.repartition(key)
    return rows.repartition(
        max(num_partitions, get_shuffle_partitions(rows.sparkSession)), key
    )


def apply_per_key(
    rows: DataFrame,
    key: str,
    hot: Sequence,
    transform: Callable[[DataFrame, Sequence], DataFrame],
) -> DataFrame:
    """Apply a per-key ``transform``, which receives a subset of rows and the hot keys among them.

    Non-hot keys are shuffled once, and all aggregations and windows in the transform reuse that
    partitioning. Hot keys are not repartitioned, so they are partially aggregated before each shuffle.
    """
    non_hot_result = transform(
        repartition_by_key(rows.filter(~is_hot(key, hot)), key), []
    )
    return (
        non_hot_result.unionByName(transform(rows.filter(is_hot(key, hot)), hot))
        if hot
        else non_hot_result
    )
