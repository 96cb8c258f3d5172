"""Skew-resistant many-to-one joins.

Spark's skew join optimization does not apply when one side is already partitioned by the join key,
as is the case for a per-key aggregate. These joins salt the hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from leadlake.operators.skew import find_hot_keys, is_hot, get_shuffle_partitions


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which must have one row per join key.

    Rows with a hot key are salted across all shuffle partitions, and the lookup row is replicated
    for each salt. Other keys are joined as usual, and without hot keys this is a plain join.

    Args:
        hot: The hot keys, if known. Detecting them scans ``df``, so if it is expensive to
            compute, pass the result of :func:`find_hot_keys` on its source table.
        salt_by: Columns that distinguish rows with the same key. Defaults to all columns.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup_df, key, how)
    # Use more salts than partitions, or hash collisions would leave a third of the partitions idle.
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    # The partition id spreads exact duplicates. Unlike a random salt, it is stable on task retries.
    row_hash = xxhash64(*(salt_by or df.columns), spark_partition_id())
    salt = pmod(row_hash, lit(num_salts)).cast("int")
    max_salt = when(is_hot(key, hot), num_salts - 1).otherwise(0)
    salted = df.withColumn("_salt", when(is_hot(key, hot), salt).otherwise(0))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def with_first_event_since(
    anchors: DataFrame, events: DataFrame, key: str, since_col: str, time_col: str
) -> DataFrame:
    """Add the earliest event ``time_col`` at or after ``since_col`` to each anchor (one per key)."""
    joined = lookup_join(
        events.select(key, time_col), anchors.select(key, since_col), key
    )
    first_events = (
        joined.filter(col(time_col) >= col(since_col))
        .groupBy(key)
        .agg(F.min(time_col).alias(time_col))
    )
    return anchors.join(first_events, key, "left")
