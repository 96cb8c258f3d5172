"""Deterministic deduplication by record key, independent of input order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    isnull,
    struct,
    unix_micros,
)

from leadlake.feeds import Feed


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order, treating null keys as equal.

    Spark plans a filter on ``row_number`` as a partial ``WindowGroupLimit`` before the shuffle.
    Each task therefore emits one row per key, so even a key holding a third of all rows causes
    no skew after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def deduplicate_within_batches(
    df: DataFrame, key: str, newest: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the greatest value in column ``newest`` per key within each Arrow batch.

    Stateful streaming operators have no partial aggregation, so they would send every duplicate of
    a hot key to one task. This provides that map-side step, without state or a shuffle. Ties are
    broken by the ``ties`` columns, ascending with nulls last.
    """
    sort_keys = [(newest, "descending"), *((name, "ascending") for name in ties)]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(sort_keys)
            key_codes = (
                sorted_batch[key].dictionary_encode(null_encoding="encode").indices
            )
            yield sorted_batch.take(np.unique(key_codes, return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)


def tie_breakers(feed: Feed) -> list[Column]:
    """Return sort expressions for the non-key fields in schema order, ascending, nulls last."""
    return [asc_nulls_last(name) for name in feed.fields if name not in feed.key]


def event_order(feed: Feed) -> list[Column]:
    """Return sort expressions that put the earliest event time first."""
    return [asc_nulls_last(feed.event_time), *tie_breakers(feed)]


def landing_order(feed: Feed) -> list[Column]:
    """Return sort expressions that put the earliest ``landed_at`` first."""
    return [asc("landed_at"), *tie_breakers(feed)]


def get_earliest_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the row with the earliest event time for each record key."""
    return first_per_key(df, feed.key, event_order(feed))


def get_last_landed_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the row with the latest ``landed_at`` for each record key."""
    return first_per_key(df, feed.key, [desc("landed_at"), *tie_breakers(feed)])


def recency_rank(feed: Feed) -> Column:
    """Build a struct that sorts first for the row that :func:`get_last_landed_records` keeps.

    Joins and streaming aggregations use it to compare record versions. It contains each non-key
    field under its original name.
    """
    return version_rank(feed, -unix_micros("landed_at"))


def version_rank(feed: Feed, precedence: Column) -> Column:
    """Build a struct that orders a key's rows by ``precedence``, then by the tie breakers."""
    sort_fields = [precedence.alias("precedence")]
    for name in feed.fields:
        if name not in feed.key:
            sort_fields += [isnull(name).alias(f"no_{name}"), col(name)]
    return struct(*sort_fields)
