"""Skew-aware running totals, as-of joins and time-range joins per key.

A window partitioned by key puts a key's whole history in one task, and a join on the key produces
a Cartesian product of its rows. These operators split long histories into time slices instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from leadlake.functions.dates import DAY_SECONDS, periods_since_epoch, shift_timestamp
from leadlake.functions.frames import union_by_name
from leadlake.operators.cleaning import drop_missing_required
from leadlake.operators.skew import is_hot, get_shuffle_partitions

# Maps each column to an aggregate that can also merge its partial results: F.sum, F.min or F.max.
Aggregations = Mapping[str, Callable[[str], Column]]


def running(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    slice_no: Column,
    totals: Aggregations,
    hot: Sequence,
    descending: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Replace each column in ``totals`` with its running aggregate per key.

    A non-hot key uses one window partition. A hot key uses one per slice, seeded with a leading
    row that aggregates the preceding slices, so no task processes more of that key than one
    slice or one row per slice.

    Args:
        order_by: Columns that define a total order within each key.
        slice_no: A number that is non-decreasing in that order, such as the day.
        hot: The keys to split into slices; see :mod:`leadlake.operators.skew`.
        descending: Accumulate from the last row to the first.
        inclusive: Whether to include the current row.
    """
    direction = desc if descending else asc
    frame_bounds = (Window.unboundedPreceding, 0 if inclusive else -1)

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, agg_fn in totals.items()}

    if not hot:
        key_window = Window.partitionBy(key).orderBy(*map(direction, order_by))
        return rows.withColumns(aggregate_over(key_window.rowsBetween(*frame_bounds)))

    sliced = rows.withColumn("_slice", when(is_hot(key, hot), slice_no))
    preceding_slices_window = (
        Window.partitionBy(key)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.filter(is_hot(key, hot))
        .groupBy(key, "_slice")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in totals.items()])
        .withColumns(aggregate_over(preceding_slices_window))
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in totals))
    )
    slice_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(asc_nulls_first("_is_row"), *map(direction, order_by))
        .rowsBetween(*frame_bounds)
    )
    combined = union_by_name([sliced.withColumn("_is_row", lit(True)), seed_rows])
    return (
        combined.withColumns(aggregate_over(slice_window))
        .filter("_is_row")
        .select(*rows.columns)
    )


def with_totals_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    totals: Aggregations,
    hot: Sequence,
    forward: bool = False,
) -> DataFrame:
    """Add per-key event aggregates as of each probe's timestamp, or null if no events match.

    Both DataFrames need the ``key`` column and a non-null timestamp ``at``. Events at the probe's
    own timestamp are included. With ``forward``, events at or after that timestamp are aggregated
    instead. ``F.max`` of a struct whose first field is the time selects the latest event, which
    makes this an as-of join.

    Non-hot keys need one shuffle and no join, because probes and events share a window. Rows of a
    ``hot`` key are pre-aggregated per timestamp, so at whole-second precision a one-day slice has
    at most 86,400 rows regardless of volume. Its probes are then joined to those timestamps, so
    they should be deduplicated beforehand.
    """
    events = drop_missing_required(events.select(key, "at", *totals), key)
    is_hot_key = is_hot(key, hot)
    running_window = Window.partitionBy(key).orderBy(
        desc("at") if forward else asc("at")
    )
    non_hot_result = (
        union_by_name([probes.withColumn("_is_probe", lit(True)), events])
        .filter(~is_hot_key)
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in totals.items()}
        )
        .filter("_is_probe")
        .drop("_is_probe")
    )
    if not hot:
        return non_hot_result

    pre_aggregated = (
        union_by_name([probes.select(key, "at"), events])
        .filter(is_hot_key)
        .groupBy(key, "at")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in totals.items()])
    )
    running_totals = running(
        pre_aggregated,
        key,
        ["at"],
        periods_since_epoch("at", DAY_SECONDS),
        totals,
        hot,
        forward,
    )
    return non_hot_result.unionByName(
        probes.filter(is_hot_key).join(running_totals, [key, "at"], "left")
    )


def range_join(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    anchor_time: str,
    event_time: str,
    offset_seconds: tuple[int, int],
    hot: Sequence = (),
) -> DataFrame:
    """Join each anchor to events with the same key within ``offset_seconds`` of it, inclusive.

    The join is on key and day, so an anchor is compared only with events on the days its range
    overlaps. Anchors are replicated for each such day, so they should be the smaller side. For
    ``hot`` keys, both sides are also salted to split each day into a square grid of buckets,
    about one per shuffle partition.
    """
    earliest, latest = (
        shift_timestamp(anchor_time, offset) for offset in offset_seconds
    )
    days = sequence(
        periods_since_epoch(earliest, DAY_SECONDS),
        periods_since_epoch(latest, DAY_SECONDS),
    )
    grid_size = math.isqrt(get_shuffle_partitions(anchors.sparkSession)) + 1
    num_salts = when(is_hot(key, hot), grid_size).otherwise(1)

    def add_salt(rows: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        salted = rows.withColumn(hashed_col, pmod(F.hash(*rows.columns), num_salts))
        return salted.withColumn(exploded_col, explode(sequence(lit(0), num_salts - 1)))

    anchors = add_salt(anchors, "_row", "_column").withColumn("_day", explode(days))
    event_day = periods_since_epoch(event_time, DAY_SECONDS)
    events = add_salt(events, "_column", "_row").withColumn("_day", event_day)
    pairs = anchors.join(events, [key, "_day", "_row", "_column"])
    return pairs.filter(col(event_time).between(earliest, latest)).drop(
        "_day", "_row", "_column"
    )
