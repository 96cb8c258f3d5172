"""Streaming lead metrics: lead rate, conversions and leads awaiting an agent reply."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    nullif,
    pmod,
    timestamp_micros,
    unix_micros,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from leadlake.analytics.entities import sent_by
from leadlake.feeds import APPOINTMENTS, LEADS, MESSAGES
from leadlake.functions.dates import WEEK_SECONDS, seconds_between, utc_date
from leadlake.functions.frames import prefilter_by_keys, union_by_name
from leadlake.functions.schemas import column_types, to_schema
from leadlake.lake import Lake
from leadlake.operators.cleaning import drop_missing_required, trim_and_drop_missing
from leadlake.operators.merge import replace_keys
from leadlake.operators.skew import find_hot_keys
from leadlake.operators.timeline import range_join
from leadlake.sources.tables import TableSpec
from leadlake.streaming.runner import (
    read_inbox_stream,
    get_batch_key,
    deduplicate_stream,
    start_batches,
)

# Per-batch increments to each window's touch count. See :func:`lead_rate` for the totals.
LEAD_RATE_STEPS = TableSpec(
    "live.campaign_lead_rate_steps",
    "campaign string, window_start timestamp, window_end timestamp, touches bigint, "
    "batch_no bigint",
    ("batch_no",),
)
LIVE_TOUCHES = TableSpec(
    "live.touches",
    "lead_id string, created_at timestamp, batch_no bigint, day date",
    ("day",),
)
LIVE_BOOKINGS = TableSpec(
    "live.bookings",
    "lead_id string, booking_id string, booked_ts timestamp, batch_no bigint, day date",
    ("day",),
)
CONVERSIONS = TableSpec(
    "live.conversions",
    "lead_id string, created_at timestamp, booking_id string, booked_ts timestamp, "
    "delay_seconds bigint, batch_no bigint",
    ("batch_no",),
)
WAITING_LEADS = TableSpec(
    "live.waiting_leads",
    "lead_id string, open_questions bigint, waiting_since timestamp, last_agent_ts timestamp, "
    "day date",
    ("day",),
)

# Change record: a lead's new values and its previous waiting_since. Times are in microseconds.
WAITING_LEAD_CHANGE_TYPES = column_types(
    "lead_id string, open_questions long, waiting_since long, last_agent_ts long, listed_since long"
)
# Sorts before any message timestamp. Stands in for null, which pandas int64 columns cannot hold.
MIN_TIMESTAMP_SENTINEL = -(1 << 62)
# Number of state groups that leads are hashed into. Changing it invalidates existing checkpoints.
LEAD_SHARDS = 1024
TURN_SCHEMA = pa.schema(
    {"lead_id": pa.string(), "at": pa.int64(), "by_agent": pa.bool_()}
)


def keep_lead_rate(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Count distinct touches per campaign in 24-hour windows that slide every 6 hours.

    Each batch writes its own per-window increments without reading or rewriting other batches.
    """

    def write_increments(touches: DataFrame, batch_id: int) -> None:
        window_counts = touches.groupBy(
            "campaign", window("created_at", "24 hours", "6 hours")
        ).count()
        increments = window_counts.selectExpr(
            "campaign",
            "window.start AS window_start",
            "window.end AS window_end",
            "count AS touches",
            f"{batch_id} AS batch_no",
        )
        lake.table(LEAD_RATE_STEPS).overwrite_partitions(increments, arranged=True)

    columns = ["lead_id", "created_at", "campaign"]
    touches = deduplicate_stream(
        trim_and_drop_missing(read_inbox_stream(lake, LEADS).select(*columns), *columns)
    )
    return start_batches(
        lake, "campaign_lead_rate", touches, write_increments, every, stateful=True
    )


def lead_rate(lake: Lake) -> DataFrame:
    """Return total touches per campaign and window from the output of :func:`keep_lead_rate`."""
    by_window = (
        lake.table(LEAD_RATE_STEPS)
        .read()
        .groupBy("campaign", "window_start", "window_end")
    )
    return by_window.agg(F.sum("touches").alias("touches"))


def match_conversions(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Join each touch to its lead's bookings in the next seven days and append the matches.

    Deduplicated events are partitioned by day and tagged with the batch they first arrived in. A
    pair is emitted by the batch in which its second event arrives, so it is matched exactly once.
    New bookings read the previous seven days of touches, and new touches read the next seven days
    of bookings.
    """

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        batch_columns = {"batch_no": lit(batch_id)}
        touches = batch_df.where("booking_id IS NULL").select("lead_id", "created_at")
        bookings = drop_missing_required(batch_df, "booking_id").select(
            "lead_id", "booking_id", "booked_ts"
        )

        def read_prior_events(
            spec: TableSpec, new_df: DataFrame, ts_col: str, day_offsets: range
        ) -> DataFrame:
            days = [
                day for (day,) in new_df.select(utc_date(ts_col)).distinct().collect()
            ]
            partitions = {
                f"day={day + datetime.timedelta(offset)}"
                for day in days
                for offset in day_offsets
            }
            stored_df = (
                lake.table(spec)
                .read_partitions(partitions)
                .where(col("batch_no") < batch_id)
            )
            return prefilter_by_keys(
                stored_df.drop("batch_no", "day"), new_df, LEADS.key
            )

        all_bookings = union_by_name(
            [
                bookings,
                read_prior_events(LIVE_BOOKINGS, touches, "created_at", range(8)),
            ]
        )
        prior_touches = read_prior_events(
            LIVE_TOUCHES, bookings, "booked_ts", range(-7, 1)
        )
        hot_keys = find_hot_keys(
            union_by_name([touches, all_bookings, prior_touches]), "lead_id"
        )
        forward_args = (
            "lead_id",
            "created_at",
            "booked_ts",
            (0, WEEK_SECONDS),
            hot_keys,
        )
        backward_args = (
            "lead_id",
            "booked_ts",
            "created_at",
            (-WEEK_SECONDS, 0),
            hot_keys,
        )
        matches = union_by_name(
            [
                range_join(touches, all_bookings, *forward_args),
                range_join(bookings, prior_touches, *backward_args),
            ]
        )
        delay = seconds_between("created_at", "booked_ts")
        conversions = matches.withColumns({"delay_seconds": delay, **batch_columns})
        lake.table(CONVERSIONS).overwrite_partitions(conversions, arranged=True)
        batch_key = get_batch_key(lake, "conversions", batch_id)
        for spec, new_df in ((LIVE_TOUCHES, touches), (LIVE_BOOKINGS, bookings)):
            day = utc_date(new_df.columns[-1])
            lake.table(spec).append_once(
                batch_key, new_df.withColumns({"day": day, **batch_columns})
            )

    def read_events(feed, *columns: str) -> DataFrame:
        return trim_and_drop_missing(
            read_inbox_stream(lake, feed).select(*columns), *columns
        )

    touches = read_events(LEADS, "lead_id", "created_at")
    bookings = read_events(APPOINTMENTS, "lead_id", "booking_id", "booked_ts")
    new_events = deduplicate_stream(union_by_name([touches, bookings]))
    return start_batches(
        lake, "conversions", new_events, append_matches, every, stateful=True
    )


def keep_waiting_leads(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Maintain the table of leads who have written since the last agent message, by event time.

    A lead's state holds its latest agent message and the lead messages after it. The agent
    timestamp never decreases, so answered messages are evicted permanently. Only changed leads are
    emitted, along with their previous ``waiting_since``, so only the affected day partitions are
    read or written.

    The overhead of a Python call far exceeds the cost of one lead's few messages, so leads are
    hashed into shards and each call updates a whole shard.
    """

    def to_numpy_arrays(turns: pa.RecordBatch) -> Iterator[np.ndarray]:
        # Indices follow order of first appearance, so leads already in the state keep theirs.
        lead_idx = turns["lead_id"].dictionary_encode().indices
        return map(np.asarray, (lead_idx, turns["at"], turns["by_agent"]))

    def compact_turns(turns: pa.RecordBatch) -> pa.RecordBatch:
        """Keep each lead's latest agent message and the distinct lead messages after it."""
        lead_idx, ts, by_agent = to_numpy_arrays(turns)
        last_agent_ts = np.full(len(lead_idx), MIN_TIMESTAMP_SENTINEL)
        np.maximum.at(last_agent_ts, lead_idx[by_agent], ts[by_agent])
        row_idx = np.flatnonzero(
            np.where(
                by_agent, ts == last_agent_ts[lead_idx], ts > last_agent_ts[lead_idx]
            )
        )
        row_idx = row_idx[np.lexsort((ts[row_idx], lead_idx[row_idx]))]
        is_distinct = (np.diff(lead_idx[row_idx], prepend=-1) != 0) | (
            np.diff(ts[row_idx], prepend=0) != 0
        )
        return turns.take(row_idx[is_distinct])

    def compute_lead_stats(turns: pa.RecordBatch, n_leads: int) -> np.ndarray:
        """Return ``open_questions``, ``waiting_since`` and ``last_agent_ts`` by lead index."""
        lead_idx, ts, by_agent = to_numpy_arrays(turns)
        open_counts = np.bincount(lead_idx[~by_agent], minlength=n_leads)
        waiting_since = np.full(n_leads, -MIN_TIMESTAMP_SENTINEL)
        last_agent_ts = np.full(n_leads, MIN_TIMESTAMP_SENTINEL)
        np.minimum.at(waiting_since, lead_idx[~by_agent], ts[~by_agent])
        last_agent_ts[lead_idx[by_agent]] = ts[by_agent]
        return np.vstack(
            [
                open_counts,
                np.where(
                    open_counts > 0,
                    [waiting_since, last_agent_ts],
                    MIN_TIMESTAMP_SENTINEL,
                ),
            ]
        )

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Also compact before the shuffle, so the guest id (a hot key) does not overload one task.
        return map(compact_turns, batches)

    def update_shard_state(_: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState):
        new_batches = [
            pa.record_batch([pdf[name] for name in TURN_SCHEMA.names], TURN_SCHEMA)
            for pdf in pdfs
        ]
        stored_turns = (
            pa.ipc.read_record_batch(state.get[0], TURN_SCHEMA)
            if state.exists
            else new_batches[0][:0]
        )
        turns = compact_turns(pa.concat_batches([stored_turns, *new_batches]))
        state.update((turns.serialize().to_pybytes(),))
        lead_ids = turns["lead_id"].unique()
        old_stats = compute_lead_stats(stored_turns, len(lead_ids))
        new_stats = compute_lead_stats(turns, len(lead_ids))
        changed_idx = np.flatnonzero((new_stats != old_stats).any(axis=0))
        if len(changed_idx):
            columns = (
                np.asarray(lead_ids.take(changed_idx)),
                *new_stats[:, changed_idx],
                old_stats[1, changed_idx],
            )
            yield pd.DataFrame(dict(zip(WAITING_LEAD_CHANGE_TYPES, columns)))

    def merge_changes(batch_df: DataFrame, _: int) -> None:
        table = lake.table(WAITING_LEADS)
        days = array_compact(array(utc_date("waiting_since"), utc_date("listed_since")))
        affected_partitions = table.partitions_of(
            batch_df.select(explode(days).alias("day"))
        )
        waiting_df = batch_df.where("open_questions > 0").withColumn(
            "day", utc_date("waiting_since")
        )
        replace_keys(table, waiting_df, LEADS.key, affected_partitions, keys=batch_df)

    ts_cols = ("waiting_since", "last_agent_ts", "listed_since")
    state_schema = "turns binary"
    changes = (
        trim_and_drop_missing(read_inbox_stream(lake, MESSAGES), "lead_id", "msg_ts")
        .where(sent_by("lead") | sent_by("agent"))
        .select(
            "lead_id",
            unix_micros("msg_ts").alias("at"),
            sent_by("agent").alias("by_agent"),
        )
        .mapInArrow(compact_partition, "lead_id string, at long, by_agent boolean")
        .withColumn("shard", pmod(xxhash64("lead_id"), lit(LEAD_SHARDS)))
        .groupBy("shard")
        .applyInPandasWithState(
            update_shard_state,
            to_schema(WAITING_LEAD_CHANGE_TYPES),
            state_schema,
            "update",
            "NoTimeout",
        )
        .withColumns(
            {
                name: timestamp_micros(nullif(name, lit(MIN_TIMESTAMP_SENTINEL)))
                for name in ts_cols
            }
        )
    )
    return start_batches(
        lake, "waiting_leads", changes, merge_changes, every, stateful=True
    )
