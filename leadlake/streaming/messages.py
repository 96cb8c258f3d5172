"""Streaming ingestion of messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, isnull, lag, least, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from leadlake.analytics import entities
from leadlake.feeds import LEADS, MESSAGES
from leadlake.functions.frames import prefilter_by_keys, union_by_name
from leadlake.lake import Lake
from leadlake.operators.cleaning import fill_defaults, get_loadable_records, trim_text
from leadlake.operators.dedupe import (
    event_order,
    landing_order,
    deduplicate_within_batches,
)
from leadlake.operators.event_days import DAY_PARTITIONS, DAY_SCHEMA, with_event_day
from leadlake.operators.lookup import lookup_join
from leadlake.sources.tables import Table, TableSpec, WriteResult
from leadlake.streaming.runner import (
    read_csv_stream,
    read_inbox_stream,
    get_batch_key,
    deduplicate_stream,
    start_batches,
)

HISTORICAL_MESSAGE_IDS = TableSpec("progress.earlier_ids", "msg_id string")
RECENT_MESSAGES = TableSpec(
    "live.messages",
    f"{MESSAGES.schema}, landed_at timestamp, {DAY_SCHEMA}",
    DAY_PARTITIONS,
)
LEAD_ORIGINS = TableSpec(
    "live.lead_origins", "lead_id string, campaign string, source string"
)
TAGGED_MESSAGES = TableSpec(
    "live.tagged_messages",
    "msg_id string, lead_id string, msg_ts timestamp, known_lead boolean, campaign string, "
    "source string, batch_no bigint",
    ("batch_no",),
)


def load_csv_messages(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Append incoming CSV messages to the source table, deduplicated by id across all batches.

    Seen ids are kept in the state store, so batches never read the table. On first start, the state
    is seeded with the table's existing ids; from then on this stream must be the only writer.
    """
    table = lake.source(MESSAGES)
    id_snapshot = Table(
        lake.spark,
        HISTORICAL_MESSAGE_IDS,
        lake.path("progress", "csv_messages", "earlier_ids"),
    )
    id_snapshot.finish_writes()
    if not id_snapshot.exists():
        table.finish_writes()
        id_snapshot.overwrite(table.read())
    messages = get_loadable_records(read_csv_stream(lake, MESSAGES), MESSAGES)
    existing_ids = lake.spark.readStream.schema(HISTORICAL_MESSAGE_IDS.schema).parquet(
        id_snapshot.path
    )
    new_ids = deduplicate_stream(messages.select("msg_id"), existing_ids)
    return _start_dedup_append(
        lake, "csv_messages", table, messages, new_ids, event_order(MESSAGES), every
    )


def load_recent_messages(
    lake: Lake, memory: str = "7 days", every: str | None = None
) -> StreamingQuery:
    """Load and deduplicate typed messages with bounded state, without reading the target table.

    ``memory`` is the watermark delay: ids are retained for that long in event time, and rows behind
    the watermark are dropped. Event time is capped at ``landed_at``, so a sender with clock skew
    cannot advance the watermark and cause other senders' rows to be dropped. Among duplicates, the
    latest row in the first batch containing the id is kept, with ties broken by earliest arrival.
    """
    capped_ts = least("msg_ts", "landed_at")
    messages = get_loadable_records(
        read_inbox_stream(lake, MESSAGES), MESSAGES
    ).withColumn("at", capped_ts)
    new_ids = (
        deduplicate_within_batches(
            messages.select("msg_id", "at"), "msg_id", newest="at"
        )
        .withWatermark("at", memory)
        .dropDuplicatesWithinWatermark(["msg_id"])
        .select("msg_id")
    )
    table = lake.table(RECENT_MESSAGES)
    order_by = [desc("at"), *landing_order(MESSAGES)]
    return _start_dedup_append(
        lake, "recent_messages", table, messages, new_ids, order_by, every
    )


def store_lead_origins(lake: Lake, leads: DataFrame) -> WriteResult:
    """Store each lead's first-touch campaign and source for :func:`tag_messages`."""
    return lake.table(LEAD_ORIGINS).overwrite(
        fill_defaults(entities.get_first_touches(leads), LEADS)
    )


def tag_messages(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Append each incoming message, enriched with its lead's stored campaign and source.

    Each batch overwrites its own partition, so retries are idempotent.
    """

    def append_tagged(messages: DataFrame, batch_id: int) -> None:
        origins = prefilter_by_keys(
            lake.table(LEAD_ORIGINS).require(), messages, LEADS.key
        )
        origins = origins.withColumn("known_lead", lit(True))
        tagged_df = lookup_join(messages, origins, "lead_id", "left").fillna(
            False, ["known_lead"]
        )
        tagged_df = tagged_df.withColumn("batch_no", lit(batch_id))
        lake.table(TAGGED_MESSAGES).overwrite_partitions(tagged_df, arranged=True)

    messages = trim_text(
        read_inbox_stream(lake, MESSAGES).select("msg_id", "lead_id", "msg_ts")
    )
    return start_batches(lake, "tagged_messages", messages, append_tagged, every)


def _start_dedup_append(
    lake: Lake,
    name: str,
    table: Table,
    messages: DataFrame,
    new_ids: DataFrame,
    order_by: Sequence[Column],
    every: str | None,
) -> StreamingQuery:
    """In each batch, append the first message by ``order_by`` for each id in ``new_ids``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each new id appears once, as a marker row with no event time, sorted before its messages.
        # One shuffle then finds the message after it. Each task shuffles at most two rows per id.
        id_window = Window.partitionBy(*MESSAGES.key).orderBy(desc("_is_id"), *order_by)
        new_messages = (
            batch_df.withColumn("_is_id", isnull("msg_ts"))
            .withColumn("_position", row_number().over(id_window))
            .filter("_position <= 2")
            .withColumn("_follows_id", lag("_is_id").over(id_window))
            .filter("_follows_id")
        )
        if not batch_df.isEmpty():
            table.append_once(
                get_batch_key(lake, name, batch_id),
                with_event_day(new_messages, MESSAGES),
            )

    return start_batches(
        lake,
        name,
        union_by_name([messages, new_ids]),
        append_batch,
        every,
        stateful=True,
    )
