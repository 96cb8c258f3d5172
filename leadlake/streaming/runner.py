"""Helpers for reading a lake's feeds as streams and starting streaming queries."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    current_timestamp,
    lit,
    struct,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from leadlake.feeds import Feed
from leadlake.lake import Lake
from leadlake.session import STATE_STORE_SETTINGS, default_settings, working_copy
from leadlake.sources.archive import delivery_schema
from leadlake.sources.csv_files import read_strict
from leadlake.sources.files import FileSystem

# A backlog is processed in micro-batches of this size.
MAX_BATCH_BYTES = 256 << 30
CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def read_inbox_stream(lake: Lake, feed: Feed) -> DataFrame:
    """Read the typed Parquet deliveries in the feed's inbox as a stream."""
    return (
        _create_stream_reader(lake)
        .schema(delivery_schema(feed))
        .parquet(lake.inbox_folder(feed))
    )


def read_csv_stream(lake: Lake, feed: Feed) -> DataFrame:
    """Read the well-formed CSV records in the feed's landing folder as a stream."""
    return read_strict(_create_stream_reader(lake), lake.landing_folder(feed), feed)


def deduplicate_stream(
    df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Emit each distinct row in the first batch that contains it, unless it is in ``existing_df``.

    Unlike ``dropDuplicates``, this aggregation combines duplicates before the shuffle. A row is new
    if its first-seen and last-seen batch timestamps are equal.
    """
    timestamped_df = df.withColumn("_batch", unix_millis(current_timestamp()))
    if existing_df is not None:
        timestamped_df = timestamped_df.unionByName(
            existing_df.withColumn("_batch", lit(0))
        )
    seen_df = timestamped_df.groupBy(*df.columns).agg(
        F.min("_batch").alias("_first"), F.max("_batch").alias("_last")
    )
    return seen_df.filter("_first = _last AND _first > 0").select(*df.columns)


def build_version_changelog(df: DataFrame, key: str, version: Column) -> DataFrame:
    """Emit changes to each key's minimum ``version``: ``sign`` is 1 for the new, -1 for the old.

    An aggregation does not expose its previous result, so the state holds each key's distinct
    versions with their batch timestamps. Reduce the rows of hot keys before calling this.
    """
    batch_ts = current_timestamp()
    timestamped_df = df.select(key, version.alias("version"), batch_ts.alias("batch"))
    history_df = timestamped_df.groupBy(key).agg(
        collect_set(struct("version", "batch")).alias("offers")
    )
    prior_versions = F.filter("offers", lambda entry: entry["batch"] != col("batch"))
    min_versions = history_df.withColumn("batch", batch_ts).select(
        array_min("offers")["version"].alias("new"),
        array_min(prior_versions)["version"].alias("old"),
    )
    changed_df = min_versions.filter("new IS DISTINCT FROM old")
    changelog = changed_df.selectExpr("stack(2, 1L, new, -1L, old) AS (sign, version)")
    return changelog.filter("version IS NOT NULL")


def get_batch_key(lake: Lake, name: str, batch_id: int) -> str:
    """Return a batch's idempotency key, stable across retries and unique across checkpoints."""
    metadata_path = lake.path("progress", name, "metadata")
    return f"{json.loads(FileSystem(lake.spark, metadata_path).read_note(metadata_path))['id']}-{batch_id}"


def start_batches(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch's new or updated rows and its id.

    The query resumes from the checkpoint for ``name``, if one exists. Each batch can be read any
    number of times. Batches of a ``stateful`` stream are materialized first, so that state is
    loaded and updated only once.

    State is stored in RocksDB unless the session or checkpoint sets another provider. Spark's
    default keeps state on the heap and, after a short run, rebuilds it from every earlier batch.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful query's own session, so run the
        # downstream work in the lake's session.
        with working_copy(batch_df, reader=lake.spark) as materialized_df:
            process_batch(materialized_df, batch_id)

    writer = stream.writeStream.outputMode("update")
    writer = writer.foreachBatch(materialize_and_process if stateful else process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A changelog makes batches cheaper but is replayed on restart, so it suits long-running queries.
    state_store_settings = {
        **STATE_STORE_SETTINGS,
        CHANGELOG_CHECKPOINTING_KEY: str(bool(every)).lower(),
    }
    with default_settings(
        stream.sparkSession, state_store_settings if stateful else {}
    ):
        return writer.option("checkpointLocation", lake.path("progress", name)).start()


def _create_stream_reader(lake: Lake) -> DataStreamReader:
    return lake.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
