"""Jobs that load CSV deliveries into the cleaned source layer."""

from __future__ import annotations

import datetime
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, FEEDS, LEADS, MESSAGES, Feed
from leadlake.functions.frames import union_by_name
from leadlake.jobs.common import (
    DEFAULT_CUTOFF,
    compute_control_totals,
    create_landed_lake,
    union_per_feed,
)
from leadlake.lake import Lake
from leadlake.operators.event_days import DAY_PARTITIONS, event_instant
from leadlake.plans.ingest import LoadMode, LoadOptions, ingest, load_summed_spend
from leadlake.session import checkpoint_reliably
from leadlake.sources.archive import Archive, Period
from leadlake.sources.tables import WriteResult

log = logging.getLogger(__name__)


class SimulatedFailure(Exception):
    """Raised to deliberately abort a load and test recovery on restart."""


def ingest_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load of all four feeds; return row counts and amounts per feed and day."""
    lake = create_landed_lake(spark, folder)
    ingest(lake, LoadMode.FULL)
    return union_per_feed(
        lambda feed: compute_control_totals(
            lake.source(feed).read(), feed, *DAY_PARTITIONS
        )
    )


def ingest_incremental_load(
    spark: SparkSession, folder: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Run three incremental loads; return each run's row counts and high-water marks.

    The first run sees deliveries before ``cutoff``, the second all, and the third no new data.
    """
    lake = create_landed_lake(spark, folder, landed=Period(before=cutoff))
    first_run_df = _run_incremental_load(lake, 1)
    Archive(spark, folder).restore_landing(lake, landed=Period(since=cutoff))
    return union_by_name(
        [first_run_df, _run_incremental_load(lake, 2), _run_incremental_load(lake, 3)]
    )


def ingest_restart_after_stop(
    spark: SparkSession, folder: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Abort and restart an incremental load; return row counts and amounts per feed and day.

    The load fails after leads are committed, while messages are staged but uncommitted. Recovery
    needs no special step: uncommitted output is invisible and does not advance the high-water mark.
    """

    def fail_on_messages(feed: Feed, result: WriteResult) -> None:
        if feed == MESSAGES:
            raise SimulatedFailure(f"{result.rows} new messages were left unfinished")

    lake = _create_partially_loaded_lake(
        spark, folder, cutoff, LoadOptions(in_order=True)
    )
    try:
        ingest(
            lake,
            LoadMode.INCREMENTAL,
            FEEDS,
            LoadOptions(in_order=True, gate=fail_on_messages),
        )
    except SimulatedFailure as exc:
        log.info("restarting the load: %s", exc)
    ingest(lake, LoadMode.INCREMENTAL, FEEDS, LoadOptions(in_order=True))
    return _compute_daily_totals(lake)


def ingest_lookback_load(
    spark: SparkSession,
    folder: str,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    lookback_days: int = 7,
) -> DataFrame:
    """Load incrementally with a lookback window for late rows; return daily counts and amounts.

    The first run sees deliveries before ``cutoff``. The second sees all of them and appends each
    new record whose event time is at most ``lookback_days`` behind the high-water mark.
    """
    options = LoadOptions(lookback_days=lookback_days)
    lake = _create_partially_loaded_lake(spark, folder, cutoff, options)
    ingest(lake, LoadMode.INCREMENTAL, FEEDS, options)
    return _compute_daily_totals(lake)


def ingest_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the leads files; return the stored table, one cleaned row per lead."""
    return _load_feed(spark, folder, LEADS)


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the messages files; return the stored table, one cleaned row per message."""
    return _load_feed(spark, folder, MESSAGES)


def ingest_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the appointments files; return the stored table, one cleaned row per booking."""
    return _load_feed(spark, folder, APPOINTMENTS)


def ingest_ads_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Load the spend files; return the stored table, one row per campaign and day."""
    return _load_feed(spark, folder, ADS_SPEND)


def ingest_reload_days(
    spark: SparkSession, folder: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Run two full loads of messages into one table; report which load wrote each partition.

    The second load (deliveries from ``cutoff`` onward) overwrites every date partition it has rows
    for. A single late row triggers an overwrite, so full loads should be given complete days.
    """
    lake = create_landed_lake(spark, folder, [MESSAGES], Period(before=cutoff))
    ingest(lake, LoadMode.FULL, [MESSAGES])
    reload_lake = replace(lake, landing_root=lake.path("later_landing"))
    Archive(spark, folder).restore_landing(
        reload_lake, [MESSAGES], Period(since=cutoff)
    )
    reloaded_partitions = (
        ingest(reload_lake, LoadMode.FULL, [MESSAGES]).written[MESSAGES.name].partitions
    )
    table = lake.source(MESSAGES)
    load_no = when(table.partition_name().isin(*reloaded_partitions), 2).otherwise(1)
    return (
        table.read()
        .groupBy("event_date", *DAY_PARTITIONS)
        .agg(count("*").alias("row_count"), F.max("msg_ts").alias("last_msg_ts"))
        .select("event_date", "row_count", load_no.alias("load_no"), "last_msg_ts")
    )


def spend_sum_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed spend records, summing duplicates per campaign and day; return the stored rows."""
    table = load_summed_spend(Lake.fresh(spark), Archive(spark, folder).ads_spend)
    return table.read().select(*ADS_SPEND.fields, "report_count")


def _load_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    lake = create_landed_lake(spark, folder, [feed])
    ingest(lake, LoadMode.FULL, [feed])
    return lake.source(feed).read()


def _create_partially_loaded_lake(
    spark: SparkSession, folder: str, cutoff: datetime.date, options: LoadOptions
) -> Lake:
    """Create a lake with deliveries before ``cutoff`` loaded and the rest landed but not loaded."""
    lake = create_landed_lake(spark, folder, landed=Period(before=cutoff))
    ingest(lake, LoadMode.INCREMENTAL, FEEDS, options)
    Archive(spark, folder).restore_landing(lake, landed=Period(since=cutoff))
    return lake


def _compute_daily_totals(lake: Lake) -> DataFrame:
    return union_per_feed(
        lambda feed: compute_control_totals(
            lake.source(feed).read(), feed, "event_date"
        )
    )


def _run_incremental_load(lake: Lake, run_no: int) -> DataFrame:
    report = ingest(lake, LoadMode.INCREMENTAL)

    def compute_load_metrics(feed: Feed) -> DataFrame:
        source_df = lake.source(feed).read()
        return source_df.select(
            lit(run_no).alias("run_no"),
            lit(report.written[feed.name].rows).cast("long").alias("appended_rows"),
            count("*").alias("stored_rows"),
            F.max(event_instant(feed)).alias("high_water_mark"),
        )

    # Materialize the metrics now, before the next run modifies the tables.
    return checkpoint_reliably(union_per_feed(compute_load_metrics))
