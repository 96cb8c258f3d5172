"""Jobs that replay an archive through the streaming queries.

Input is replayed in a few batches, in landing order. After each batch, the query resumes from its
checkpoint, processes the new data and stops. Each job returns the final state of its output table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, LEADS, MESSAGES, Feed
from leadlake.lake import Lake
from leadlake.sources.archive import Archive, split_into_periods
from leadlake.sources.tables import TableSpec
from leadlake.streaming import kpis, leads, messages

REPLAY_BATCHES = 3


def stream_ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest message CSV files as they arrive, writing each message exactly once across restarts."""
    archive = Archive(spark, folder)
    lake = Lake.fresh(spark)
    for period in split_into_periods([archive.lines(MESSAGES)], REPLAY_BATCHES):
        archive.restore_landing(lake, [MESSAGES], period)
        messages.load_csv_messages(lake).awaitTermination()
    return lake.source(MESSAGES).read()


def stream_bounded_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and deduplicate messages within a seven-day watermark, dropping older rows.

    The watermark only advances between batches, so the archive is replayed one week at a time.
    """
    archive = Archive(spark, folder)
    lake = Lake.fresh(spark)
    for _ in archive.play_inbox(lake, MESSAGES, "week"):
        messages.load_recent_messages(lake).awaitTermination()
    return _stored(lake, messages.RECENT_MESSAGES)


def stream_campaign_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich incoming messages with their lead's campaign and source from a static lookup table."""
    lake = Lake.fresh(spark)
    messages.store_lead_origins(lake, Archive(spark, folder).leads)
    return _stored(
        _replay_archive(lake, folder, [MESSAGES], messages.tag_messages),
        messages.TAGGED_MESSAGES,
    )


def stream_channel_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain message and late-arrival counts per day, channel and sender."""
    lake = _replay_archive(
        Lake.fresh(spark), folder, [MESSAGES], kpis.keep_channel_messages
    )
    return _stored(lake, kpis.CHANNEL_MESSAGES)


def stream_daily_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily booking and revenue totals, retracting superseded booking versions."""
    lake = _replay_archive(
        Lake.fresh(spark), folder, [APPOINTMENTS], kpis.keep_daily_bookings
    )
    return kpis.daily_bookings(lake)


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the daily summary from the spend, leads and messages streams."""
    lake = _replay_archive(
        Lake.fresh(spark), folder, [ADS_SPEND, LEADS, MESSAGES], kpis.keep_daily_summary
    )
    return _stored(lake, kpis.LIVE_SUMMARY)


def stream_campaign_lead_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain touch counts per campaign over a one-day sliding window."""
    return leads.lead_rate(
        _replay_archive(Lake.fresh(spark), folder, [LEADS], leads.keep_lead_rate)
    )


def stream_lead_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Join the touch and booking streams, matching bookings made within seven days after a touch."""
    lake = _replay_archive(
        Lake.fresh(spark), folder, [LEADS, APPOINTMENTS], leads.match_conversions
    )
    return _stored(lake, leads.CONVERSIONS)


def stream_unanswered_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a work queue of leads who have sent a message since the last agent message."""
    lake = _replay_archive(
        Lake.fresh(spark), folder, [MESSAGES], leads.keep_waiting_leads
    )
    return _stored(lake, leads.WAITING_LEADS)


def _replay_archive(
    lake: Lake,
    folder: str,
    feeds: Sequence[Feed],
    start: Callable[[Lake], StreamingQuery],
) -> Lake:
    archive = Archive(lake.spark, folder)
    for period in split_into_periods(
        [archive.rows(feed) for feed in feeds], REPLAY_BATCHES
    ):
        archive.restore_inbox(lake, feeds, period)
        start(lake).awaitTermination()
    return lake


def _stored(lake: Lake, spec: TableSpec) -> DataFrame:
    return lake.table(spec).read().drop(*spec.partition_by)
