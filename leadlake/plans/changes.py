"""Key-based merges for late-arriving, duplicate and updated rows.

Each function applies one load to a stored table and rewrites only the affected data.
Loads are idempotent, so a failed run can safely be retried.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, LEADS, MESSAGES, Feed
from leadlake.functions.frames import (
    broadcast_if_small,
    semi_join,
    prefilter_by_keys,
    union_by_name,
)
from leadlake.lake import Lake
from leadlake.operators.cleaning import (
    drop_missing_required,
    lowercase_channel,
    trim_and_drop_missing,
)
from leadlake.operators.dedupe import landing_order, recency_rank, version_rank
from leadlake.operators.event_days import (
    DAY_PARTITIONS,
    DAY_SCHEMA,
    day_parts,
    with_event_day,
)
from leadlake.operators.merge import insert_new, replace_keys
from leadlake.operators.numbering import with_global_row_number
from leadlake.plans import consumption, curated
from leadlake.session import working_copy
from leadlake.sources.tables import Table, TableSpec, WriteResult

log = logging.getLogger(__name__)

MERGED_MESSAGES = TableSpec(
    "source.messages_merged",
    f"{MESSAGES.schema}, landed_at timestamp, {DAY_SCHEMA}",
    DAY_PARTITIONS,
)
CURRENT_APPOINTMENTS = TableSpec(
    "source.appointments_current",
    f"{APPOINTMENTS.schema}, landed_at timestamp, {DAY_SCHEMA}",
    DAY_PARTITIONS,
)
RESTATED_SPEND = TableSpec(
    "source.ads_spend_restated",
    f"{ADS_SPEND.schema}, first_spend double, deliveries bigint, landed_at timestamp, "
    f"landings array<timestamp>, {DAY_SCHEMA}",
    DAY_PARTITIONS,
)
STABLE_CAMPAIGN_KEYS = TableSpec(
    "consumption.dim_campaign_stable", "campaign string, sk int, first_load date"
)
CHANNEL_MESSAGES_BY_DAY = TableSpec(
    "consumption.fact_channel_messages_by_day",
    "dt date, channel string, from_side string, total_messages bigint, refreshed boolean, "
    "y int, m int, d int",
    DAY_PARTITIONS,
)


def merge_records(lake: Lake, feed: Feed, load: DataFrame) -> WriteResult:
    """Merge a typed batch into the feed's cleaned source table, which downstream layers read.

    Keeps the earliest touch per lead, the first delivery per message, and the latest delivery of a
    booking or of daily spend, regardless of load order. Rows from CSV loads are treated as
    delivered first.
    """
    landed_micros = zeroifnull(unix_micros("landed_at"))
    precedence = {LEADS: unix_micros(LEADS.event_time), MESSAGES: landed_micros}.get(
        feed, -landed_micros
    )
    rows = lowercase_channel(trim_and_drop_missing(load, *feed.key, feed.event_time))
    return _upsert(
        lake.source_with_landings(feed), rows, feed, version_rank(feed, precedence)
    )


def merge_messages(lake: Lake, load: DataFrame) -> WriteResult:
    """Insert messages with new ids, regardless of age. Existing rows are never updated."""
    rows = with_event_day(
        lowercase_channel(trim_and_drop_missing(load, "msg_id", "msg_ts")), MESSAGES
    )
    table = lake.table(MERGED_MESSAGES)
    written = insert_new(table, rows, MESSAGES.key, landing_order(MESSAGES))
    log.info("%s: %d rows inserted", table.spec.name, written.rows)
    return written


def upsert_bookings(lake: Lake, load: DataFrame) -> WriteResult:
    """Upsert the most recently landed version of each booking, regardless of load order.

    If a rebooking moves the row to another day, both partitions are rewritten.
    """
    rows = trim_and_drop_missing(load, "booking_id", "booked_ts")
    return _upsert(
        lake.table(CURRENT_APPOINTMENTS), rows, APPOINTMENTS, recency_rank(APPOINTMENTS)
    )


def upsert_spend(lake: Lake, load: DataFrame) -> WriteResult:
    """Upsert restated spend, tracking each day's first reported amount and its delivery count.

    Each row stores all of its landing timestamps, so loads may arrive in any order.
    """
    table = lake.table(RESTATED_SPEND)
    key = list(ADS_SPEND.key)
    reports = with_event_day(trim_and_drop_missing(load, *key), ADS_SPEND)
    existing = table.read_partitions(table.partitions_of(reports))
    incoming = (
        reports.groupBy(*key, "landed_at")
        .agg(F.min("spend").alias("spend"))
        .selectExpr("*", "spend AS first_spend", "array(landed_at) AS landings")
    )
    tracked_values = struct("spend", "first_spend", "landings")

    def first_by(precedence: Column, amount_col: str) -> Column:
        return F.min(struct(precedence, isnull(amount_col), amount_col))[
            amount_col
        ].alias(amount_col)

    restated = (
        union_by_name([incoming, existing.withColumn("before", tracked_values)])
        .groupBy(*key)
        .agg(
            first_by(-unix_micros("landed_at"), "spend"),
            first_by(array_min("landings"), "first_spend"),
            sort_array(array_distinct(flatten(collect_list("landings")))).alias(
                "landings"
            ),
            F.max("before").alias("before"),
        )
        .withColumns(
            {"deliveries": size("landings"), "landed_at": array_max("landings")}
        )
    )
    with working_copy(with_event_day(restated, ADS_SPEND)) as merged:
        changed_partitions = table.partitions_of(
            merged.filter(~tracked_values.eqNullSafe(col("before")))
        )
        in_changed_partition = table.partition_name().isin(changed_partitions)
        return table.overwrite_partitions(merged.filter(in_changed_partition))


def extend_campaign_keys(
    lake: Lake, leads: DataFrame, load_date: datetime.date
) -> WriteResult:
    """Assign surrogate keys to new campaigns, continuing from the highest existing key."""
    table = lake.table(STABLE_CAMPAIGN_KEYS)
    table.finish_writes()
    existing = table.read()
    (max_key,) = existing.select(F.max("sk")).first()
    new_campaigns = curated.campaigns(leads).join(existing, "campaign", "left_anti")
    keyed = with_global_row_number(
        new_campaigns, ["campaign"], "sk", after=max_key or 0
    )
    return table.append(keyed.withColumn("first_load", lit(load_date)))


def build_message_kpi(lake: Lake, messages: DataFrame) -> WriteResult:
    """Write the message KPI partitioned by day, so each day can be refreshed independently."""
    return lake.table(CHANNEL_MESSAGES_BY_DAY).overwrite(
        _message_kpi(messages, refreshed=False)
    )


def refresh_message_kpi(
    lake: Lake, messages: Table, partitions: Collection[str]
) -> WriteResult:
    """Recompute the KPI for the given source partitions, without listing any others.

    Recomputing the counts is idempotent, unlike incrementing them.
    """
    recomputed = _message_kpi(messages.read_partitions(partitions), refreshed=True)
    return lake.table(CHANNEL_MESSAGES_BY_DAY).overwrite_partitions(
        recomputed, partitions
    )


def _upsert(table: Table, rows: DataFrame, feed: Feed, rank: Column) -> WriteResult:
    """Upsert the lowest-ranked row per key, unless the existing row has an equal or lower rank.

    Only the key, precedence and partition name of existing rows are shuffled. Their other columns
    are read only to break precedence ties.
    """
    table.finish_writes()
    key = list(feed.key)
    rank = rank.withField("landed_at", col("landed_at"))

    def get_precedence(rank_struct: Column) -> Column:
        # Wrap in a struct so nulls compare the same way as in the full rank.
        return struct(rank_struct["precedence"].alias("precedence"))

    incoming = rows.select(*key, rank.alias("offered"))
    existing = prefilter_by_keys(table.read(), incoming, key, unless_small=True).select(
        *key,
        get_precedence(rank).alias("stored"),
        table.partition_name().alias("stored_in"),
    )
    incoming_precedence = get_precedence(col("offered"))
    existing_precedence = col("stored")
    payload_cols = [
        f"offered.{name}" for name in (*feed.fields, "landed_at") if name not in key
    ]
    candidates = (
        union_by_name([incoming, existing])
        .groupBy(*key)
        .agg(*[F.min(name).alias(name) for name in ("offered", "stored", "stored_in")])
        .filter(
            existing_precedence.isNull()
            | (isnotnull("offered") & (incoming_precedence <= existing_precedence))
        )
        .select(
            *key,
            *payload_cols,
            "stored_in",
            incoming_precedence.eqNullSafe(existing_precedence).alias("tied"),
        )
    )
    with _stage_with_metrics(table, with_event_day(candidates, feed)) as (
        staged,
        tie_count,
        days,
    ):
        upserts = staged.filter("NOT tied")
        tied = staged.filter("tied")
        if not tie_count:
            return _write_upserted_rows(table, upserts, key, days)
        existing_tied = semi_join(
            table.read(), broadcast_if_small(tied.select(*key)), key
        )
        ranked = tied.join(
            existing_tied.groupBy(*key).agg(F.min(rank).alias("rival")), key
        )
        resolved = (
            ranked.filter(rank < col("rival"))
            .drop("rival")
            .withColumn("tied", lit(False))
        )
        with _stage_with_metrics(table, resolved) as (tie_updates, _, tie_days):
            return _write_upserted_rows(
                table, union_by_name([upserts, tie_updates]), key, days | tie_days
            )


@contextmanager
def _stage_with_metrics(
    table: Table, rows: DataFrame
) -> Iterator[tuple[DataFrame, int, set[str]]]:
    """Yield the materialized rows, the tie count, and the old and new partitions of updated rows.

    The metrics are observed during the write to avoid a second scan.
    """
    is_update = expr("stored_in IS NOT NULL AND NOT tied")
    observation = Observation()
    observed = rows.observe(
        observation,
        count(when(col("tied"), 1)).alias("ties"),
        collect_set(when(is_update, col("stored_in"))).alias("left"),
        collect_set(when(is_update, table.partition_name())).alias("entered"),
    )
    with working_copy(observed) as staged:
        metrics = observation.get
        yield staged, metrics["ties"], {*metrics["left"], *metrics["entered"]}


def _write_upserted_rows(
    table: Table, upserts: DataFrame, key: Sequence[str], days: set[str]
) -> WriteResult:
    """Rewrite the partitions affected by updates (``days``) and append to all others."""
    updates = drop_missing_required(upserts, "stored_in")
    if not days:
        return table.append(upserts)
    in_affected_partition = table.partition_name().isin(sorted(days))
    rewritten = replace_keys(
        table, upserts.filter(in_affected_partition), key, days, keys=updates
    )
    return rewritten + table.append(upserts.filter(~in_affected_partition))


def _message_kpi(messages: DataFrame, refreshed: bool) -> DataFrame:
    totals = consumption.channel_messages(curated.messages(messages))
    return totals.withColumns({"refreshed": lit(refreshed), **day_parts("dt")})
