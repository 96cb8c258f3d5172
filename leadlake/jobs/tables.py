"""Jobs that build landing, raw and legacy tables and register them in the catalog.

Results read through the catalog are checkpointed eagerly, because a later job may point the same
table name at another lake.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from leadlake.feeds import FEEDS, Feed
from leadlake.functions.frames import create_literal_df, union_by_name
from leadlake.functions.parsing import parse
from leadlake.jobs.common import (
    DEFAULT_CUTOFF,
    compute_control_totals,
    create_landed_lake,
    union_per_feed,
)
from leadlake.lake import Lake
from leadlake.operators.event_days import DAY_PARTITIONS, with_event_day
from leadlake.plans import landing, legacy, workflow
from leadlake.quality.records import total_amount
from leadlake.quality.tables import (
    column_inventory,
    column_volume,
    day_coverage,
    text_volume,
)
from leadlake.session import checkpoint_reliably, run_concurrently
from leadlake.sources import catalog
from leadlake.sources.archive import Archive


def landing_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the landing folders as text tables and report the data volume per column."""
    landing.register_landing(create_landed_lake(spark, folder))
    return checkpoint_reliably(
        union_per_feed(
            lambda feed: text_volume(spark.table(landing.landing_name(feed)))
        )
    )


def landing_delimited_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the landing folders as plain delimited tables and profile each column."""
    lake = create_landed_lake(spark, folder)
    landing.register_delimited(lake)
    return checkpoint_reliably(
        union_by_name(
            column_volume(landing.delimited_table(lake, feed)) for feed in FEEDS
        )
    )


def source_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Build the raw source layer and return the row count and total amount per feed and day."""
    lake = create_landed_lake(spark, folder)
    landing.build_raw_source(lake)
    date_cols = ("event_date", *DAY_PARTITIONS)
    return union_per_feed(
        lambda feed: compute_control_totals(
            lake.raw_source(feed).read(), feed, *date_cols
        )
    )


def legacy_source_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build date-partitioned text tables and return row, ID and amount totals per feed and day."""
    lake = create_landed_lake(spark, folder)
    legacy.build_dated_tables(lake)

    def compute_daily_totals(feed: Feed) -> DataFrame:
        df = legacy.dated_table(lake, feed).read()
        if "revenue" in feed.fields:
            df = df.withColumn("revenue", parse(col("revenue"), "double"))
        return df.groupBy("dt").agg(
            count("*").alias("row_count"),
            count_distinct(feed.key[0]).alias("distinct_ids"),
            total_amount(feed).alias("amount"),
        )

    return union_per_feed(compute_daily_totals)


def load_register_check(spark: SparkSession, folder: str) -> DataFrame:
    """Load, register and validate the source layer, then report days and rows via the catalog."""
    lake = create_landed_lake(spark, folder)
    workflow.load_and_register(lake)
    return checkpoint_reliably(
        union_by_name(day_coverage(lake.source(feed)) for feed in FEEDS)
    )


def discover_new_partitions(
    spark: SparkSession, folder: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count catalog partitions and rows before and after discovering days from ``cutoff`` onward.

    The tables are then dropped and re-registered, which must not lose any partitions or rows.
    """
    archive = Archive(spark, folder)
    lake = Lake.fresh(spark)

    def load_and_discover_partitions(feed: Feed) -> list:
        table = lake.source(feed)
        df = with_event_day(archive.rows(feed), feed)

        def get_validated_counts(expected_rows: int) -> list[int]:
            partition_count = catalog.count_partitions(spark, table.spec.name)
            return [partition_count, catalog.check_table(table, expected_rows)]

        initial_write = table.append(df.filter(col("event_date") < cutoff))
        workflow.register_source(lake, [feed])
        counts_before = get_validated_counts(initial_write.rows)
        incremental_write = table.append(df.filter(col("event_date") >= cutoff))
        workflow.discover_source_days(lake, [feed])
        discovered_count = catalog.count_partitions(spark, table.spec.name)
        workflow.register_source(lake, [feed])
        counts_after = get_validated_counts(initial_write.rows + incremental_write.rows)
        if discovered_count != counts_after[0]:
            raise catalog.TableCheckError(
                f"{table.spec.name} missed some of its new days"
            )
        return [table.spec.short_name, *counts_before, *counts_after]

    return create_literal_df(
        spark,
        run_concurrently(spark, load_and_discover_partitions, FEEDS),
        "table_name string, partitions_before bigint, rows_before bigint, "
        "partitions_after bigint, rows_after bigint",
    )


def register_flat_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write and register unpartitioned tables, then profile each column via the catalog.

    Registration runs twice to simulate a scheduled rerun; the second call is a no-op.
    """
    archive = Archive(spark, folder)
    lake = Lake.fresh(spark)
    run_concurrently(
        spark,
        lambda feed: legacy.write_flat_table(lake, feed, archive.rows(feed)),
        FEEDS,
    )
    legacy.register_flat(lake)
    legacy.register_flat(lake)
    return checkpoint_reliably(
        union_by_name(column_inventory(legacy.flat_table(lake, feed)) for feed in FEEDS)
    )
