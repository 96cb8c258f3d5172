"""Setup and aggregation helpers shared by several jobs."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from leadlake.feeds import FEEDS, Feed
from leadlake.functions.frames import union_by_name
from leadlake.lake import Lake
from leadlake.quality.records import total_amount
from leadlake.sources.archive import ALL_TIME, Archive, Period

# Default date for splitting the archive into earlier and later deliveries.
DEFAULT_CUTOFF = datetime.date(2026, 1, 1)


def create_landed_lake(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed] = FEEDS,
    landed: Period = ALL_TIME,
) -> Lake:
    """Create a lake and restore the archive's CSV deliveries into its landing zone."""
    lake = Lake.fresh(spark)
    Archive(spark, folder).restore_landing(lake, feeds, landed)
    return lake


def union_per_feed(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for all four feeds, adding a ``feed`` column."""
    return union_by_name(
        build_df(feed).select(lit(feed.name).alias("feed"), "*") for feed in FEEDS
    )


def compute_control_totals(df: DataFrame, feed: Feed, *group_cols: str) -> DataFrame:
    """Compute the ``row_count`` and ``amount`` totals used to reconcile a load with its source."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), total_amount(feed).alias("amount")
    )
