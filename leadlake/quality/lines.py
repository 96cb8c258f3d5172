"""Line-level audits of landed CSV files, using the same parser as the strict load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from leadlake.feeds import Feed
from leadlake.functions.frames import union_by_name
from leadlake.lake import Lake
from leadlake.operators.cleaning import trim_text
from leadlake.sources.archive import HEADER_LINE_NO
from leadlake.sources.csv_files import validate_lines
from leadlake.sources.tables import Table, TableSpec

QUARANTINE = TableSpec(
    "quality.quarantine",
    "file_name string, line_no bigint, line string, reason string, feed string",
    ("feed",),
)


def malformed_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw lines that the strict load rejects, each with its ``reason``."""
    data_lines_df = lines_df.filter(
        (col("line_no") != HEADER_LINE_NO) & (col("line") != "")
    )
    return (
        validate_lines(data_lines_df, feed)
        .filter(col("fault").isNotNull())
        .select("file_name", "line_no", "line", col("fault").alias("reason"))
    )


def quarantine(lake: Lake, lines_by_feed: Mapping[Feed, DataFrame]) -> Table:
    """Overwrite the given feeds' quarantine partitions with their malformed lines."""
    table = lake.table(QUARANTINE)
    rejected_df = union_by_name(
        malformed_lines(lines_df, feed).withColumn("feed", lit(feed.name))
        for feed, lines_df in lines_by_feed.items()
    )
    table.overwrite_partitions(
        rejected_df, [f"feed={feed.name}" for feed in lines_by_feed]
    )
    return table


def count_lines_by_outcome(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row of counts: header, empty, malformed, no event time, duplicate and written.

    Lines are parsed once, and only the record keys of loadable lines are shuffled.
    """
    outcome = (
        when(col("line_no") == HEADER_LINE_NO, "header")
        .when(col("line") == "", "empty")
        .when(col("fault").isNotNull(), "malformed")
        .when(col("record")[feed.event_time].isNull(), "untimed")
        .otherwise("loadable")
    )
    is_loadable = col("fate") == "loadable"
    key_cols = [when(is_loadable, col("record")[name]).alias(name) for name in feed.key]
    classified_df = (
        validate_lines(lines_df, feed)
        .withColumn("fate", outcome)
        .select("fate", *key_cols)
    )
    counts_df = trim_text(classified_df).groupBy("fate", *feed.key).count()

    def count_lines_where(condition):
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return counts_df.agg(
        count_lines_where(lit(True)).alias("line_count"),
        count_lines_where(col("fate") == "header").alias("header_lines"),
        count_lines_where(col("fate") == "empty").alias("empty_lines"),
        count_lines_where(col("fate") == "malformed").alias("malformed_lines"),
        count_lines_where(col("fate") == "untimed").alias("untimed_rows"),
        (count_lines_where(is_loadable) - count_if(is_loadable)).alias(
            "duplicate_rows"
        ),
        count_if(is_loadable).alias("written_rows"),
    )
