"""Profiling of stored tables, queried through the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    element_at,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from leadlake.quality.records import value_counts
from leadlake.sources import catalog
from leadlake.sources.tables import Table


def day_coverage(table: Table) -> DataFrame:
    """Return one row with a registered source table's partition count, row count and date range."""
    partition_count = catalog.count_partitions(table.spark, table.spec.name)
    return catalog.open_table(table).select(
        lit(table.spec.short_name).alias("table_name"),
        lit(partition_count).cast("long").alias("partition_count"),
        F.count("*").alias("row_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def column_inventory(table: Table) -> DataFrame:
    """Return the position, data type and non-null count of each column in a registered table."""
    df = catalog.open_table(table)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled_count"),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    stats_df = df.select(array(*column_stats).alias("columns"))
    return stats_df.select(
        lit(table.spec.short_name).alias("table_name"), inline("columns")
    )


def column_volume(table: Table) -> DataFrame:
    """Return the position, type and :func:`text_volume` metrics per column of a registered table.

    ``total_chars`` is null for non-string columns.
    """
    df = catalog.open_table(table)
    column_names = lit(df.columns)
    ordinal = array_position(column_names, F.col("column_name")).cast("int")
    data_type = element_at(lit([dtype for _, dtype in df.dtypes]), ordinal)
    # Adding 0 normalizes -0.0 to 0.0.
    double_cols = {
        name: F.col(name) + 0 for name, dtype in df.dtypes if dtype == "double"
    }
    string_df = df.withColumns(
        {name: col.cast("string") for name, col in double_cols.items()}
    )
    return text_volume(string_df).select(
        lit(table.spec.short_name).alias("table_name"),
        "column_name",
        ordinal.alias("ordinal"),
        data_type.alias("data_type"),
        "row_count",
        "filled_count",
        "distinct_count",
        when(data_type == "string", F.col("total_chars")).alias("total_chars"),
    )


def text_volume(string_df: DataFrame) -> DataFrame:
    """Return row, non-null, distinct and character counts per column of an all-string DataFrame."""
    value, count = F.col("value"), F.col("count")
    return (
        value_counts(string_df, string_df.columns)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNotNull(), count).otherwise(0)).alias("filled_count"),
            F.count(value).alias("distinct_count"),
            F.sum(zeroifnull(length(value)) * count).alias("total_chars"),
        )
    )
