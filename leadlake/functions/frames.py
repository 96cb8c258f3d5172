"""Helpers for building and combining DataFrames without starting Python workers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, inline, lit, struct

from leadlake.functions.schemas import column_types

SMALL_INPUT_BYTES = 16 << 20
MOST_BROADCAST_ROWS = 100_000
# The size Spark reports for an input with no size statistics.
UNKNOWN_SIZE_BYTES = (1 << 63) - 1


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a load report, from literals. ``rows`` may be empty."""
    types = column_types(schema)

    def to_literals(row: Sequence) -> list[Column]:
        return [
            lit(value).cast(types[name]).alias(name) for name, value in zip(types, row)
        ]

    single_row_df = spark.range(1, numPartitions=1)
    structs = [struct(*to_literals(row)) for row in rows]
    if not structs:
        return single_row_df.select(*to_literals([None] * len(types))).filter(
            lit(False)
        )
    return single_row_df.select(inline(array(*structs)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into each filter, which is expensive for
    parsing expressions. The optimizer does not push down filters on a generator's output.
    """
    return explode(array(value))


def is_small_input(df: DataFrame) -> bool:
    """Check if the total input size is below ``SMALL_INPUT_BYTES``. Unknown sizes count as large."""
    return sum(size for _, size in _iter_input_sizes(df)) < SMALL_INPUT_BYTES


def get_input_file_bytes(df: DataFrame) -> int:
    """Return the total input file size, ignoring other inputs, whose sizes are only estimates."""
    return sum(size for is_file_source, size in _iter_input_sizes(df) if is_file_source)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``MOST_BROADCAST_ROWS`` rows.

    The rows collected for the check are reused for the broadcast, so a small DataFrame is computed
    only once. A larger one is returned unchanged for a shuffle join.
    """
    arrow_table = df.limit(MOST_BROADCAST_ROWS + 1).toArrow()
    if arrow_table.num_rows > MOST_BROADCAST_ROWS:
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def semi_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in ``other_df``, using null-safe equality."""
    return _null_safe_join(rows, other_df, key, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``other_df``, using null-safe equality."""
    return _null_safe_join(rows, other_df, key, "left_anti")


def prefilter_by_keys(
    table_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    unless_small: bool = False,
) -> DataFrame:
    """Filter a table to a batch's keys if the batch is small; otherwise return it unchanged.

    Spark can broadcast a small batch for the semi join, so the table is scanned but not shuffled.
    With a large batch, the join would add another shuffle of the table.

    Args:
        unless_small: Skip filtering a small table, to avoid rereading the batch for its keys.
    """
    if unless_small and is_small_input(table_df):
        return table_df
    return semi_join(table_df, batch_df, key) if is_small_input(batch_df) else table_df


def _iter_input_sizes(df: DataFrame) -> Iterator[tuple[bool, int]]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        size = leaf.stats().sizeInBytes()
        yield leaf.nodeName() == "LogicalRelation" and size < UNKNOWN_SIZE_BYTES, size


def _null_safe_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select(*[col(name).alias(f"_other_{name}") for name in key])
    conditions = [col(name).eqNullSafe(col(f"_other_{name}")) for name in key]
    return rows.join(keys_df, reduce(operator.and_, conditions), how)
