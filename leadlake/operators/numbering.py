"""Consecutive global row numbers without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from leadlake.session import checkpoint_reliably

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
POSITION_MASK = (1 << 33) - 1


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add ``output_col`` with row numbers in ascending sort order, starting at ``after + 1``.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    sizes are collected, to compute the offsets. Range bounds are sampled, so the sorted rows are
    checkpointed: the sizes and the result must use the same partitions, even after executor loss.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    indexed = checkpoint_reliably(
        sorted_rows.withColumns({"_range": spark_partition_id(), "_position": position})
    )
    sizes = dict(indexed.groupBy("_range").count().collect())
    preceding_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=after + 1)
    )
    row_number = expr(f"array({offsets_sql})[_range] + _position")
    return indexed.select(*rows.columns, row_number.alias(output_col))
