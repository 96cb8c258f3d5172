"""Exact medians of integers, computed from histograms without collecting each group's values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from leadlake.operators.lookup import lookup_join
from leadlake.operators.skew import find_hot_keys
from leadlake.operators.timeline import running

VALUES_PER_SLICE = 65_536


def histogram_median(
    histogram: DataFrame, key: str, value_col: str, count_col: str
) -> DataFrame:
    """Return the ``median`` per key, averaging the two middle values when the count is even.

    ``histogram`` must have one row per key and non-null value, with that value's frequency.
    """
    totals = histogram.groupBy(key).agg(F.sum(count_col).alias("_size"))
    counts = histogram.select(key, value_col, col(count_col).alias("_so_far"))
    slice_id = floor(col(value_col) / VALUES_PER_SLICE)
    hot_keys = find_hot_keys(histogram, key)
    cumulative = running(
        counts, key, [value_col], slice_id, {"_so_far": F.sum}, hot_keys
    )
    midpoint_offset = 2 * col("_so_far") - col("_size")
    lower = F.min(when(midpoint_offset >= 0, col(value_col)))
    upper = F.min(when(midpoint_offset > 0, col(value_col)))
    with_totals = lookup_join(cumulative, totals, key, hot=hot_keys)
    return with_totals.groupBy(key).agg(((lower + upper) / 2).alias("median"))
