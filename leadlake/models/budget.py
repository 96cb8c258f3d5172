"""Reallocate a fixed budget across campaigns using their saturating spend-response curves.

The curves are fitted on observational rather than experimental data. The allocation therefore keeps
each campaign near its current spend and leaves campaigns not marked as responsive unchanged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from leadlake.session import checkpoint_reliably

# Bounds on the proposed spend, as multiples of the current daily spend.
LEAST_SCALE, GREATEST_SCALE = 0.5, 2.0
SEARCH_POINTS, SEARCH_PASSES = 32, 3


def allocate_budget(curves: DataFrame) -> DataFrame:
    """Add ``proposed_daily_spend`` and ``expected_daily_gain``, keeping total spend constant.

    The curves are concave, so revenue is maximized when marginal revenue is equal across all
    campaigns that are not at a bound. That value is found by an iteratively refined grid search
    with one aggregation per pass.
    """
    curves = checkpoint_reliably(curves)
    responsive_curves = curves.filter("responsive")
    current_spend = col("daily_spend")
    budget, low, high = responsive_curves.select(
        F.sum("total_spend"),
        F.min(_level_at(current_spend * LEAST_SCALE)),
        F.max(_level_at(current_spend * GREATEST_SCALE)),
    ).first()
    proposed_spend = current_spend
    if budget:
        for _ in range(SEARCH_PASSES):
            levels = np.geomspace(low, high, SEARCH_POINTS).tolist()
            grid_df = responsive_curves.select(
                "*", posexplode(lit(levels)).alias("no", "level")
            )
            total_spend = F.sum(col("day_count") * _spend_at(col("level")))
            spend_by_level = grid_df.groupBy("no").agg(total_spend).collect()
            totals = [total for _, total in sorted(spend_by_level)]
            upper_index = int(
                np.clip(np.searchsorted(totals, budget), 1, SEARCH_POINTS - 1)
            )
            low = levels[upper_index - 1]
            high = levels[upper_index]
        # Interpolate between the two closest allocations to match the budget exactly.
        gap = totals[upper_index] - totals[upper_index - 1]
        weight = (budget - totals[upper_index - 1]) / gap if gap else 0.0
        interpolated_spend = (1 - weight) * _spend_at(lit(low)) + weight * _spend_at(
            lit(high)
        )
        proposed_spend = when(col("responsive"), interpolated_spend).otherwise(
            current_spend
        )
    gain = _response(col("proposed_daily_spend")) - _response(current_spend)
    return curves.withColumn("proposed_daily_spend", proposed_spend).withColumn(
        "expected_daily_gain", zeroifnull(gain)
    )


def _response(spend: Column) -> Column:
    return try_divide(col("ceiling") * spend, spend + col("half_saturation"))


def _level_at(spend: Column) -> Column:
    """Return the level, 1 / sqrt(marginal revenue), at ``spend``. Spend is linear in this level."""
    return (spend + col("half_saturation")) / sqrt(
        col("ceiling") * col("half_saturation")
    )


def _spend_at(level: Column) -> Column:
    unconstrained_spend = level * sqrt(col("ceiling") * col("half_saturation")) - col(
        "half_saturation"
    )
    current_spend = col("daily_spend")
    return least(
        greatest(unconstrained_spend, current_spend * LEAST_SCALE),
        current_spend * GREATEST_SCALE,
    )
