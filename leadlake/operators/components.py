"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter,
and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from leadlake.operators import skew
from leadlake.operators.lookup import lookup_join
from leadlake.session import checkpoint_reliably, working_copy


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component."""
    next_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    while True:
        # With checkpoints alone, Spark's size estimate would be squared at every step, until
        # computing the estimate takes longer than the step itself.
        with working_copy(next_edges.filter("high <> low").distinct()) as current_edges:
            endpoints = current_edges.selectExpr(
                "stack(2, high, 1, low, 0) AS (node, downward)"
            )
            degrees = endpoints.groupBy("node").agg(
                count("*").alias("degree"), F.max("downward").alias("downward")
            )
            # The graph has converged to stars once all nodes with a smaller neighbour have degree 1.
            num_unconverged, max_degree = degrees.selectExpr(
                "count_if(downward = 1 AND degree > 1)", "max(degree)"
            ).first()
            if not num_unconverged:
                return checkpoint_reliably(current_edges.toDF("node", "root"))
            hot_nodes = (
                skew.find_hot_keys(endpoints, "node")
                if max_degree >= skew.HOT_KEY_ROWS
                else []
            )
            next_edges = _small_star(
                checkpoint_reliably(_large_star(current_edges, hot_nodes)), hot_nodes
            )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, hot_nodes: list) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).toDF("low", "lowest")
    joined = lookup_join(edges, min_neighbours, "low", "left", hot_nodes)
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, hot_nodes: list) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return lookup_join(edges, _min_neighbours(edges), "high", hot=hot_nodes).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )
