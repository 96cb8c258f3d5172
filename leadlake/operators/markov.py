"""Absorbing Markov chains estimated from journeys that end in success or failure.

A chain is defined by a DataFrame of transition counts with ``state``, ``target`` (null where a
journey ends), ``steps`` (the number of transitions) and ``wins`` (how many ended in success).

The chain is solved in Spark regardless of size. A state's value is its immediate reward plus the
probability-weighted values of its successors. Substituting that equation into itself squares the
transition matrix and doubles the steps covered, so twenty doublings cover a million steps. When
squaring would inflate the row count, the solver falls back to value iteration, which adds no rows.
"""

from __future__ import annotations

from contextlib import ExitStack
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from leadlake.functions.frames import union_by_name
from leadlake.operators.lookup import lookup_join
from leadlake.operators.skew import find_hot_keys
from leadlake.session import checkpoint_reliably, working_copy

TOLERANCE = 1e-12
# Probabilities below this are lost to floating-point rounding when added to 1.
NEGLIGIBLE_PROBABILITY = 1e-18
MAX_DOUBLINGS = 64
MAX_PATHS_PER_TRANSITION = 4
SWEEPS_PER_CYCLE = 6
MAX_CYCLES = 500


class ConvergenceError(RuntimeError):
    """The solver reached its iteration limit. No approximate result is returned."""


def solve_chain(counts: DataFrame, with_visits: bool = False) -> DataFrame:
    """Return ``steps``, ``wins`` and the success probability ``value`` for each ``state``.

    ``with_visits`` adds ``visits``, the expected number of visits to a state by a journey that
    reaches it. This requires a row for each pair of states where one is reachable from the other.
    """
    counts = checkpoint_reliably(counts)
    leaves_state = ~col("state").eqNullSafe(col("target"))
    states = checkpoint_reliably(
        counts.groupBy("state").agg(
            F.sum("steps").alias("steps"),
            F.sum("wins").alias("wins"),
            F.sum(when(leaves_state, col("steps"))).alias("exits"),
        )
    )
    # Self-loops only delay the outcome, so normalize probabilities over the exits.
    transitions = lookup_join(
        counts.filter("state <> target"), states.select("state", "exits"), "state"
    )
    # The gain column counts arrivals at the target, or successes when the target is null.
    entries = [
        transitions.selectExpr(
            "state", "target", "steps / exits AS chance", "0D AS gain"
        ),
        states.selectExpr("state", "0D AS chance", "wins / exits AS gain"),
    ]
    if with_visits:
        entries.append(
            states.selectExpr("state", "state AS target", "0D AS chance", "1D AS gain")
        )
    matrix, converged = _square_transitions(
        union_by_name(entries), to_the_end=with_visits
    )

    solution = matrix.filter("target IS NULL").selectExpr("state", "gain AS value")
    if not converged:
        transitions = matrix.filter("chance > 0").drop("gain")
        solution = _iterate_values(solution.toDF("state", "direct"), transitions)
    if with_visits:
        arrivals = matrix.filter("state = target").selectExpr(
            "state", "gain AS arrivals"
        )
        solution = solution.join(arrivals, "state")
    visits = ["arrivals * steps / exits AS visits"] if with_visits else []
    value = "least(greatest(value, wins / steps), 1D) AS value"
    return states.join(solution, "state").selectExpr(
        "state", "steps", "wins", value, *visits
    )


def _square_transitions(matrix: DataFrame, to_the_end: bool) -> tuple[DataFrame, bool]:
    """Repeatedly square the transition matrix; return it and whether all journeys were absorbed.

    Stops early if the row count would grow too much, unless ``to_the_end`` is set. There is no
    subtraction, so a state that cannot reach success gets exactly 0.
    """
    with ExitStack() as stack:
        for _ in range(MAX_DOUBLINGS):
            matrix = stack.enter_context(working_copy(matrix))
            transitions = matrix.filter(col("chance") > NEGLIGIBLE_PROBABILITY)
            num_edges, num_paths = (
                transitions.selectExpr(
                    "stack(2, state, 1, 0, target, 0, 1) AS (stop, leaving, entering)"
                )
                .groupBy("stop")
                .agg(
                    F.sum("leaving").alias("leaving"),
                    F.sum("entering").alias("entering"),
                )
                .selectExpr("sum(leaving)", "sum(leaving * entering)")
                .first()
            )
            if (
                not num_edges
                or not to_the_end
                and num_paths > MAX_PATHS_PER_TRANSITION * num_edges
            ):
                return checkpoint_reliably(matrix), not num_edges
            first_hop = transitions.selectExpr(
                "state AS origin", "target AS state", "chance AS share"
            )
            two_hop_paths = lookup_join(first_hop, matrix, "state").selectExpr(
                "origin AS state",
                "target",
                "share * chance AS chance",
                "share * gain AS gain",
            )
            rewards = matrix.filter("gain > 0 OR target IS NULL").withColumn(
                "chance", lit(0.0)
            )
            pairs = union_by_name([two_hop_paths, rewards]).groupBy("state", "target")
            matrix = pairs.agg(
                F.sum("chance").alias("chance"), F.sum("gain").alias("gain")
            )
    raise ConvergenceError("some journeys never end")


def _iterate_values(rewards: DataFrame, transitions: DataFrame) -> DataFrame:
    """Iterate ``value = direct + sum(chance * value of target)`` until convergence.

    Every few sweeps, reduced rank extrapolation combines the iterates to cancel the slowest-decaying
    errors, so even chains with long absorption times converge in a few cycles.
    """
    # Self-loops carry each state's direct success probability and earlier iterates through the join.
    self_loops = rewards.selectExpr(
        "state", "state AS target", "0D AS chance", "direct"
    )
    edges = checkpoint_reliably(union_by_name([self_loops, transitions]))
    hot_targets = find_hot_keys(edges, "target")
    columns = [f"x{sweep}" for sweep in range(SWEEPS_PER_CYCLE + 1)]
    values = rewards.toDF("state", columns[0])
    for _ in range(MAX_CYCLES):
        for sweep in range(1, len(columns)):
            previous = [
                f"max(if(state = target, {name}, NULL)) AS {name}"
                for name in columns[:sweep]
            ]
            update = (
                f"max(direct) + sum(chance * {columns[sweep - 1]}) AS {columns[sweep]}"
            )
            targets = values.withColumnRenamed("state", "target")
            joined = lookup_join(edges, targets, "target", hot=hot_targets)
            values = joined.groupBy("state").agg(*map(expr, [*previous, update]))
        values = checkpoint_reliably(values)
        residual, weights = _compute_extrapolation_weights(values, columns)
        if residual < TOLERANCE:
            return values.select("state", col(columns[-1]).alias("value"))
        extrapolated = sum(
            col(name) * weight for name, weight in zip(columns[1:], weights)
        )
        values = values.select("state", extrapolated.alias(columns[0]))
    raise ConvergenceError(f"the chain's values still change by {residual}")


def _compute_extrapolation_weights(
    iterates: DataFrame, columns: list[str]
) -> tuple[float, list[float]]:
    """Return the last sweep's maximum absolute change and the extrapolation weights.

    The weights sum to 1 and minimise the combined residual.
    """
    deltas = [f"({new} - {old})" for old, new in zip(columns, columns[1:])]
    pairs = list(combinations_with_replacement(range(len(deltas)), 2))
    residual, *products = iterates.selectExpr(
        f"max(abs({deltas[-1]}))",
        *[f"sum({deltas[i]} * {deltas[j]})" for i, j in pairs],
    ).first()
    if residual < TOLERANCE:
        return residual, []
    gram = np.zeros((len(deltas), len(deltas)))
    for (i, j), product in zip(pairs, products):
        gram[i, j] = gram[j, i] = product
    # A small ridge term keeps the system solvable when the deltas are linearly dependent.
    weights = np.linalg.solve(
        gram + 1e-15 * np.diag(gram.diagonal()), np.ones(len(deltas))
    )
    return residual, (weights / weights.sum()).tolist()
