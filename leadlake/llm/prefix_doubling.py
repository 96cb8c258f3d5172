"""Suffix ranking by prefix doubling, discarding each suffix as soon as it is unique.

The algorithm follows Manber and Myers (1993), with the discarding step of Dementiev et al., "Better
External Memory Suffix Array Construction" (2008). Once suffixes are ranked by their first ``n``
symbols, sorting them by their own rank and the rank of the suffix ``n`` positions later ranks them
by their first ``2n`` symbols.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    xxhash64,
)

from leadlake.functions.frames import union_by_name
from leadlake.llm.batches import run_start_mask
from leadlake.llm.workspace import Workspace

POSITION_COLUMNS = ["text_id", "number"]
RANK_PAIR_COLUMNS = ["rank", "next_rank"]
RERANKED_SCHEMA = (
    "text_id long, number int, threshold int, new_rank long, "
    "border struct<rank: long, next_rank: long, tied: boolean>"
)
RANK_BITS_PER_RANGE = 40


def find_tied_suffixes(suffixes: DataFrame, workspace: Workspace) -> DataFrame:
    """Find the suffixes that are still tied with another after comparing ``threshold`` symbols.

    Args:
        suffixes: Rows with text_id and number (the position), rank (identifying the first symbol)
            and threshold (the number of symbols to compare). Each compared span must end within
            its text, and the span of a later suffix must end no earlier.

    Returns:
        A table stored in ``workspace`` with text_id, number and ``tie``, an id shared by suffixes
        that are tied with each other.
    """
    rank_pairs = workspace.store(suffixes.withColumn("next_rank", lit(0).cast("long")))
    prefix_length, tied_dfs, temp_tables = 1, [], []
    while True:
        table, ranked, max_threshold = _rerank(rank_pairs, workspace)
        workspace.discard(rank_pairs)
        temp_tables.append(table)
        finished = ranked.filter(col("threshold") <= prefix_length)
        tied_dfs.append(
            finished.select(
                *POSITION_COLUMNS, xxhash64(lit(prefix_length), "rank").alias("tie")
            )
        )
        if prefix_length >= max_threshold:
            break
        rank_pairs = workspace.store(_build_rank_pairs(ranked, prefix_length))
        prefix_length *= 2
    result = workspace.store(union_by_name(tied_dfs))
    workspace.discard(*temp_tables)
    return result


def _build_rank_pairs(ranked: DataFrame, prefix_length: int) -> DataFrame:
    """Join each unfinished suffix to the rank of the suffix ``prefix_length`` positions later.

    If the later suffix was discarded as unique, this one is unique too and the inner join drops it.
    A suffix's final offset is shortened so that the two ranks cover exactly ``threshold`` symbols.
    """
    offset = least(lit(prefix_length), col("threshold") - prefix_length)
    unfinished = ranked.filter(col("threshold") > prefix_length)
    next_ranks = ranked.filter(col("threshold") >= prefix_length).select(
        "text_id", col("number").alias("next_number"), col("rank").alias("next_rank")
    )
    with_next_position = unfinished.withColumn("next_number", col("number") + offset)
    return with_next_position.join(next_ranks, ["text_id", "next_number"]).drop(
        "next_number"
    )


def _rerank(
    rank_pairs: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame, int]:
    """Rerank by rank pair and return the stored table, the tied suffixes and the maximum threshold.

    The position is part of the range partitioning key to avoid skew: a pair shared by a third of all
    suffixes is spread over a third of the tasks. Only the first and last run of a partition can
    cross its boundaries. These are reconciled by broadcasting at most two rows per partition.
    """
    sorted_pairs = rank_pairs.repartitionByRange(
        *RANK_PAIR_COLUMNS, *POSITION_COLUMNS
    ).sortWithinPartitions(*RANK_PAIR_COLUMNS)
    observation = Observation()
    locally_ranked = sorted_pairs.mapInArrow(_number_runs, RERANKED_SCHEMA)
    table = workspace.store(
        locally_ranked.observe(observation, F.max("threshold").alias("furthest"))
    )
    boundary_rows = table.filter(col("border").isNotNull()).select(
        "border.*", "new_rank"
    )
    boundary_runs = boundary_rows.groupBy(*RANK_PAIR_COLUMNS).agg(
        collect_set("new_rank").alias("ranks"),
        (bool_or("tied") | (count("*") > 1)).alias("tied"),
    )
    rank_mapping = boundary_runs.select(
        explode("ranks").alias("new_rank"), array_min("ranks").alias("agreed"), "tied"
    )
    ranked = (
        table.join(broadcast(rank_mapping), "new_rank", "left")
        .filter("tied IS NOT FALSE")
        .select(
            *POSITION_COLUMNS, "threshold", coalesce("agreed", "new_rank").alias("rank")
        )
    )
    return table, ranked, observation.get["furthest"] or 0


def _number_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal rank pairs in a sorted partition, dropping interior one-row runs."""
    first_rank = TaskContext.get().partitionId() << RANK_BITS_PER_RANGE
    pending = []
    pending_rank = first_rank
    pending_is_tied = False
    for batch in batches:
        # Carry over each batch's last row, since its run may continue in the next batch.
        rows = pa.concat_batches([*pending, batch])
        is_run_start = run_start_mask(
            *(rows[name].to_numpy() for name in RANK_PAIR_COLUMNS)
        )
        ranks = pending_rank + np.cumsum(is_run_start) - 1
        is_run_start[0] = not pending_is_tied
        in_first_run = ranks[:-1] == first_rank
        keep_mask = ~(is_run_start[:-1] & is_run_start[1:]) | in_first_run
        yield _build_reranked_batch(rows[:-1], ranks[:-1], in_first_run).filter(
            keep_mask
        )
        pending = [rows[-1:]]
        pending_rank = ranks[-1]
        pending_is_tied = not is_run_start[-1]
    for last_row in pending:
        yield _build_reranked_batch(
            last_row, np.array([pending_rank]), np.array([True]), pending_is_tied
        )


def _build_reranked_batch(
    rows: pa.RecordBatch,
    ranks: np.ndarray,
    is_boundary: np.ndarray,
    is_tied: bool = False,
) -> pa.RecordBatch:
    fields = [
        *(rows[name] for name in RANK_PAIR_COLUMNS),
        pa.array(np.full(len(rows), is_tied)),
    ]
    boundary = pa.StructArray.from_arrays(
        fields, [*RANK_PAIR_COLUMNS, "tied"], mask=pa.array(~is_boundary)
    )
    passthrough_columns = {
        name: rows[name] for name in (*POSITION_COLUMNS, "threshold")
    }
    return pa.record_batch(
        {**passthrough_columns, "new_rank": ranks, "border": boundary}
    )
