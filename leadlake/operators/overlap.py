"""Pairwise set intersection sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from leadlake.operators.lookup import lookup_join
from leadlake.operators.skew import find_hot_keys
from leadlake.session import checkpoint_reliably

BLOCK_SIZE = 64


def compute_set_overlaps(
    memberships: DataFrame,
    member_col: str,
    label_col: str,
    min_shared: int = 1,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the exact overlap of each pair of sets with at least ``min_shared`` common members.

    Returns the labels ``a`` < ``b``, the ``shared`` count and the set sizes ``size_a``, ``size_b``.

    Avoids a self-join of the memberships. Sets too small to qualify and members of only one set
    are filtered out first. Each member's labels are then grouped into blocks of about
    ``block_size``, and identical blocks are aggregated, so a combination shared by a million
    members is exploded once. If a member has several blocks, each block pair is processed
    separately, which distributes the work across the cluster even for a member of every set.
    """
    deduplicated = checkpoint_reliably(
        memberships.select(
            col(member_col).alias("member"), col(label_col).alias("label")
        ).distinct()
    )
    set_sizes = deduplicated.groupBy("label").agg(count("*").alias("size"))
    hot_labels = find_hot_keys(deduplicated, "label")
    candidates = deduplicated
    if min_shared > 1:
        eligible_labels = set_sizes.filter(col("size") >= min_shared).select("label")
        candidates = lookup_join(deduplicated, eligible_labels, "label", hot=hot_labels)

    blocks = checkpoint_reliably(
        _pack_blocks(candidates, block_size, find_hot_keys(deduplicated, "member"))
    )
    overlaps = (
        _pairs_within_blocks(blocks)
        .unionByName(_pairs_across_blocks(blocks))
        .groupBy("a", "b")
        .agg(F.sum("members").alias("shared"))
        .filter(col("shared") >= min_shared)
    )
    for side in ("a", "b"):
        overlaps = lookup_join(
            overlaps, set_sizes.toDF(side, f"size_{side}"), side, hot=hot_labels
        )
    return overlaps.select("a", "b", "shared", "size_a", "size_b")


def _pack_blocks(
    memberships: DataFrame, block_size: int, hot_members: list
) -> DataFrame:
    block_counts = (
        memberships.groupBy("member")
        .count()
        .filter("count > 1")
        .select("member", ceil(col("count") / block_size).alias("blocks"))
    )
    return (
        lookup_join(memberships, block_counts, "member", hot=hot_members)
        .groupBy("member", "blocks", pmod(xxhash64("label"), "blocks").alias("block"))
        .agg(sort_array(collect_list("label")).alias("labels"))
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    combinations = blocks.groupBy("labels").agg(count("*").alias("members"))
    following_labels = F.slice("labels", col("position") + 2, size("labels"))
    return combinations.select("*", posexplode("labels").alias("position", "a")).select(
        "a", explode(following_labels).alias("b"), "members"
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    low_blocks = blocks.filter("block < blocks - 1").selectExpr(
        "member",
        "block AS low",
        "explode(sequence(block + 1, blocks - 1)) AS high",
        "labels",
    )
    high_blocks = blocks.filter("block > 0").selectExpr(
        "member",
        "explode(sequence(0, block - 1)) AS low",
        "block AS high",
        "labels AS others",
    )
    return (
        low_blocks.join(high_blocks.hint("shuffle_merge"), ["member", "low", "high"])
        .selectExpr("explode(labels) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "1L AS members"
        )
    )
