"""An exact Jaccard self-join on word shingles, using vertical partitioning.

As in Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017), the global shingle order is split into fragments, the overlap of two sets is counted per
fragment, and the counts are summed per pair. Only candidate pairs that pass the prefix, size,
position and signature filters are verified; these filters produce no false negatives.

A cluster of near duplicates is never expanded into all its pairs. Texts are first compared with the
representative text of each of their prefix shingles, which connects most of each cluster. A second
pass then verifies every candidate pair whose texts are still in different clusters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from leadlake.llm.documents import (
    deduplicate_texts,
    join_by_text,
    unwrap_rows,
    wrap_rows,
)
from leadlake.llm.shingle_sets import SIGNATURE_WORDS, build_ordered_sets
from leadlake.llm.workspace import Workspace, store_result
from leadlake.operators.components import find_connected_components
from leadlake.operators.lookup import lookup_join
from leadlake.operators.skew import find_hot_keys_from_counts

HOLDERS_PER_TILE = 1_000
LINKS_PER_TASK = 1_000_000


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents into connected components by the similarity of their shingle sets.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard
    similarity of their sets is at least ``threshold`` (inclusive). A text with fewer than
    ``shingle_words`` words forms a single shingle. A null text or one with no words matches nothing,
    not even its exact duplicates. Shingles are compared by 58-bit fingerprints; only a collision
    within the two sets of one pair could change a result.

    Returns:
        The documents with ``n_shingles`` and ``component_id``, the smallest doc_id in their cluster,
        which is null only if every doc_id in the cluster is null.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.store(deduplicate_texts(docs))
        shingle_sets = build_ordered_sets(
            texts, shingle_words, ratio.as_integer_ratio(), workspace
        )
        clusters = _SimilarityJoin(shingle_sets, ratio, workspace).groups()
        members = clusters.join(texts.select("text_id", "first_doc_id"), "text_id")
        cluster_ids = members.groupBy("group").agg(
            F.min("first_doc_id").alias("name"), count("*").alias("members")
        )
        assignments = _salted_join_by_counts(
            members.drop("first_doc_id"),
            workspace.store(cluster_ids),
            "group",
            "members",
        )
        clusters_by_digest = store_result(
            texts.join(shingle_sets, "text_id")
            .join(assignments, "text_id", "left")
            .select("digest", "size", coalesce("name", "first_doc_id").alias("name"))
        )
        hot_digests = find_hot_keys_from_counts(texts, "digest", "copies")
    return unwrap_rows(
        join_by_text(docs, clusters_by_digest, hot_digests),
        n_shingles=col("size"),
        component_id=when(col("size") > 0, col("name")).otherwise(col("row.doc_id")),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest doc_id in each :func:`cluster_near_duplicates` cluster.

    Rows with the same doc_id and text are deduplicated. Rows with a null doc_id are kept only if
    every doc_id in their cluster is null.
    """
    wrapped = wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    canonical_docs = cluster_near_duplicates(wrapped, shingle_words, threshold).filter(
        "doc_id <=> component_id"
    )
    dedup_window = Window.partitionBy("doc_id", sha2("text", 256)).orderBy("doc_id")
    return unwrap_rows(
        canonical_docs.withColumn("copy", row_number().over(dedup_window)).filter(
            "copy = 1"
        )
    )


class _SimilarityJoin:
    """Clusters ordered shingle sets using an inverted index on their prefix shingles.

    A posting (the ``holder`` column) is a text's index entry for one prefix shingle. If a set of
    ``size`` shingles has ``remaining`` shingles from the first shared one onwards, the overlap is at
    most ``remaining``. This gives an upper bound on the other set's size, the posting's ``reach``.
    """

    def __init__(
        self, shingle_sets: DataFrame, threshold: Fraction, workspace: Workspace
    ):
        self._sets = shingle_sets.filter(size("prefix") > 0)
        self._above, self._below = threshold.as_integer_ratio()
        self._work = workspace

    def groups(self) -> DataFrame:
        """Return the text_id and cluster (``group``) of every text that could have a match."""
        edges = self._links_among(self._pairs_with_typical_holders())
        clustered = self._connect(edges)
        cross_cluster_edges = self._links_among(self._pairs_across(clustered))
        if not cross_cluster_edges.isEmpty():
            clustered = self._connect(edges.union(cross_cluster_edges))
        return clustered.select("text_id", "group")

    def _holders(self, shingle_sets: DataFrame, *extra_columns: str) -> DataFrame:
        exploded = shingle_sets.select("*", posexplode("prefix").alias("at", "shingle"))
        remaining = "size - unshared - at"
        max_match_size = expr(
            f"({remaining}) * {self._above + self._below} DIV {self._above} - size"
        )
        posting = struct(
            max_match_size.alias("reach"), "text_id", "size", "unshared", "signature"
        )
        return exploded.select("shingle", posting.alias("holder"), *extra_columns)

    def _within_bounds(self, one: Column, other: Column) -> Column:
        max_scaled_difference = (one.size + other.size) * (self._below - self._above)
        return (
            (one.size <= other.reach)
            & (other.size <= one.reach)
            & (
                _symmetric_difference_lower_bound(one, other)
                * (self._below + self._above)
                <= max_scaled_difference
            )
        )

    def _pairs_with_typical_holders(self) -> DataFrame:
        """Pair each text with up to two shingle representatives.

        These are the closest one by signature and the one for the most frequent shingle.
        """
        postings = self._holders(self._sets)
        one, other = col("holder"), col("typical")
        priority = struct(one.reach / one.size, one.text_id)
        representatives = postings.groupBy("shingle").agg(
            max_by(one, priority).alias("typical"), count("*").alias("holders")
        )
        representatives = self._work.store(representatives.filter("holders > 1"))
        candidates = _salted_join_by_counts(
            postings, representatives, "shingle", "holders"
        )
        candidates = candidates.filter(
            (one.text_id != other.text_id) & self._within_bounds(one, other)
        )
        best_candidates = candidates.groupBy(one.text_id.alias("one")).agg(
            array(
                min_by(
                    other.text_id,
                    struct(
                        _symmetric_difference_lower_bound(one, other), other.text_id
                    ),
                ),
                max_by(other.text_id, struct("holders", other.text_id)),
            ).alias("others")
        )
        return best_candidates.select("one", explode("others").alias("other"))

    def _pairs_across(self, clustered: DataFrame) -> DataFrame:
        """Return all cross-cluster candidate pairs that pass the filters.

        At least one text of such a pair is outside the largest cluster for the shared shingle, so
        only those texts probe the index. Postings of frequent shingles are tiled to limit skew.
        """
        postings = self._holders(clustered, "group")
        one, other = col("holder"), col("outsider")
        cluster_stats = postings.groupBy("shingle", "group").agg(
            count("*").alias("holders"),
            F.min(one.size).alias("size"),
            F.max(one.reach).alias("reach"),
        )
        shingle_stats = cluster_stats.groupBy("shingle").agg(
            count("*").alias("groups"),
            max_by("group", struct("holders", "group")).alias("largest"),
            F.sum("holders").alias("holders"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        cross_cluster_shingles = self._work.store(
            shingle_stats.filter("groups > 1 AND least_size <= most_reach")
        )
        candidates = self._work.store(
            _salted_join_by_counts(
                postings, cross_cluster_shingles, "shingle", "holders"
            )
            .filter((one.reach >= col("least_size")) & (one.size <= col("most_reach")))
            .withColumn("tiles", ceil(col("holders") / HOLDERS_PER_TILE))
        )
        tiled = candidates.withColumn("tile", pmod(xxhash64(one.text_id), "tiles"))
        probes = candidates.filter("group <> largest").select(
            "shingle",
            explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
            one.alias("outsider"),
            col("group").alias("outside_group"),
        )
        return (
            tiled.join(probes, ["shingle", "tile"])
            .filter("group = largest OR group < outside_group")
            .filter(self._within_bounds(one, other))
            .select(one.text_id.alias("one"), other.text_id.alias("other"))
        )

    def _links_among(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""
        ordered_ids = least("one", "other").alias("one"), greatest(
            "one", "other"
        ).alias("other")
        pairs = pairs.select(*ordered_ids).distinct()
        segments = self._sets.select(
            "text_id", "size", posexplode("segments").alias("fragment", "segment")
        ).filter(size("segment") > 0)
        segment_pairs = pairs.join(
            segments.toDF("one", "one_size", "fragment", "left"), "one"
        ).join(
            segments.toDF("other", "other_size", "fragment", "right"),
            ["other", "fragment"],
        )
        overlaps = segment_pairs.groupBy("one", "other", "one_size", "other_size").agg(
            F.sum(size(array_intersect("left", "right"))).alias("overlap")
        )
        union_size = col("one_size") + col("other_size") - col("overlap")
        similar_pairs = overlaps.filter(
            self._below * col("overlap") >= self._above * union_size
        )
        return self._work.store(similar_pairs.select("one", "other"))

    def _connect(self, edges: DataFrame) -> DataFrame:
        """Return the shingle sets with ``group``, their connected component given ``edges``."""
        partitioned = edges.repartition(edges.count() // LINKS_PER_TASK + 1)
        components = find_connected_components(
            partitioned.mapInArrow(_contract_edges, edges.schema), "one", "other"
        )
        texts = self._sets.join(components, col("text_id") == col("node"), "left")
        return texts.select(
            *self._sets.columns, coalesce("root", "text_id").alias("group")
        )


def _symmetric_difference_lower_bound(one: Column, other: Column) -> Column:
    """Return a lower bound on the number of shingles that occur in exactly one of two texts."""
    xor_words = (
        one.signature[i].bitwiseXOR(other.signature[i]) for i in range(SIGNATURE_WORDS)
    )
    return sum(map(bit_count, xor_words), one.unshared + other.unshared)


def _salted_join_by_counts(
    df: DataFrame, lookup_df: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Join ``df`` to a materialised lookup table with its row counts per key, salting hot keys."""
    return lookup_join(
        df, lookup_df, key, hot=find_hot_keys_from_counts(lookup_df, key, count_column)
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into one star per component to reduce global iterations."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    text_ids, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = np.arange(len(text_ids))
    while (edge_roots := roots[edges.reshape(2, -1)]).size and (
        edge_roots[0] != edge_roots[1]
    ).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"one": text_ids[roots], "other": text_ids})
