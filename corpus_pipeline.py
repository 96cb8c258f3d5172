"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and the benchmark. Every stage accepts empty input, and all but the last preserve the input
columns. Null and empty texts are never treated as duplicates and pass through; duplicate rows are
reduced to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from leadlake.llm import decontamination, jaccard_join, queries, suffix_dedup
from leadlake.llm.workspace import Workspace, store_result

# 50 words at 5 bytes per word, including spaces.
MIN_REPEAT_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return queries.fit_toxicity(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long duplicate substrings and drop documents that become empty."""
    deduped = suffix_dedup.deduplicate_document_text(docs, MIN_REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``."""
    return queries.load_encoding(spark).encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return store_result(last_stage(spark, docs, sf_dir))
