"""Queries that run each operator with its production settings on the tables in a corpus folder.

The folder holds ``documents``, ``labels``, ``pages`` and ``benchmark``, each as ``<name>.parquet``.
Every query returns one row per document or page, with digests in place of large values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    sort_array,
)

from leadlake.llm import (
    decontamination,
    html_templates,
    jaccard_join,
    quality_rules,
    spans,
    suffix_dedup,
    token_counts,
    unit_dedup,
)
from leadlake.llm.byte_bpe import ByteBpe
from leadlake.llm.pretokens import vocabulary_path
from leadlake.llm.quality_classifier import QualityClassifier
from leadlake.llm.toxicity import ToxicityClassifier
from leadlake.llm.training import in_fold

# For each classifier, the number of folds and the fold held out from training.
QUALITY_HOLD_OUT = (3, 1)
TOXICITY_HOLD_OUT = (4, 2)
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 512
# Minimum duplicate length: about 20 words for whole sentences, and over 50 for any word sequence.
PASSAGE_CHARS = 120
WINDOW_WORDS = 51

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_toxicity(spark: SparkSession, folder: str) -> ToxicityClassifier:
    """Fit the toxicity classifier on the corpus labels, excluding the held-out fold."""
    labels = _read_training_labels(spark, folder, "toxic", in_fold(*TOXICITY_HOLD_OUT))
    return ToxicityClassifier.fit(read_table(spark, folder, "documents"), labels)


def load_encoding(spark: SparkSession) -> ByteBpe:
    return ByteBpe.from_rank_file(spark, vocabulary_path(ENCODING_RANKS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, using its recorded length as metadata."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(*QUALITY_HOLD_OUT)
    labels = _read_training_labels(spark, folder, "quality", held_out)
    classifier = QualityClassifier.fit(docs, labels, metadata=[floor(log2("n_chars"))])
    return _select_predictions(classifier.score(docs), held_out, QUALITY_THRESHOLD)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    docs = read_table(spark, folder, "documents")
    counts = token_counts.count_tokens(docs, vocabulary_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarise the result per document."""
    cleaned = suffix_dedup.remove_duplicate_substrings(
        read_table(spark, folder, "documents"), min_bytes=400
    )
    n_removed = spans.total_length("removed_spans")
    return cleaned.select(
        "doc_id",
        (n_removed + length("kept_bytes")).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = fit_toxicity(spark, folder).score(_read_documents(spark, folder))
    return _select_predictions(scored, in_fold(*TOXICITY_HOLD_OUT), TOXICITY_THRESHOLD)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = html_templates.extract_articles(read_table(spark, folder, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, folder, "documents")
    clusters = jaccard_join.cluster_near_duplicates(
        docs, shingle_words=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines and passages seen earlier in the same document or in one with a smaller id."""
    docs = _read_documents(spark, folder)
    cleaned = unit_dedup.remove_duplicate_units(
        docs, passage_chars=PASSAGE_CHARS, window_words=WINDOW_WORDS, short_units=True
    )
    return cleaned.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        spans.total_length("removed_units").alias("n_removed"),
        size("removed_units").cast("long").alias("n_spans"),
        "removed_units",
        "kept_text",
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return quality_rules.apply_rules(
        read_table(spark, folder, "documents"), address="source"
    )


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    encoding = load_encoding(spark)
    return encoding.encode(_read_documents(spark, folder)).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2(encoding.decode(col("token_ids")), 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and which items it matches."""
    benchmark = read_table(spark, folder, "benchmark")
    report = decontamination.find_contamination(
        _read_documents(spark, folder), benchmark
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, folder: str, label_column: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_column).alias("label"))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
