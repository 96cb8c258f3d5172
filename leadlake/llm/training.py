"""Sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, struct, xxhash64

from leadlake.llm.documents import text_digest, valid_utf8_text


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string, modulo ``n_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, **extra_cols: Column
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts with their ``label``, ``digest`` and extra columns.

    Sampling is deterministic, based on a hash of doc_id. Labels other than 0 or 1, and labels with
    a null or unknown doc_id, are ignored. If duplicates have conflicting labels, the label is 1.

    Args:
        labels: DataFrame with doc_id and label columns.
    """
    valid_labels = labels.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    labelled_docs = docs.select("doc_id", "text", *aliased_cols).join(
        broadcast(sampled_labels), "doc_id"
    )
    # Deduplicate by id, then by digest: an id may have several texts, and a text several ids.
    example = struct(
        text_digest().alias("digest"), *extra_cols, valid_utf8_text().alias("text")
    )
    deduped_by_id = labelled_docs.groupBy("doc_id", "label").agg(
        F.min(example).alias("example")
    )
    deduped_by_text = deduped_by_id.groupBy(col("example.digest").alias("key")).agg(
        F.min("example").alias("example"), F.max("label").alias("label")
    )
    return deduped_by_text.select("example.*", "label")
