"""Rule-based quality filters for documents and for hosts with high failure rates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, var_pop

from leadlake.llm.batches import (
    TextBuffer,
    make_byte_class,
    segmented_count,
    per_text,
    run_start_mask,
    to_struct_array,
)
from leadlake.llm.documents import extract_host, text_or_empty
from leadlake.llm.words import (
    GOLDEN_RATIO_64,
    NON_WHITESPACE,
    WHITESPACE,
    FingerprintIndex,
    Words,
)
from leadlake.llm.workspace import Workspace, store_result
from leadlake.operators.lookup import lookup_join
from leadlake.operators.skew import find_hot_keys_from_counts

SYMBOL = make_byte_class(b"#*$%&|<>")
WHITE_SPACE_OR_CONTINUATION = make_byte_class([*WHITESPACE, *range(0x80, 0xC0)])
REPEAT_WINDOW_WORDS = 8
METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Minimum and maximum prior strength, as a pseudo-count of documents. The maximum applies when
# sampling noise explains all the variance between hosts.
PRIOR_STRENGTH_RANGE = (2.0, 1e6)


@dataclass(frozen=True)
class QualityThresholds:
    """Document thresholds, in words or as a percentage of words, and the maximum host failure rate.

    The first two define the base rules, which reject a document. Excess symbols or duplicate lines
    only count towards the host's failure rate.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 3
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        is_repetitive = _exceeds_word_percent("n_repeat_words", self.max_repeat_percent)
        return (col("n_words") < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        return (
            self.base_failed()
            | _exceeds_word_percent("n_symbols", self.max_symbol_percent)
            | _exceeds_word_percent("n_dup_lines", self.max_dup_line_percent)
        )


def apply_rules(
    docs: DataFrame,
    address: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate each document on its text metrics and its host's failure rate.

    A null or empty text has no words and fails. A value exactly at a threshold passes. Documents
    without a host are evaluated on their text alone. Duplicate rows are all counted.

    Args:
        address: The column containing the URL or hostname.

    Returns:
        doc_id, the metrics from :func:`compute_text_metrics`, ``base_failed``, ``kept`` (neither the
        document nor its host is rejected), ``host`` and the smoothed ``host_failure_rate``.
    """
    metrics_schema = f"struct<{', '.join(f'{name}: long' for name in METRIC_NAMES)}>"
    metrics = per_text(_compute_metrics_struct, metrics_schema, text_or_empty())
    doc_metrics = docs.select(
        "doc_id", extract_host(address).alias("host"), metrics.alias("counts")
    )
    with Workspace(docs.sparkSession) as workspace:
        doc_metrics = workspace.store(doc_metrics.select("doc_id", "host", "counts.*"))
        host_stats = workspace.store(
            doc_metrics.groupBy("host").agg(
                count("*").alias("documents"),
                count_if(rules.any_failed()).alias("failures"),
            )
        )
        host_rates = with_smoothed_failure_rate(host_stats.filter("host IS NOT NULL"))
        joined = lookup_join(
            doc_metrics,
            host_rates,
            "host",
            "left",
            find_hot_keys_from_counts(host_stats, "host", "documents"),
        )
        host_passes = (
            coalesce("host_failure_rate", lit(0)) <= rules.max_host_failure_rate
        )
        return store_result(
            joined.select(
                "doc_id",
                *METRIC_NAMES,
                rules.base_failed().alias("base_failed"),
                (~rules.base_failed() & host_passes).alias("kept"),
                "host",
                "host_failure_rate",
            )
        )


def with_smoothed_failure_rate(host_stats: DataFrame) -> DataFrame:
    """Add ``host_failure_rate``, the posterior mean given ``documents`` and ``failures``."""
    prior_mean, prior_strength = estimate_beta_prior(host_stats)
    smoothed_rate = (col("failures") + prior_mean * prior_strength) / (
        col("documents") + prior_strength
    )
    return host_stats.withColumn("host_failure_rate", smoothed_rate)


def estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the failure rate prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally, so a large host cannot dominate the prior. Observed rates would vary
    even between identical hosts, so only variance beyond that sampling noise weakens the prior.
    """
    failure_rate = col("failures") / col("documents")
    mean, variance, sampling_noise = host_stats.agg(
        avg(failure_rate), var_pop(failure_rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)


def compute_text_metrics(texts: TextBuffer, words: Words) -> dict[str, np.ndarray]:
    """Compute quality metrics per text, given its ``words`` split on ASCII whitespace.

    The metrics count words, code points in words, symbols, non-blank lines that duplicate an earlier
    line, and words covered by an eight-word window that occurs more than once in the text.
    """
    return {
        "n_words": words.counts,
        "word_chars": texts.sizes - texts.count(WHITE_SPACE_OR_CONTINUATION),
        "n_symbols": texts.count(SYMBOL),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts), np.int64, len(texts)
        ),
        "n_repeat_words": _count_words_in_repeats(words),
    }


def _compute_metrics_struct(texts: TextBuffer) -> pa.Array:
    return to_struct_array(
        **compute_text_metrics(texts, Words.of(texts, NON_WHITESPACE))
    )


def _exceeds_word_percent(count_column: str, max_percent: int) -> Column:
    return 100 * col(count_column) > max_percent * col("n_words")


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_words_in_repeats(words: Words) -> np.ndarray:
    text_indices, window_starts, hashes = words.shingles(REPEAT_WINDOW_WORDS)
    window_keys = hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO_64
    sorted_keys = np.sort(window_keys)
    repeated_windows, _ = FingerprintIndex(
        sorted_keys[~run_start_mask(sorted_keys)]
    ).find(window_keys)
    is_covered = np.zeros(len(words.hashes), np.bool_)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[window_starts[repeated_windows] + offset] = True
    return segmented_count(is_covered, words.offsets)
