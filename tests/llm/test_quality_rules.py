"""Test quality metrics against a Python reference and host filtering against hand-computed results."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from leadlake.llm import quality_rules
from tests.comparison import assert_rows, count_rows_by_value
from tests.llm.corpora import (
    create_documents_df,
    assign_ids,
    generate_text,
    add_edge_case_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    counts = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return len(words), *counts, len(repeated_positions), failed, not failed


def test_metrics_and_base_rules_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = ["a", "a ", "b ", "É ", "\n", "\n\n", " \r\n", "#|", "<>\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(80)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(15, 40))) for _ in range(40)]
    # Boundary case for the 30% repetition threshold: 18 of 60 words passes, 18 of 59 fails.
    repeated_phrase = "1 2 3 4 5 6 7 8 9"
    texts += [
        f"{repeated_phrase} {generate_text(rng, n_words)} {repeated_phrase}"
        for n_words in (42, 41)
    ]
    rows = add_edge_case_rows(assign_ids(texts))
    result_df = quality_rules.apply_rules(
        create_documents_df(spark, rows).withColumn("source", lit(None))
    )
    assert_rows(
        result_df.select("doc_id", *quality_rules.METRIC_NAMES, "base_failed", "kept"),
        [(doc_id, *compute_expected(text or "")) for doc_id, text in rows],
    )


def test_rejects_failing_host_only_with_enough_samples(spark, nothing_is_small):
    valid_text = generate_text(random.Random(2), 50)
    counts_by_source = {f"fine{i}.example": (40, i % 5) for i in range(30)}
    counts_by_source |= {
        "HTTPS://me@Spam.example:80/x": (100, 300),
        "new.example": (1, 2),
        None: (1, 50),
    }
    rows = [
        (0, text, source)
        for source, (n_passing, n_failing) in counts_by_source.items()
        for text in [valid_text] * n_passing + ["too short"] * n_failing
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    passing_df = quality_rules.apply_rules(docs_df).filter("NOT base_failed")
    assert count_rows_by_value(passing_df.filter("NOT kept"), "host") == {
        ("spam.example",): 100
    }


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(3)
    hosts = [(rng.randint(5, 80), rng.betavariate(4, 16)) for _ in range(3_000)]
    host_counts = [
        (n_docs, sum(rng.random() < rate for _ in range(n_docs)))
        for n_docs, rate in hosts
    ]
    prior = quality_rules.estimate_beta_prior(
        spark.createDataFrame(host_counts, "documents int, failures int")
    )
    assert prior == pytest.approx((0.2, 20), rel=0.15)


def test_handles_empty_input(spark):
    assert (
        quality_rules.apply_rules(
            create_documents_df(spark, []), address="text"
        ).collect()
        == []
    )
