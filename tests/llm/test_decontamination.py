"""Tests for decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from leadlake.llm import decontamination
from tests.comparison import assert_rows
from tests.llm.corpora import (
    create_documents_df,
    make_near_duplicate,
    assign_ids,
    generate_text,
    add_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected(rows: list[tuple], items: list[tuple]) -> Counter:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1 if words else 0)):
            ngram_index[words[start : start + 13]].add(item_id)
    results = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results[
            doc_id,
            len(words),
            len(hit_positions),
            is_contaminated,
            tuple(sorted(matched_ids)),
        ] += 1
    return results


def run_decontamination(spark, rows: list[tuple], items: list[tuple]) -> Counter:
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    report = decontamination.find_contamination(
        create_documents_df(spark, rows), benchmark
    )
    report_rows = report.select(
        "doc_id", "n_words", "n_hit", "contaminated", "item_ids"
    ).collect()
    return Counter((*row[:4], tuple(row[4])) for row in report_rows)


def test_matches_reference_on_passages_short_items_and_edge_cases(
    spark, nothing_is_small
):
    rng = random.Random(1)
    passages = [generate_text(rng, size) for size in (4, 5, 6, 12, 13, 14, 40, 60, 60)]
    edge_case_items = ["ONE!", "école", "ab " * 20, "two-words", "", "?!", None]
    items = assign_ids([*passages, passages[6], *edge_case_items])
    items += [
        items[0],
        (None, "an item without an id"),
        (3, "a second text of item three"),
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 90))} {text} {generate_text(rng, 9)}"
        for _, text in items
    ]
    texts += [make_near_duplicate(rng, text, 2) for text in passages for _ in range(4)]
    texts += [text.upper().replace(" ", ",\n") for text in passages]
    words = passages[7].split()
    texts += map(" ".join, [words[:12], words[:13], words[-12:], words[-13:]])
    # 13 of 260 words is exactly the 5% contamination threshold.
    texts += [
        f"{passages[4]} {generate_text(rng, n_filler_words)}"
        for n_filler_words in (247, 248)
    ]
    rows = add_edge_case_rows(assign_ids(texts))
    assert run_decontamination(spark, rows, items) == compute_expected(rows, items)


def test_drops_contaminated_documents_and_preserves_others(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 20)
    below_threshold = f"{passage} {generate_text(rng, 900)}"
    rows = [
        (1, passage),
        (1, "clean"),
        (None, passage),
        (2, None),
        (3, below_threshold),
    ]
    docs = create_documents_df(spark, rows)
    clean_df = decontamination.drop_contaminated(
        docs, spark.createDataFrame([(7, passage)], ITEM_SCHEMA)
    )
    assert clean_df.dtypes == docs.dtypes
    assert_rows(clean_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_handles_empty_corpus_or_benchmark(spark):
    assert run_decontamination(spark, [], [(1, "some words")]) == Counter()
    assert run_decontamination(spark, [(1, "some words")], []) == {
        (1, 2, 0, False, ()): 1
    }
