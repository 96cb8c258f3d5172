"""Test suffix-array deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from leadlake.llm import suffix_dedup
from leadlake.llm.batches import TextBuffer
from leadlake.llm.prefix_doubling import find_tied_suffixes
from leadlake.llm.suffix_sample import SuffixSampler
from leadlake.llm.workspace import Workspace
from tests import thresholds
from tests.comparison import assert_rows
from tests.llm.corpora import (
    create_documents_df,
    make_near_duplicate,
    assign_ids,
    generate_text,
    add_edge_case_rows,
)


def brute_force(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                removed_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results[doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes] += 1
    return results


def run_suffix_dedup(spark, rows: list[tuple], length: int) -> Counter:
    result_df = suffix_dedup.remove_duplicate_substrings(
        create_documents_df(spark, rows), length
    )
    actual = result_df.select("doc_id", "removed_spans", "kept_bytes").collect()
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in actual
    )


def test_matches_brute_force_on_duplicates_passages_and_edge_cases(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(20, 600)) for _ in range(40)]
    texts += [make_near_duplicate(rng, text, 3) for text in texts[5:20]] + texts[20:23]
    for size in (399, 400, 401, 520):
        passage = "".join(rng.choices("xyz", k=size))
        texts += [
            f"{generate_text(rng, 70)}1{passage}2",
            f"{passage}3{generate_text(rng, 9)}",
            f"4{passage}",
        ]
    # A passage split across adjacent rows must not count as an occurrence.
    texts += [texts[30][:300], texts[30][300:600]]
    rows = add_edge_case_rows(assign_ids(texts))
    assert run_suffix_dedup(spark, rows, 400) == brute_force(rows, 400)


def test_handles_large_tie_groups_across_partitions_and_batches(
    spark, nothing_is_small
):
    rng = random.Random(2)

    def generate_noise(max_length: int) -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    texts = [
        f"{generate_noise(14)}a common passage is here{generate_noise(14)}"
        for _ in range(150)
    ]
    rows = assign_ids(texts + [generate_noise(300) for _ in range(50)])
    with (
        patch.object(suffix_dedup, "MOST_TIED_AT_ONCE", 6),
        thresholds.disable_partition_coalescing(spark),
        thresholds.setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        assert run_suffix_dedup(spark, rows, 30) == brute_force(rows, 30)


def test_prefix_doubling_keeps_only_suffixes_with_shared_prefix(spark):
    rng = random.Random(3)
    texts = [rng.choices(range(3), k=200) for _ in range(4)]
    prefixes = {
        (text_id, i): tuple(texts[text_id][i : i + 6])
        for text_id in range(4)
        for i in range(200)
    }
    rows = [
        (*position, len(prefix), prefix[0]) for position, prefix in prefixes.items()
    ]
    with Workspace(spark) as workspace, thresholds.disable_partition_coalescing(spark):
        tied_rows = find_tied_suffixes(
            spark.createDataFrame(rows, suffix_dedup.SUFFIX_SCHEMA), workspace
        ).collect()
    tie_ids = {
        (row.text_id, row.number): row.tie for row in tied_rows if row.number <= 194
    }
    prefix_counts = Counter(prefix for prefix in prefixes.values() if len(prefix) == 6)
    assert set(tie_ids) == {
        position for position, prefix in prefixes.items() if prefix_counts[prefix] > 1
    }
    assert len(
        {(tie_id, prefixes[position]) for position, tie_id in tie_ids.items()}
    ) == len(set(tie_ids.values()))


@given(st.lists(st.text("ab", max_size=70), max_size=4), st.integers(8, 40))
def test_every_window_has_one_content_defined_anchor(texts, length):
    chunk = TextBuffer.of(pa.array(texts, pa.string()))
    sampler = SuffixSampler(length)
    suffixes = sampler.of(chunk)
    anchor_offsets, starts = {}, []
    for anchor, first, last in zip(
        suffixes.position, suffixes.first_window, suffixes.last_window
    ):
        for start in range(first, last + 1):
            anchor_offset = anchor_offsets.setdefault(
                chunk.data[start : start + length], anchor - start
            )
            assert 0 <= anchor - start == anchor_offset <= sampler.head_and_tail
            starts.append(start)
    bounds = zip(chunk.offsets, chunk.offsets[1:])
    assert starts == [
        i for start, end in bounds for i in range(start, end - length + 1)
    ]


def test_handles_empty_input(spark):
    assert run_suffix_dedup(spark, [], 400) == Counter()


def test_sampler_rejects_length_below_minimum():
    with pytest.raises(ValueError):
        SuffixSampler(7)


def test_dedup_produces_valid_utf8_and_drops_emptied_documents(spark):
    passage = "0123456789abcdefghijklmnopqrstuvwxyz"
    # The two accented letters share their first UTF-8 byte, so the duplicate span includes it.
    rows = [
        (1, f"A{passage}éB"),
        (2, f"C{passage}èD"),
        (3, f" {passage}"),
        (4, None),
        (5, " "),
    ]
    docs_df = create_documents_df(spark, rows)
    deduped_df = suffix_dedup.deduplicate_document_text(docs_df, 30)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"), [(1, "AB"), (2, "CD"), (4, None), (5, " ")]
    )
