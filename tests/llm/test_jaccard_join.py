"""The Jaccard join against comparing all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

from leadlake.llm import jaccard_join
from leadlake.operators import skew
from tests import thresholds
from tests.comparison import count_rows_by_value
from tests.llm.corpora import (
    create_documents_df,
    make_near_duplicate,
    assign_ids,
    generate_text,
    add_edge_case_rows,
)


def compute_expected(rows: list[tuple], length: int, percent: int) -> Counter:
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - length + 1, 1 if words else 0))
        sets.append({tuple(words[at : at + length]) for at in starts})
    groups = list(range(len(rows)))
    for one, other in combinations(range(len(rows)), 2):
        overlap = len(sets[one] & sets[other])
        if overlap and 100 * overlap >= percent * (
            len(sets[one]) + len(sets[other]) - overlap
        ):
            old, new = groups[one], groups[other]
            groups = [new if group == old else group for group in groups]

    def name(group: int) -> int | None:
        ids = (
            row[0]
            for row, own in zip(rows, groups)
            if own == group and row[0] is not None
        )
        return min(ids, default=None)

    return Counter(
        (row[0], len(own), name(group)) for row, own, group in zip(rows, sets, groups)
    )


def run_jaccard_join(spark, rows: list[tuple], length: int, percent: int) -> Counter:
    groups = jaccard_join.cluster_near_duplicates(
        create_documents_df(spark, rows), length, percent / 100
    )
    return count_rows_by_value(groups, "doc_id", "n_shingles", "component_id")


def test_near_copies_chains_ties_and_odd_rows(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 400)) for _ in range(30)]
    texts += [
        make_near_duplicate(rng, text, rng.randint(0, 7))
        for text in texts[:20]
        for _ in range(5)
    ]
    texts.append(generate_text(rng, 120))
    for _ in range(25):
        texts.append(make_near_duplicate(rng, texts[-1], 2))
    # 17 of 20 shingles is just 85%; 16 of 19 is just below.
    at_threshold, below = ([f"{mark}{at}" for at in range(23)] for mark in "xy")
    texts += map(" ".join, [at_threshold, at_threshold[:20], below[:22], below[:19]])
    rng.shuffle(texts)
    rows = add_edge_case_rows(assign_ids(texts))
    assert run_jaccard_join(spark, rows, 4, 85) == compute_expected(rows, 4, 85)


def test_dense_overlaps_with_salted_keys_and_small_tiles(spark, nothing_is_small):
    rng = random.Random(2)
    original = generate_text(rng, 30)
    texts = [
        make_near_duplicate(rng, original, rng.randint(0, 9)) for _ in range(150)
    ] + [original] * 90
    texts += [" ".join(rng.choices("abcde", k=rng.randint(6, 16))) for _ in range(200)]
    rng.shuffle(texts)
    rows = assign_ids(texts)
    with (
        patch.multiple(jaccard_join, HOLDERS_PER_TILE=5, LINKS_PER_TASK=60),
        patch.object(skew, "even_share", lambda *_: 20),
        thresholds.disable_partition_coalescing(spark),
    ):
        assert run_jaccard_join(spark, rows, 2, 65) == compute_expected(rows, 2, 65)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    other = generate_text(rng, 200)
    rows = [
        (5, text),
        (3, make_near_duplicate(rng, text, 1)),
        (7, other),
        (7, other),
        (8, None),
        (9, None),
    ]
    docs = create_documents_df(spark, [*rows, (None, other), (None, "alone")])
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.dtypes == docs.dtypes
    assert count_rows_by_value(kept, "doc_id") == Counter(
        [(3,), (7,), (8,), (9,), (None,)]
    )


def test_no_documents(spark):
    assert run_jaccard_join(spark, [], 4, 85) == Counter()
