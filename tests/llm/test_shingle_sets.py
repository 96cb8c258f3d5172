"""Test peak task memory for a full block or bucket of synthetic data."""

from __future__ import annotations

import random
import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from leadlake.llm import shingle_sets
from leadlake.llm.batches import TextBuffer, pack, unpack
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Call `func` and return its peak Python/NumPy memory plus its peak Arrow memory, in bytes."""
    original_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(original_pool)
    pa.set_memory_pool(tracking_pool)
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] + tracking_pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)


def test_fingerprints_full_block_within_memory_budget():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, size) for size in range(1, 400, 3)),
    ]
    per_text_hashes = [
        shingle_sets._compute_fingerprints(TextBuffer.of(pa.array([t], "string")), 5)[0]
        for t in texts
    ]
    n_copies = shingle_sets.BLOCK_BYTES // pa.array(texts).nbytes + 1
    block = TextBuffer.of(pa.array(texts * n_copies))

    fingerprints, offsets = shingle_sets._compute_fingerprints(block, 5)

    assert np.array_equal(fingerprints, np.concatenate(per_text_hashes * n_copies))
    assert (
        np.diff(offsets).tolist()
        == [len(hashes) for hashes in per_text_hashes] * n_copies
    )
    assert measure_peak_bytes(
        lambda: shingle_sets._compute_fingerprints(block, 5)
    ) < 5 * len(block.data)


def test_ranks_full_bucket_within_memory_budget():
    n_blocks, shingles_per_block = 40, 35_000
    fingerprints = np.random.default_rng(1).integers(
        10, 1 << 58, (n_blocks, shingles_per_block)
    )
    counts = np.ones_like(fingerprints, np.int32)
    # Shingle 1 occurs in every block, shingle 2 in two blocks, and shingle 3 in three texts of one block.
    fingerprints[:, 0], fingerprints[:2, 1], fingerprints[0, 2], counts[0, 2] = (
        1,
        2,
        3,
        3,
    )
    offsets = np.arange(n_blocks + 1) * shingles_per_block
    block_counts = pa.table(
        {
            "block": np.arange(n_blocks),
            "fingerprints": pack(fingerprints.ravel(), offsets),
            "counts": pack(counts.ravel(), offsets),
        }
    )

    result = shingle_sets._rank_shared_shingles(block_counts)

    sort_keys, result_offsets = unpack(result["places"], np.int64)
    decoded_keys = [
        divmod(key, 1 << shingle_sets.FINGERPRINT_BITS) for key in sort_keys.tolist()
    ]
    assert result["block"].to_pylist() == list(range(n_blocks))
    assert np.diff(result_offsets).tolist() == [3, 2] + [1] * (n_blocks - 2)
    assert decoded_keys == [(6, 1), (1, 2), (2, 3), (6, 1), (1, 2)] + [(6, 1)] * (
        n_blocks - 2
    )
    assert (
        measure_peak_bytes(lambda: shingle_sets._rank_shared_shingles(block_counts))
        < 3 * block_counts.nbytes
    )
