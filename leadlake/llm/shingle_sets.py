"""Build shingle sets sorted in a global order (rarest first) and partitioned into fragments.

Texts are processed in blocks of a few megabytes. Shingle counts are pre-aggregated per block, so a
shingle that occurs in every text costs one entry per block. The final aggregation ranks only the
shingles shared by at least two texts: the rest cannot contribute to an overlap and are just counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from leadlake.llm.batches import (
    TextBuffer,
    iter_chunks,
    segmented_count,
    to_list_array,
    sizes_to_offsets,
    pack,
    concat_ranges,
    run_start_mask,
    value_counts,
    unpack,
)
from leadlake.llm.words import NON_WHITESPACE, FingerprintIndex, Words
from leadlake.llm.workspace import Workspace
from leadlake.operators.skew import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 8 << 20
# Hashing words takes many times the memory of the text itself, so each block is hashed in chunks.
PIECE_BYTES = 1 << 18

# A shingle's rank in the global order packs its level, ceil(log2(document frequency)), into the
# high bits and its fingerprint into the low bits.
FINGERPRINT_BITS = 58
MAX_LEVEL = 31
FIRST_LEVEL_OF_FRAGMENT = np.array([1, 2, 3, 4, 5, 7, 10, 14])
SIGNATURE_WORDS = 8

SHINGLE_COUNTS_SCHEMA = "bucket long, block long, fingerprints binary, counts binary"
SHINGLE_RANKS_SCHEMA = "block long, places binary"
SHINGLE_SETS_SCHEMA = (
    "text_id long, size long, unshared long, prefix array<long>, "
    "segments array<array<long>>, signature array<long>"
)


def build_ordered_sets(
    texts: DataFrame,
    shingle_words: int,
    threshold: tuple[int, int],
    workspace: Workspace,
) -> DataFrame:
    """Build the shingle set of each stored distinct text and store the result in ``workspace``.

    Columns:
        size, unshared: The number of shingles, and the number that occur in no other text.
        segments: The shared shingles, grouped by fragment of the global order.
        prefix: The rarest shared shingles, enough that the prefixes of similar texts always overlap.
        signature: A bitmap in which each shared shingle flips one bit.

    ``threshold`` is a (numerator, denominator) pair. A text with too few shared shingles to reach
    it gets an empty prefix and empty segments.
    """
    n_texts, n_bytes = texts.agg(count("*"), coalesce(F.sum("n_bytes"), lit(0))).first()
    min_groups = get_shuffle_partitions(workspace.spark)
    n_blocks = max(min_groups, n_bytes // BLOCK_BYTES)
    n_buckets = max(min_groups, n_bytes // TEXT_BYTES_PER_BUCKET)
    # Stored texts are ordered by digest, so contiguous id ranges give blocks of similar size.
    block = expr(f"text_id DIV {n_texts // n_blocks + 1}")
    texts_with_block = texts.select(block.alias("block"), "text_id", "text")
    block_counts = texts_with_block.mapInArrow(
        partial(_count_block_shingles, shingle_words, n_buckets), SHINGLE_COUNTS_SCHEMA
    )
    ranks = workspace.store(
        block_counts.groupBy("bucket").applyInArrow(
            _rank_shared_shingles, SHINGLE_RANKS_SCHEMA
        )
    )
    cogrouped = texts_with_block.groupBy("block").cogroup(ranks.groupBy("block"))

    def build_block_sets(block_texts, block_ranks):
        return _arrange(shingle_words, threshold, block_texts, block_ranks)

    shingle_sets = workspace.store(
        cogrouped.applyInArrow(build_block_sets, SHINGLE_SETS_SCHEMA)
    )
    workspace.discard(ranks)
    return shingle_sets


def _compute_fingerprints(
    texts: TextBuffer, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle fingerprints, with offsets. Chunks never split a text."""
    split_points = np.flatnonzero(np.diff(texts.offsets[:-1] // PIECE_BYTES)) + 1
    chunk_results = []
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        offsets = texts.offsets[start : end + 1]
        chunk = TextBuffer(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])
        chunk_results.append(_distinct_shingles(chunk, shingle_words))
    fingerprints, sizes = map(np.concatenate, zip(*chunk_results))
    return fingerprints, sizes_to_offsets(sizes)


def _distinct_shingles(
    texts: TextBuffer, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle fingerprints and their count.

    A text with at least one word but fewer than ``shingle_words`` is a single shingle.
    """
    words = Words.of(texts.ascii_lower(), NON_WHITESPACE)
    text_indices, _, hashes = words.shingles(shingle_words)
    for length in np.unique(
        words.counts[(words.counts > 0) & (words.counts < shingle_words)]
    ):
        short_texts = np.flatnonzero(words.counts == length)
        insert_positions = np.searchsorted(text_indices, short_texts)
        hashes = np.insert(
            hashes,
            insert_positions,
            words.hash_runs(words.offsets[short_texts], length),
        )
        text_indices = np.insert(text_indices, insert_positions, short_texts)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    fingerprints = _sort_segments(
        (hashes >> (64 - FINGERPRINT_BITS)).view(np.int64), offsets
    )
    is_first = run_start_mask(text_indices, fingerprints)
    return fingerprints[is_first], segmented_count(is_first, offsets)


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values


def _count_block_shingles(
    shingle_words: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each block's shingles and range-partition them into buckets by fingerprint."""
    bucket_width = (1 << FINGERPRINT_BITS) // buckets + 1
    for rows, texts in iter_chunks(batches, chunk_bytes=BLOCK_BYTES):
        fingerprints, offsets = _compute_fingerprints(texts, shingle_words)
        block_ids = rows["block"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(block_ids)), len(block_ids)]
        ):
            distinct, counts = value_counts(fingerprints[offsets[start] : offsets[end]])
            bucket_ids, sizes = value_counts(distinct // bucket_width)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "block": np.full(len(bucket_ids), block_ids[start]),
                    "fingerprints": pack(distinct, sizes_to_offsets(sizes)),
                    "counts": pack(counts.astype(np.int32), sizes_to_offsets(sizes)),
                }
            )


def _rank_shared_shingles(reports: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return the ranks of each block's shared shingles."""
    fingerprints, offsets = unpack(reports["fingerprints"], np.int64)
    counts, _ = unpack(reports["counts"], np.int32)
    shared_indices, shingle_ids = FingerprintIndex(
        _find_shared_shingles(fingerprints, counts)
    ).find(fingerprints)
    doc_frequencies = np.bincount(shingle_ids, counts[shared_indices])
    levels = (
        np.ceil(np.log2(doc_frequencies))
        .clip(max=MAX_LEVEL)
        .astype(np.int64)[shingle_ids]
    )
    sizes = np.diff(np.searchsorted(shared_indices, offsets))
    ranks = pack(
        levels << FINGERPRINT_BITS | fingerprints[shared_indices],
        sizes_to_offsets(sizes),
    )
    return pa.table({"block": reports["block"], "places": ranks}).filter(sizes > 0)


def _find_shared_shingles(fingerprints: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fingerprints that occur in at least two texts, in ascending order.

    Sorting needs only one copy of the fingerprints; a hash table would need many times that memory.
    """
    sorted_fingerprints = np.sort(fingerprints)
    duplicates = sorted_fingerprints[~run_start_mask(sorted_fingerprints)]
    return value_counts(np.concatenate([duplicates, fingerprints[counts > 1]]))[0]


def _arrange(
    shingle_words: int,
    threshold: tuple[int, int],
    block: pa.Table,
    block_ranks: pa.Table,
) -> pa.Table:
    """Build the ordered shingle set of each text in a block."""
    fingerprints, offsets = _compute_fingerprints(
        TextBuffer.of(block["text"]), shingle_words
    )
    shared_ranks, _ = unpack(block_ranks["places"], np.int64)
    shared_fingerprints = shared_ranks & ((1 << FINGERPRINT_BITS) - 1)
    sort_order = np.argsort(shared_fingerprints)
    matches, lookup_indices = FingerprintIndex(shared_fingerprints[sort_order]).find(
        fingerprints
    )

    sizes = np.diff(offsets)
    n_shared = np.diff(np.searchsorted(matches, offsets))
    min_overlap = -(-sizes * threshold[0] // threshold[1])
    is_candidate = (sizes > 0) & (n_shared >= min_overlap)
    candidate_offsets = sizes_to_offsets(n_shared * is_candidate)
    ranks = _sort_segments(
        shared_ranks[sort_order[lookup_indices]][np.repeat(is_candidate, n_shared)],
        candidate_offsets,
    )
    text_indices = np.repeat(np.arange(len(block)), n_shared * is_candidate)
    prefix_sizes = (n_shared - min_overlap + 1) * is_candidate
    prefixes = ranks[concat_ranges(candidate_offsets[:-1], prefix_sizes)]
    return pa.table(
        {
            "text_id": block["text_id"],
            "size": sizes,
            "unshared": sizes - n_shared,
            "prefix": to_list_array(prefixes, sizes_to_offsets(prefix_sizes)),
            "segments": _build_segments(ranks, text_indices, len(block)),
            "signature": _build_signatures(ranks, text_indices, len(block)),
        }
    )


def _build_segments(
    ranks: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    n_fragments = len(FIRST_LEVEL_OF_FRAGMENT)
    fragments = (
        np.searchsorted(FIRST_LEVEL_OF_FRAGMENT, ranks >> FINGERPRINT_BITS, "right") - 1
    )
    sizes = np.bincount(
        text_indices * n_fragments + fragments, minlength=n_texts * n_fragments
    )
    return to_list_array(
        to_list_array(ranks, sizes_to_offsets(sizes)),
        np.arange(n_texts + 1) * n_fragments,
    )


def _build_signatures(
    ranks: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    words = np.zeros(n_texts * SIGNATURE_WORDS, np.int64)
    word_indices = text_indices * SIGNATURE_WORDS + (ranks >> 6) % SIGNATURE_WORDS
    np.bitwise_xor.at(words, word_indices, 1 << (ranks & 63))
    return to_list_array(words, np.arange(n_texts + 1) * SIGNATURE_WORDS)
