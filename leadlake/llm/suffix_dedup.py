"""Exact substring deduplication of a corpus using a sparse suffix array.

1. Deduplicate whole texts, then sample enough suffixes to detect every duplicate substring
   (see :mod:`~leadlake.llm.suffix_sample`, which also defines windows, cores, heads and tails).
2. Run prefix doubling over their phrases to find the suffixes that share a core with another one
   (see :mod:`~leadlake.llm.prefix_doubling`).
3. Compare the bytes around the cores of tied suffixes to find exactly which windows are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from leadlake.functions.frames import broadcast_if_small
from leadlake.llm import spans
from leadlake.llm.batches import (
    iter_chunks,
    sizes_to_offsets,
    pack,
    concat_ranges,
    run_start_mask,
    unpack,
    rebatch_by_group,
)
from leadlake.llm.documents import (
    deduplicate_texts,
    join_by_text,
    unwrap_rows,
    text_or_empty,
)
from leadlake.llm.prefix_doubling import find_tied_suffixes
from leadlake.llm.suffix_sample import SuffixSampler
from leadlake.llm.workspace import Workspace, store_result
from leadlake.operators.skew import even_share, find_hot_keys_from_counts

# A core has about three phrases, but up to hundreds in periodic text. Prefix doubling can stop
# early for those rare cases because the final comparison resolves any remaining ties.
MAX_RANKED_PHRASES = 4
# Cores with more suffixes are salted into parts, and distinct windows are then matched across parts.
MOST_TIED_AT_ONCE = 5_000
ROWS_PER_BATCH = 1_000
CORE_DIGEST_BYTES = 16

SUFFIX_SCHEMA = "text_id long, number int, threshold int, rank long"
SUFFIX_CONTEXT_SCHEMA = "core binary, text_id long, start long, head int, around binary"
MATCH_SCHEMA = "text_id long, start long, end long, window binary"


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same text and may overlap, but never
    cross a text boundary. All occurrences are removed, so no tie-breaking is needed and a duplicated
    row loses its whole text. Null, empty and shorter texts are unaffected. Cores are compared by
    rank and a 128-bit digest; the rest of each window is compared byte for byte.

    Returns:
        The documents with ``removed_spans`` (the sorted, maximal removed byte ranges) and
        ``kept_bytes`` (the remaining bytes). A span boundary may split a multi-byte character.
    """
    removed_spans = spans.spans_or_empty("removed")
    return unwrap_rows(
        _with_removed_spans(docs, min_bytes),
        removed_spans=removed_spans,
        kept_bytes=spans.remove_spans_from_bytes(
            text_or_empty("row.text"), removed_spans
        ),
    )


def deduplicate_document_text(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Replace each text with the complete characters that :func:`remove_duplicate_substrings` keeps.

    Documents left empty or whitespace-only by the removal are dropped. Documents with nothing
    removed are unchanged.
    """
    remaining_text = spans.remove_spans_from_text(
        text_or_empty("row.text"), spans.spans_or_empty("removed")
    )
    deduplicated = _with_removed_spans(docs, min_bytes).withColumn(
        "kept", remaining_text
    )
    is_unchanged = col("removed").isNull()
    text = when(is_unchanged, col("row.text")).otherwise(col("kept"))
    retained_docs = deduplicated.filter(is_unchanged | col("kept").rlike(r"\S"))
    return unwrap_rows(
        retained_docs.select(col("row").withField("text", text).alias("row"))
    )


def _with_removed_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the wrapped documents with their duplicate spans in ``removed``, or null if none."""
    sampler = SuffixSampler(min_bytes)
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.store(
            deduplicate_texts(docs.filter(octet_length(text_or_empty()) >= min_bytes))
        )
        suffixes = texts.select("text_id", "text").mapInArrow(
            partial(_sample_suffixes, sampler), SUFFIX_SCHEMA
        )
        duplicate_ranges = _find_duplicate_windows(
            texts, find_tied_suffixes(suffixes, workspace), sampler, workspace
        )
        bounds = duplicate_ranges.groupBy("text_id").agg(*spans.collect_bounds())
        full_text_span = array(spans.span(lit(0), col("n_bytes")))
        removed_spans = when(col("copies") > 1, full_text_span).otherwise(
            spans.merge_bounds()
        )
        affected_texts = texts.join(bounds, "text_id", "left").filter(
            "copies > 1 OR starts IS NOT NULL"
        )
        spans_by_digest = store_result(
            affected_texts.select("digest", removed_spans.alias("removed"))
        )
        hot_keys = find_hot_keys_from_counts(texts, "digest", "copies")
    return join_by_text(docs, spans_by_digest, hot_keys)


def _find_duplicate_windows(
    texts: DataFrame,
    tied_suffixes: DataFrame,
    sample: SuffixSampler,
    workspace: Workspace,
) -> DataFrame:
    """Return byte ranges (text_id, start, end) whose union covers exactly the duplicate windows."""
    suffixes_by_text = tied_suffixes.groupBy("text_id").agg(
        collect_list(struct("number", "tie")).alias("suffixes")
    )
    contexts = workspace.store(
        texts.select("text_id", "text")
        .join(suffixes_by_text, "text_id")
        .mapInArrow(partial(_extract_suffix_contexts, sample), SUFFIX_CONTEXT_SCHEMA)
    )
    group_keys = ["core", "part"]
    partitioned = (
        _assign_parts(contexts)
        .repartition(*group_keys)
        .sortWithinPartitions(*group_keys)
    )
    matches = workspace.store(
        partitioned.mapInArrow(partial(_compare_windows, sample), MATCH_SCHEMA)
    )
    candidates = matches.filter("window IS NOT NULL")
    across_parts = candidates.groupBy("window").agg(
        count("*").alias("parts"),
        collect_list(when(isnotnull("end"), struct("text_id", "start", "end"))).alias(
            "at"
        ),
    )
    within_parts = matches.filter("window IS NULL").drop("window")
    return within_parts.unionByName(
        across_parts.filter("parts > 1").select(inline("at"))
    )


def _assign_parts(suffixes: DataFrame) -> DataFrame:
    """Add the salt column ``part``: 1 or higher for hot cores, 0 for cores compared as one group."""
    max_group_size = min(
        MOST_TIED_AT_ONCE, even_share(suffixes.sparkSession, suffixes.count())
    )
    hot_cores = broadcast_if_small(
        suffixes.groupBy("core").count().filter(col("count") > max_group_size)
    )
    n_parts = ceil(2 * col("count") / max_group_size)
    salt = coalesce(1 + pmod(xxhash64("text_id", "start"), n_parts), lit(0))
    return suffixes.join(hot_cores, "core", "left").select(
        *suffixes.columns, salt.alias("part")
    )


def _sample_suffixes(
    sample: SuffixSampler, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_chunks(batches):
        suffixes = sample.of(texts)
        yield pa.record_batch(
            {
                "text_id": rows["text_id"].take(suffixes.owner),
                "number": suffixes.number.astype(np.int32),
                "threshold": suffixes.core_phrases.clip(max=MAX_RANKED_PHRASES).astype(
                    np.int32
                ),
                "rank": suffixes.phrase_hashes(texts),
            }
        )


def _extract_suffix_contexts(
    sample: SuffixSampler, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tied suffix's core digest and the bytes of its windows outside that core.

    ``around`` is the longest head followed by the longest tail, so sliding over it gives the head
    and tail of each successive window, beginning with the one at ``start``.
    """
    for rows, texts in iter_chunks(batches):
        suffixes = sample.of(texts)
        text_indices = pc.list_parent_indices(rows["suffixes"]).to_numpy()
        suffix_numbers, tie_ids = (
            field.to_numpy() for field in rows["suffixes"].flatten().flatten()
        )
        suffix_indices = np.searchsorted(suffixes.owner, text_indices) + suffix_numbers
        is_anchor = (
            suffixes.first_window[suffix_indices]
            <= suffixes.last_window[suffix_indices]
        )
        text_indices, seeds, suffix_indices = (
            text_indices[is_anchor],
            tie_ids[is_anchor].view(np.uint64),
            suffix_indices[is_anchor],
        )
        starts, anchors = (
            suffixes.first_window[suffix_indices],
            suffixes.position[suffix_indices],
        )
        ends = suffixes.last_window[suffix_indices] + sample.window
        core_digests, contexts = [], []
        for start, anchor, end, seed in zip(
            *(x.tolist() for x in (starts, anchors, ends, seeds))
        ):
            core_digests.append(
                xxhash.xxh3_128_digest(texts.data[anchor : anchor + sample.core], seed)
            )
            contexts.append(
                texts.data[start:anchor] + texts.data[anchor + sample.core : end]
            )
        yield pa.record_batch(
            {
                "core": pa.array(core_digests, pa.binary()),
                "text_id": rows["text_id"].take(text_indices),
                "start": starts - texts.offsets[text_indices],
                "head": (anchors - starts).astype(np.int32),
                "around": pa.array(contexts, pa.binary()),
            }
        )


def _compare_windows(
    sample: SuffixSampler, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find runs of duplicate windows among the suffixes that share a core.

    Each part of a salted core also emits its distinct windows as candidates for matching across
    parts. A candidate's ``end`` is null if the window already has a duplicate within its part.
    """
    for rows in rebatch_by_group(batches, ["core", "part"], ROWS_PER_BATCH):
        row_indices, shifts, windows = _extract_windows(sample, rows)
        text_ids = rows["text_id"].to_numpy()[row_indices]
        starts = rows["start"].to_numpy()[row_indices]
        starts = starts + shifts
        window_codes = windows.dictionary_encode().indices.to_numpy()
        is_duplicate = np.bincount(window_codes)[window_codes] > 1
        is_run_start = run_start_mask(row_indices, is_duplicate)
        is_first = is_run_start & is_duplicate
        is_last = np.append(is_run_start[1:], True) & is_duplicate
        yield pa.record_batch(
            {
                "text_id": text_ids[is_first],
                "start": starts[is_first],
                "end": starts[is_last] + sample.window,
                "window": pa.nulls(np.count_nonzero(is_first), pa.binary()),
            }
        )
        salted_indices = np.flatnonzero(rows["part"].to_numpy()[row_indices] > 0)
        candidates = salted_indices[
            np.unique(window_codes[salted_indices], return_index=True)[1]
        ]
        if len(candidates):
            yield pa.record_batch(
                {
                    "text_id": text_ids[candidates],
                    "start": starts[candidates],
                    "end": pa.array(
                        starts[candidates] + sample.window,
                        mask=is_duplicate[candidates],
                    ),
                    "window": windows.take(candidates),
                }
            )


def _extract_windows(
    sample: SuffixSampler, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each window's row index, offset from that row's first window, and comparison key."""
    contexts, offsets = unpack(rows["around"], np.uint8)
    counts = np.diff(offsets) - sample.head_and_tail + 1
    row_indices = np.repeat(np.arange(len(rows)), counts)
    shifts = concat_ranges(np.zeros(len(rows), np.int64), counts)
    core_digests = unpack(rows["core"], np.uint8)[0].reshape(-1, CORE_DIGEST_BYTES)
    head_sizes = (rows["head"].to_numpy()[row_indices] - shifts).astype(np.int32)
    head_and_tail = sliding_window_view(contexts, sample.head_and_tail)[
        offsets[row_indices] + shifts
    ]
    windows = np.hstack(
        [
            core_digests[row_indices],
            head_sizes.view(np.uint8).reshape(-1, 4),
            head_and_tail,
        ]
    )
    return (
        row_indices,
        shifts,
        pack(windows.ravel(), sizes_to_offsets(np.full(*windows.shape))),
    )
