"""Utilities for merging spans (half-open ranges) and removing them from text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from leadlake.llm.batches import TextBuffer, sizes_to_offsets, pack, per_text

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def spans_or_empty(spans: str) -> Column:
    return coalesce(spans, array().cast(SPANS_SCHEMA))


def collect_bounds() -> list[Column]:
    """Aggregate the ``start`` and ``end`` columns into sorted arrays for :func:`merge_bounds`."""
    return [
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    ]


def merge_bounds() -> Column:
    """Merge the collected ranges into sorted, maximal spans.

    With starts and ends sorted separately, a gap occurs exactly where a start exceeds the prior end.
    """
    starts, ends = col("starts"), col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return zip_with(merged_starts, merged_ends, span)


def total_length(spans: Column | str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, x: acc + x.end - x.start)


def remove_spans_from_bytes(text: Column, spans: Column) -> Column:
    """Remove byte spans from a text and return the rest as bytes. Spans must be sorted and disjoint."""
    return per_text(_remove_spans, "binary", text, spans)


def remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Like :func:`remove_spans_from_bytes`, but return a string, dropping any split characters."""
    return per_text(_remove_spans_and_decode, "string", text, spans)


def _remove_spans(texts: TextBuffer, spans: pa.Array) -> pa.Array:
    text_indices = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (bound.to_numpy() for bound in spans.flatten().flatten())
    bounds = (np.stack([starts, ends]) + texts.offsets[text_indices]).T.ravel()
    segment_sizes = np.diff(bounds, prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    return pack(
        np.frombuffer(texts.data, np.uint8)[keep_mask],
        sizes_to_offsets(texts.sizes - n_removed),
    )


def _remove_spans_and_decode(texts: TextBuffer, spans: pa.Array) -> pa.Array:
    def decode_remaining(text: bytes, removed_spans: list[dict]) -> str:
        bounds = [
            0,
            *(removed[key] for removed in removed_spans for key in ("start", "end")),
            len(text),
        ]
        segments = (text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        return "".join(segment.decode(errors="ignore") for segment in segments)

    return pa.array(map(decode_remaining, texts, spans.to_pylist()), pa.string())
