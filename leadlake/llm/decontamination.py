"""Detect benchmark contamination in a corpus with a prefix-filtered containment join.

A *window* is a sequence of consecutive words from a benchmark item. A document that contains a
window contains all of its shingles, so under any shingle ordering a prefix of length one is
sufficient. Shingles are ordered by ascending corpus frequency to minimise join candidates.
Candidates that pass the length and position filters are then verified word by word.

The benchmark may be of any size. Only a fixed-size Bloom filter is broadcast, to drop shingles
that cannot match before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from leadlake.llm import spans
from leadlake.llm.batches import (
    WorkerSingleton,
    TextBuffer,
    iter_chunks,
    to_list_array,
    per_text,
    to_struct_array,
    value_counts,
)
from leadlake.llm.documents import (
    join_by_text,
    text_digest,
    unwrap_rows,
    valid_utf8_text,
)
from leadlake.llm.words import LETTER_OR_DIGIT, Words
from leadlake.llm.workspace import Workspace, store_result
from leadlake.operators.skew import find_hot_keys_from_counts

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PREFILTER_SIZE = 1 << 20

WINDOWS_SCHEMA = "array<struct<words: array<string>, shingles: array<long>>>"
PROBES_SCHEMA = (
    "struct<n_words: long, "
    "probes: array<struct<shingle: long, position: long, context_start: long, context: string>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_share: float = 0.05,
    shingle_words: int = 5,
) -> DataFrame:
    """Report which windows of the ``benchmark`` (item_id, text) occur in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than a window forms a single window; null and wordless texts have no windows and never
    match. Duplicate items count once. An item with a null id still matches but is omitted from
    ``item_ids``. The result does not depend on ``shingle_words`` or on frequency tie-breaking.

    Returns:
        doc_id, the text's ``digest``, ``n_words``, ``hit_spans`` (the merged ranges of matched
        words), ``n_hit``, the sorted ``item_ids``, and ``contaminated``, which is true when the
        fraction of matched words is non-zero and at least ``min_hit_share``.
    """
    if not 1 <= shingle_words <= window_words:
        raise ValueError("a shingle needs a word, and must fit into a window")
    threshold = Fraction(min_hit_share).limit_denominator(10_000)
    texts = docs.select(
        "doc_id", text_digest().alias("digest"), valid_utf8_text().alias("text")
    )
    windows_col = per_text(
        partial(_build_windows, window_words, shingle_words),
        WINDOWS_SCHEMA,
        valid_utf8_text(),
    )
    with Workspace(docs.sparkSession) as workspace:
        item_windows = benchmark.select("item_id", windows_col.alias("cut")).select(
            "item_id", inline("cut")
        )
        windows = workspace.store(
            item_windows.groupBy("words", "shingles").agg(
                collect_set("item_id").alias("item_ids")
            )
        )
        sizes = windows.select(least(F.size("words"), lit(shingle_words))).distinct()
        shingle_sizes = [size for (size,) in sizes.collect()] or [shingle_words]
        prefixes = workspace.store(_with_rarest_shingle(windows, texts, shingle_sizes))

        probe_fn = partial(
            _build_probes,
            _screen(prefixes),
            shingle_sizes,
            window_words - shingle_words,
        )
        doc_probes = texts.withColumn(
            "of", per_text(probe_fn, PROBES_SCHEMA, col("text"))
        )
        row_id = monotonically_increasing_id().alias("row_id")
        doc_probes = workspace.store(
            doc_probes.select("doc_id", "digest", "of.*", row_id)
        )
        occurrences = workspace.store(_find_occurrences(doc_probes, prefixes))
        hits = occurrences.groupBy("row_id").agg(*spans.collect_bounds())
        items = occurrences.select("row_id", explode("item_ids").alias("item_id"))
        items = items.groupBy("row_id").agg(
            sort_array(collect_set("item_id")).alias("items")
        )
        report = doc_probes.join(hits, "row_id", "left").join(items, "row_id", "left")
        report = report.select(
            "doc_id",
            "digest",
            "n_words",
            coalesce(spans.merge_bounds(), array().cast(spans.SPANS_SCHEMA)).alias(
                "hit_spans"
            ),
            coalesce("items", array().cast(items.schema["items"].dataType)).alias(
                "item_ids"
            ),
        ).withColumn("n_hit", spans.total_length("hit_spans"))
        meets_threshold = threshold.denominator * col(
            "n_hit"
        ) >= threshold.numerator * col("n_words")
        return store_result(
            report.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags with the given options."""
    report = find_contamination(docs, benchmark, **options)
    contaminated = store_result(report.filter("contaminated").groupBy("digest").count())
    joined = join_by_text(
        docs, contaminated, find_hot_keys_from_counts(contaminated, "digest", "count")
    )
    return unwrap_rows(joined.filter("count IS NULL"))


def _with_rarest_shingle(
    windows: DataFrame, texts: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Add each window's rarest ``shingle`` (its prefix) and that shingle's ``offset``.

    Windows whose rarest shingle does not occur in the corpus are dropped.
    """
    window_shingles = windows.select(
        "words", posexplode("shingles").alias("offset", "shingle")
    )
    count_fn = partial(_count_shingles, _screen(window_shingles), sizes)
    counts = texts.select("text").mapInArrow(count_fn, "shingle long, uses long")
    frequencies = counts.groupBy("shingle").agg(F.sum("uses").alias("frequency"))
    with_frequency = window_shingles.join(frequencies, "shingle", "left").fillna(
        0, "frequency"
    )
    rarest = F.min(struct("frequency", "shingle", "offset")).alias("of")
    prefixes = (
        with_frequency.groupBy("words")
        .agg(rarest)
        .select("words", "of.*")
        .filter("frequency > 0")
    )
    return windows.join(prefixes, "words").select(
        "shingle", "offset", "words", "item_ids"
    )


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on the prefix, check bounds and return verified matches (row_id, start, end, item_ids).

    Both sides are materialised, so adaptive query execution can split partitions skewed by a
    very common shingle.
    """
    probes = doc_probes.select("row_id", "n_words", inline("probes"))
    start = col("position") - col("offset")
    length = F.size("words")
    long_enough = length <= col("n_words")
    in_bounds = (start >= col("context_start")) & (start + length <= col("n_words"))
    context = regexp_extract_all("context", lit(WORD_PATTERN), 0)
    candidate_words = F.slice(
        context, (start - col("context_start") + 1).cast("int"), length
    )
    is_match = when(long_enough & in_bounds, candidate_words == col("words"))
    matches = probes.join(prefixes, "shingle").filter(is_match)
    return matches.select(
        "row_id", start.alias("start"), (start + length).alias("end"), "item_ids"
    )


def _screen(shingles: DataFrame) -> WorkerSingleton:
    """Build an 8 MB Bloom filter on ``shingle``. Each value sets two bits of one 64-bit cell."""
    mask_sql = "shiftleft(1L, int(shingle >> 32) & 63) | shiftleft(1L, int(shingle >> 40) & 63)"
    by_cell = shingles.groupBy(
        col("shingle").bitwiseAND(PREFILTER_SIZE - 1).alias("cell")
    )
    cells = by_cell.agg(bit_or(expr(mask_sql)).alias("bits"))
    return WorkerSingleton(shingles.sparkSession, _ShinglePrefilter, cells.toArrow())


class _ShinglePrefilter:
    def __init__(self, cells: pa.Table):
        self._cells = np.zeros(PREFILTER_SIZE, np.int64)
        self._cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self._in_use = self._cells != 0

    def passing(
        self, words: Words, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text index, start word and hash of ``size``-word shingles that pass the filter."""
        text_indices, starts, shingles = _hash_shingles(words, size)
        cell_indices = shingles & (len(self._cells) - 1)
        candidates = np.flatnonzero(self._in_use[cell_indices])
        masks = 1 << (shingles[candidates] >> 32 & 63) | 1 << (
            shingles[candidates] >> 40 & 63
        )
        passed = candidates[self._cells[cell_indices[candidates]] & masks == masks]
        return text_indices[passed], starts[passed], shingles[passed]


def _split_words(texts: TextBuffer) -> Words:
    return Words.of(texts.ascii_lower(), LETTER_OR_DIGIT)


def _hash_shingles(
    words: Words, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_indices, starts, hashes = words.shingles(size)
    return text_indices, starts, hashes.view(np.int64)


def _build_windows(
    window_words: int, shingle_words: int, items: TextBuffer
) -> pa.Array:
    """Split each item into sliding windows, returning their words and shingle hashes."""
    words = _split_words(items)
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    windows = []
    for offset, n_words in zip(words.offsets.tolist(), words.counts.tolist()):
        window_size, shingle_size = min(n_words, window_words), min(
            n_words, shingle_words
        )
        starts = np.arange(offset, offset + n_words - max(shingle_size, 1) + 1)
        shingles = words.hash_runs(starts, shingle_size).view(np.int64).tolist()
        windows.append(
            [
                (
                    tokens[offset + i : offset + i + window_size],
                    shingles[i : i + window_size - shingle_size + 1],
                )
                for i in range(n_words - max(window_size, 1) + 1)
            ]
        )
    window_type = pa.struct(
        {"words": pa.list_(pa.string()), "shingles": pa.list_(pa.int64())}
    )
    return pa.array(windows, pa.list_(window_type))


def _count_shingles(
    screen: WorkerSingleton, sizes: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_chunks(batches):
        words = _split_words(texts)
        for size in sizes:
            shingles, counts = value_counts(screen.get().passing(words, size)[2])
            yield pa.record_batch({"shingle": shingles, "uses": counts})


def _build_probes(
    screen: WorkerSingleton, sizes: Sequence[int], margin: int, texts: TextBuffer
) -> pa.Array:
    """Return each text's candidate prefix shingles, with enough context to verify any window."""
    words = _split_words(texts)
    candidates = [screen.get().passing(words, size) for size in sizes]
    candidates = np.hstack(
        [[*arrays, arrays[1] + size] for arrays, size in zip(candidates, sizes)]
    )
    text_indices, starts, shingles, ends = candidates[:, np.argsort(candidates[1])]
    context_first_words = np.maximum(starts - margin, words.offsets[text_indices])
    context_last_words = np.minimum(ends + margin, words.offsets[text_indices + 1]) - 1
    byte_ranges = zip(
        words.starts[context_first_words].tolist(),
        words.ends[context_last_words].tolist(),
    )
    probes = to_struct_array(
        shingle=shingles,
        position=starts - words.offsets[text_indices],
        context_start=context_first_words - words.offsets[text_indices],
        context=pa.array(
            [words.data[start:end] for start, end in byte_ranges], pa.string()
        ),
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return to_struct_array(n_words=words.counts, probes=to_list_array(probes, offsets))
