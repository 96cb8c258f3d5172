"""Utilities for processing Arrow text batches on executors in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

CHUNK_BYTES = 1 << 20


def make_byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    byte_set = set(byte_values)
    return bytes(byte in byte_set for byte in range(256))


class TextBuffer:
    """A contiguous byte buffer of texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: bytes, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Create a buffer from a string or binary column, treating nulls as empty."""
        values, offsets = unpack(column, np.uint8)
        return cls(values.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ascii_lower(self) -> TextBuffer:
        return TextBuffer(self.data.lower(), self.offsets)

    def mask(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``byte_class`` (see :func:`make_byte_class`)."""
        return np.frombuffer(self.data.translate(byte_class), np.bool_)

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count each text's bytes that are in ``byte_class`` (see :func:`make_byte_class`)."""
        return segmented_count(self.mask(byte_class), self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segmented_count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment defined by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment defined by ``offsets``."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), np.bool_)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric segments into a binary column to avoid per-element overhead in Spark."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack`, returning the values and offsets. Nulls become empty segments."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def _chunk_slices(column: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy()
    chunk_starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(column)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Yield ``(rows, texts)`` chunks of about ``chunk_bytes`` of text, split on row boundaries."""
    for batch in batches:
        for row_slice in _chunk_slices(batch[column], chunk_bytes):
            yield batch[row_slice], TextBuffer.of(batch[column][row_slice])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: Sequence[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches.

    The caller must ensure that group sizes are bounded.
    """
    pending = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            combined = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            key_arrays = [combined[name].to_numpy(zero_copy_only=False) for name in key]
            last_group_start = np.flatnonzero(run_start_mask(*key_arrays))[-1]
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    yield from pending


def per_text(
    func: Callable[..., pa.Array | np.ndarray],
    result_type: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` to chunks of texts as an Arrow UDF, producing one value per row.

    ``func`` receives a :class:`TextBuffer` followed by one Arrow array per extra column.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for row_slice in _chunk_slices(texts, CHUNK_BYTES):
                yield pa.array(
                    func(
                        TextBuffer.of(texts[row_slice]),
                        *(arr[row_slice] for arr in extra_arrays),
                    )
                )

    udf_args = struct(
        *[column.alias(f"_{i}") for i, column in enumerate([text, *extra_cols])]
    )
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(process_batches, result_type).asNondeterministic()(udf_args)


class WorkerSingleton:
    """An object built lazily, once per Python worker, from broadcast data of bounded size."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]
