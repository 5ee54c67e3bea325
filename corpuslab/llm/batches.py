"""Utilities for processing Arrow batches of text in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class TextChunk(NamedTuple):
    """A contiguous slice of concatenated texts, with the source row index of each value."""

    start: int
    values: np.ndarray
    rows: np.ndarray


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MiB, unless the session already sets a limit.

    Spark's default 64 MiB batches are copied several times off-heap, and much of that memory is
    never released. The setting is read at execution time, so it must remain set.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "2m")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of a non-null column, with at least one row each."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def to_flat_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte buffer and offsets for a non-null string or binary array."""
    _, offsets_buffer, data = (large_binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the values between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def iter_text_chunks(
    values: np.ndarray, offsets: np.ndarray, width: int, max_windows: int
) -> Iterator[TextChunk]:
    """Split concatenated texts so that each sliding window of ``width`` is in exactly one chunk.

    A chunk holds at most ``max_windows`` windows, so memory use is bounded for any text length.
    """
    for start in range(0, len(values) - width + 1, max_windows):
        end = min(start + max_windows + width - 1, len(values))
        first_row, last_row = np.searchsorted(offsets, [start, end - 1], "right") - 1
        lengths = np.diff(np.clip(offsets[first_row : last_row + 2], start, end))
        row_indices = np.repeat(
            np.arange(first_row, last_row + 1, dtype=np.int32), lengths
        )
        yield TextChunk(start, values[start:end], row_indices)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view with a ``dtype`` value at every byte offset where one fits."""
    n_values = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(n_values, dtype, data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
