"""Utilities for processing Arrow batches in size-bounded chunks, as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Limits a task's working memory. A text larger than this is never split across chunks.
CHUNK_BYTES = 2 << 20


def text_udf(
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on chunks of non-null binary texts and any additional columns."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_slices(columns[0], chunk_bytes):
                yield func(*(column[chunk] for column in columns))
                # Arrow's memory pool retains freed pages, even while the worker is idle between tasks.
                pa.default_memory_pool().release_unused()

    apply.__name__ = getattr(func, "func", func).__name__
    return F.arrow_udf(apply, return_type)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group consecutive rows into chunks of roughly `chunk_bytes`."""
    _, offsets = flatten_bytes(texts)
    return run_slices(offsets[:-1] // chunk_bytes)


def chunk_batches_by_body_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks based on the byte size of its `body` column."""
    for batch in batches:
        for chunk in chunk_slices(batch["body"]):
            yield batch[chunk]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans two batches. Groups must be of bounded size."""
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        pending_group = batch[last_group_start:]
        if last_group_start:
            yield batch[:last_group_start]
    if pending_group is not None:
        yield pending_group


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one flat byte array, with each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `flatten_bytes` for any item size: row i holds the bytes of data[offsets[i]:offsets[i + 1]]."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def python_values(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings or bytes to an array of Python objects. Much faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate range(start, start + length) for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    starts = run_starts(values).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]
