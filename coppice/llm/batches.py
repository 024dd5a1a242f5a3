"""Helpers for Arrow batches within a task: size-bounded chunking, and ragged arrays stored as values and offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing uses tens of bytes of memory per input byte, so tasks work in chunks of this size.
CHUNK_BYTES = 2**20


def chunk_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total size of at most ``max_size``. A larger item gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` in ``column``. A larger row gets its own chunk."""
    for batch in batches:
        for start, stop in chunk_bounds(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def iter_group_aligned_batches(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    target_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``target_bytes`` without splitting a group. The input must be sorted by ``keys``."""
    pending = None
    for batch in batches:
        rows_per_chunk = max(1, batch.num_rows * target_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk)
            chunk = chunk if pending is None else pa.concat_batches([pending, chunk])
            last_group_start = run_offsets(*(chunk[key].to_numpy() for key in keys))[-2]
            if last_group_start:
                yield chunk.slice(0, last_group_start)
            pending = chunk.slice(last_group_start)
    if pending is not None:
        yield pending


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment with a 64-bit accumulator. Empty segments sum to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def get_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array, which must not contain nulls."""
    is_large = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per matrix row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
