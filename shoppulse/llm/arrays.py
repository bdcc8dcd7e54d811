"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, regardless of partition or Arrow batch size.
CHUNK_BYTES = 2 << 20

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``CHUNK_BYTES`` of text each. A longer text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        is_run_start(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES)
    )
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)]))


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield a partition's ``doc_id`` and ``text`` arrays in chunks, each sorted by ``doc_id``."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            chunk = batch[row_slice].sort_by("doc_id")
            yield chunk["doc_id"].to_numpy(), chunk["text"]


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate a string or binary array with no nulls, returning the bytes and value offsets."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    if not offsets[-1]:
        return b"", offsets
    start = np.frombuffer(offset_buffer, np.int64)[values.offset]
    return data[start : start + offsets[-1]].to_pybytes(), offsets


def split_bytes(data: bytes, offsets: np.ndarray, data_type: pa.DataType) -> pa.Array:
    """Split ``data`` into a ``pa.string()`` or ``pa.binary()`` array, inverting :func:`concat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine parallel arrays into one struct array."""
    return pa.record_batch(fields).to_struct_array()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def is_in_duplicate_run(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of elements in runs longer than one, given an :func:`is_run_start` mask."""
    return ~(is_start & np.roll(is_start, -1))


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    repeated = np.empty(len(values), bool)
    repeated[order] = is_in_duplicate_run(is_run_start(values[order]))
    return repeated


def merge_ranges(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges per group, sorted by group and start."""
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    group_offsets = np.cumsum(is_run_start(groups)) * (int(ends.max(initial=0)) + 1)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (starts + group_offsets)[1:] > np.maximum.accumulate(
        ends + group_offsets
    )[:-1]
    return (
        groups[is_new_range],
        starts[is_new_range],
        np.maximum.reduceat(ends, np.flatnonzero(is_new_range)),
    )


def hash_arrays(*arrays: np.ndarray) -> np.ndarray:
    """Compute an element-wise 64-bit hash across parallel integer arrays."""
    state = np.zeros(len(arrays[0]), np.uint64)
    for array in arrays:
        state = (state + GOLDEN_RATIO_64) ^ array.astype(np.uint64)
        for _ in range(2):
            state *= GOLDEN_RATIO_64
            state ^= state >> np.uint64(32)
    return state


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the zero-padded, big-endian uint64 at each byte offset from 0 through ``len(data)``."""
    return np.ndarray(len(data) + 1, ">u8", data + bytes(8), strides=(1,))
