"""NumPy and Arrow helpers for executor-side processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return the 64-bit SplitMix64 hash of each integer."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    hashes = (hashes ^ (hashes >> 30)) * HASH_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * HASH_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand `[start, end)` ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(lengths))[range_indices],
    )


def batch_slices(sizes: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices, each totalling less than `batch_size` excluding its last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_boundaries(lengths_to_offsets(sizes)[:-1] // batch_size)
        )
    )


def expand_ranges_in_batches(
    starts: np.ndarray, ends: np.ndarray, batch_size: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of `expand_ranges` in batches of about `batch_size` values."""
    for batch_slice in batch_slices(ends - starts, batch_size):
        range_indices, values = expand_ranges(starts[batch_slice], ends[batch_slice])
        yield range_indices + batch_slice.start, values


def run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by `len(keys)`."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    boundaries = run_boundaries(sorted_values)
    return sorted_values[boundaries[:-1]], np.diff(boundaries)


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `keys`, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans per group. All values must be below 2^31."""
    if not len(group_ids):
        return group_ids, starts, ends
    group_offsets = group_ids.astype(np.int64) << 32
    packed_starts = np.sort(group_offsets + starts)
    packed_ends = np.sort(group_offsets + ends)
    has_gap = packed_starts[1:] > packed_ends[:-1]
    packed_starts = packed_starts[np.r_[True, has_gap]]
    packed_ends = packed_ends[np.r_[has_gap, True]]
    return packed_starts >> 32, packed_starts & 0xFFFFFFFF, packed_ends & 0xFFFFFFFF


def build_list_array(
    group_ids: np.ndarray, n_groups: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build an Arrow array with one list per group. Values must be sorted by group ID."""
    offsets = np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_span_array(starts: np.ndarray, ends: np.ndarray) -> pa.StructArray:
    """Build an Arrow array of spans matching the Spark type `struct<start: int, end: int>`."""
    fields = [pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))]
    return pa.StructArray.from_arrays(fields, ["start", "end"])


def unpack_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def pack_texts(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `unpack_texts`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_texts(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract `[start, end)` byte ranges of `data` as an Arrow binary array. Ranges may overlap."""
    view = np.frombuffer(data, np.uint8)
    chunks = [view[indices] for _, indices in expand_ranges_in_batches(starts, ends)]
    return pack_texts(
        np.concatenate([view[:0], *chunks]), lengths_to_offsets(ends - starts)
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by `key` so that no key is split across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_boundaries(batch[key].to_numpy())[-2]
        if last_group_start or buffered and buffered[-1][key][-1] != batch[key][0]:
            yield pa.Table.from_batches(
                [*buffered, batch[:last_group_start]]
            ).combine_chunks()
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def iter_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield one table per distinct value of `key`. Batches must be sorted by `key`."""
    for table in rebatch_by_key(batches, key):
        for start, end in pairwise(run_boundaries(table[key].to_numpy())):
            yield table[start:end]
