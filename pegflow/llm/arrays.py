"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals. Both inputs must be sorted in ascending order."""
    has_gap = starts[1:] > ends[:-1]
    return np.concatenate((starts[:1], starts[1:][has_gap])), np.concatenate(
        (ends[:-1][has_gap], ends[-1:])
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_by_text_bytes(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return slices of about ``max_bytes`` bytes, so that task memory does not depend on Spark's batch size."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key so that no key spans batches. Callers must bound the rows per key."""
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        last_group_start = find_runs(batch[key].to_numpy())[0][-1]
        pending_group = batch[last_group_start:]
        if last_group_start:
            yield batch[:last_group_start]
    if pending_group is not None:
        yield pending_group


def to_list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` holds the raw bytes of the next ``sizes[i]`` values."""
    offsets = sizes_to_offsets(sizes * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )
