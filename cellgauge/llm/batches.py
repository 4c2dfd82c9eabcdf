"""Array helpers for the code that runs inside ``mapInArrow``."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at once. Intermediate arrays need tens of bytes per character.
SLICE_BYTES = 1 << 20

_ROW_BYTES = 64


def split_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split items into ranges whose total size exceeds ``limit`` by at most their last item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def slice_text_batches(
    batches: Batches, text_col: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices of about ``size`` bytes of text."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        for start, stop in split_by_size(row_sizes, size):
            yield batch.slice(start, stop - start)
        # Workers outlive their tasks and would otherwise retain peak memory while others run.
        pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Batches, key_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by a numeric key so that no group spans multiple batches.

    Yields each batch with its group offsets. The caller must bound the group size.
    """
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        if rows.num_rows:
            starts = find_run_starts(rows[key_col].to_numpy())
            if len(starts) > 1:
                yield rows.slice(0, starts[-1]), starts
            pending = rows.slice(starts[-1])
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flattened array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    totals = np.zeros((len(sizes), *values.shape[1:]))
    non_empty = sizes > 0
    totals[non_empty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][non_empty], dtype=float
    )
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric list into one binary value, which Spark treats as opaque bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without nulls. Inverse of :func:`to_binary`."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
