"""Executor-side NumPy helpers for ragged ranges, run-length encoding and 64-bit hashing."""

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand consecutive group sizes into one group id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap_indices = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gap_indices + 1]]), np.concatenate(
        [ends[gap_indices], ends[-1:]]
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing only the upper 32 bits of each hash."""
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row i holds the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose row i holds the bytes of the next ``counts[i]`` values."""
    offsets = pa.array(
        counts_to_offsets(counts) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, data])


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and their row indices. Null lists are treated as empty."""
    return column.flatten().to_numpy(), counts_to_group_ids(
        column.value_lengths().fill_null(0).to_numpy()
    )
