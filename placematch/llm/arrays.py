"""NumPy helpers for hashing and ragged arrays, shared by code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of hashes."""
    return mix_hash(left * _GOLDEN_GAMMA + right)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes; entry ``i`` is the window starting at ``i``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive entries equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def group_into_lists(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, size: int
) -> pa.ListArray:
    """Group values into ``size`` lists, one per row. ``row_indices`` must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Invert ``group_into_lists``, returning row indices and values. Null lists count as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def is_in_row_list(
    row_indices: np.ndarray, hashes: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Check whether each hash occurs in its row's list of 64-bit hashes."""
    list_row_indices, list_hashes = flatten_lists(lists)
    salt = mix_hash(np.arange(len(lists)))
    salted_hashes = list_hashes.to_numpy().view(np.uint64) + salt[list_row_indices]
    return pc.is_in(
        pa.array(hashes + salt[row_indices]), pa.array(salted_hashes)
    ).to_numpy(zero_copy_only=False)


def lists_to_matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
