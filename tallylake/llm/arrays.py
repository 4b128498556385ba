"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array.

For `n` lists, `offsets` has `n + 1` entries, and list `i` spans `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB
_UINT64_MASK = 2**64 - 1


def mix_hash64(values: np.ndarray | int) -> np.ndarray | int:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    values = (values + _GOLDEN) & _UINT64_MASK
    values = ((values ^ (values >> 30)) * _FIRST_MIXER) & _UINT64_MASK
    values = ((values ^ (values >> 27)) * _SECOND_MIXER) & _UINT64_MASK
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of 64-bit hashes by recursive doubling."""
    if window_size == 1:
        return hashes
    if window_size % 2:
        return (
            rolling_hashes(hashes, window_size - 1)[:-1] * _GOLDEN
            + hashes[window_size - 1 :]
        )
    half_size = window_size // 2
    half_hashes = rolling_hashes(hashes, half_size)
    return (
        half_hashes[:-half_size] * pow(_GOLDEN, half_size, 2**64)
        + half_hashes[half_size:]
    )


def rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Look up the parent list indices for a small number of positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list using a 64-bit dtype. Empty lists sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask that is true within the given ranges, which must not overlap."""
    edges = np.sort(np.concatenate([[0], starts, stops, [size]]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets, treating null lists as empty."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
