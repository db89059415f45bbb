"""Vectorized NumPy helpers for ragged arrays stored as flat values and list offsets."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_MIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_from_parent_indices(
    parent_indices: np.ndarray, num_lists: int
) -> np.ndarray:
    """Convert sorted parent indices to offsets; the inverse of ``parent_indices_from_offsets``."""
    return np.searchsorted(parent_indices, np.arange(num_lists + 1))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = offsets_from_lengths(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    sums[nonempty_indices] = np.add.reduceat(
        values, offsets[nonempty_indices], dtype=sums.dtype
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + _MIX_INCREMENT
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit integers."""
    return mix64(
        first.astype(np.uint64, copy=False) * _MIX_INCREMENT
        + second.astype(np.uint64, copy=False)
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return offsets and flat values, inverting ``list_array``. Null lists are treated as empty."""
    return (
        offsets_from_lengths(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets into a contiguous byte buffer."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
