"""NumPy helpers for ragged arrays and hashing."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio, and the first constant of the SplitMix64 finalizer.
_HASH_COMBINE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + size)`` ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start offset of each run marked in ``is_run_start``, followed by the total length."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit keys, ignoring their lowest ``len(keys).bit_length()`` bits.

    Row indices are packed into those bits because a plain sort is several times faster than an argsort.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    return (
        np.sort((keys & ~index_mask) | np.arange(len(keys), dtype=np.uint64))
        & index_mask
    ).view(np.int64)


def dense_rank_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input's zero-based dense rank. Expects non-negative integers."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 64:
        return np.unique(values, return_inverse=True)
    order = argsort_by_high_bits(values.astype(np.uint64) << np.uint64(index_bits))
    sorted_values = values.take(order)
    ranks = np.empty(len(values), np.int64)
    is_run_start = mark_run_starts(sorted_values)
    ranks[order] = np.cumsum(is_run_start) - 1
    return sorted_values.compress(is_run_start), ranks


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row over one or more unsigned integer columns."""
    state = _HASH_COMBINE_MULTIPLIER
    for column in columns:
        state = column ^ state
        state *= _HASH_COMBINE_MULTIPLIER
        state ^= state >> np.uint64(32)
    state *= _HASH_MIX_MULTIPLIER
    return state


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at the given byte offsets. Inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
