"""Elias-Fano encoding: stores n sorted integers below u in about n (2 + log2(u / n)) bits, searchable in place.

The low bits of each value are bit-packed. The high part is unary-encoded: value i sets bit
``high + i``, so each one represents a value and each zero ends a bucket of values with the same high part.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from sitemerge.llm.common.arrays import (
    sizes_to_offsets,
    ranges,
    run_offsets,
    mark_run_starts,
)

_HEADER_BYTES = 16
_READ_AHEAD = 8


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of integers from 0 to 2**56."""
    values = np.ascontiguousarray(values, "<i8")
    count, max_value = len(values), int(values[-1])
    width = max((max_value // count).bit_length() - 1, 0)
    low = np.unpackbits(
        values.view(np.uint8).reshape(count, 8), axis=1, count=width, bitorder="little"
    )
    high = np.zeros(count + (max_value >> width) + 1, bool)
    high[(values >> width) + np.arange(count)] = True
    low, high = (np.packbits(bits, bitorder="little").tobytes() for bits in (low, high))
    return np.array([count, width], "<i8").tobytes() + low + bytes(_READ_AHEAD) + high


class EliasFano:
    """In-place reader for an encoded sequence, with vectorized lookups by position or value."""

    def __init__(self, buffer: np.ndarray) -> None:
        self.count, self._width = map(int, np.frombuffer(buffer, "<i8", 2))
        low_bytes = -(-self.count * self._width // 8)
        # Overlapping 64-bit words, one per byte offset, so any value's low bits can be read from a single word.
        self._low_words = np.ndarray(
            low_bytes + 1, "<i8", buffer, _HEADER_BYTES, strides=1
        )
        self._high = buffer[_HEADER_BYTES + low_bytes + _READ_AHEAD :]

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._high, bitorder="little").view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zeros = np.flatnonzero(np.unpackbits(~self._high, bitorder="little").view(bool))
        return np.append(0, zeros - np.arange(len(zeros)))

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return (self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._width) - 1
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        high = self._ones.take(positions) - positions
        return (high << self._width) | self._low(positions) if self._width else high

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element >= each value, and whether it is an exact match.

        ``values`` must be sorted in ascending order and must not exceed the last element. The high part
        of a value indexes its bucket directly, so only the queried buckets are decoded, once each.
        """
        high = values >> self._width
        query_offsets = run_offsets(mark_run_starts(high))
        buckets = high[query_offsets[:-1]]
        starts = self._bucket_starts[buckets]
        sizes = self._bucket_starts[buckets + 1] - starts
        decoded = np.repeat(buckets << self._width, sizes) | self._low(
            ranges(starts, sizes)
        )
        insertion_points = np.searchsorted(decoded, values)
        positions = insertion_points + np.repeat(
            starts - sizes_to_offsets(sizes)[:-1], np.diff(query_offsets)
        )
        return positions, np.append(decoded, -1).take(insertion_points) == values
