"""An R-tree over the count vectors of a bounded number of sets (Zhang, Wu, Wang and Xing, 2018).

Shingles are hashed into groups, and each set is represented by its vector of shingle counts per
group. The overlap of two sets is at most the sum of the element-wise minima of their vectors. Using
the upper corner of a bounding box in the same sum gives an upper bound for every set in the box.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from sitemerge.llm.common.arrays import factorize, sizes_to_offsets

FAN_OUT = 16
MAX_GROUPS = 1024


class _BoundingBoxLevel(NamedTuple):
    """One level of the tree. The children of box i start at index i * FAN_OUT in the level below."""

    upper: np.ndarray
    smallest_set: np.ndarray
    largest_set: np.ndarray


def reaches(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether overlap / union >= threshold, using integer arithmetic."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= threshold.numerator * size_sum
    )


class CountTree:
    """An index over the sets at positions ``indexed``. All ``sets`` must be non-empty, and any of them can be a probe."""

    def __init__(self, sets: Sequence[np.ndarray], indexed: np.ndarray) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        distinct, codes = factorize(np.concatenate(sets))
        self._codes = np.split(codes, sizes_to_offsets(self.sizes)[1:-1])
        self._marks = np.zeros(len(distinct), bool)

        # With fewer groups than differing shingles, the differences would cancel out within the groups.
        num_groups = min(int(self.sizes.mean()), MAX_GROUPS)
        bins = (
            np.repeat(np.arange(len(sets)) * num_groups, self.sizes)
            + (distinct >> 32).astype(np.int64)[codes] % num_groups
        )
        counts = np.bincount(bins, minlength=len(sets) * num_groups).reshape(
            -1, num_groups
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))

        self._order = self._bulk_load(indexed)
        self._levels = [
            _BoundingBoxLevel(
                self._points[self._order],
                self.sizes[self._order],
                self.sizes[self._order],
            )
        ]
        while len(self._levels[0].upper) > FAN_OUT:
            starts = np.arange(0, len(self._levels[0].upper), FAN_OUT)
            reducers = (np.maximum, np.minimum, np.maximum)
            bounds = (
                reducer.reduceat(child_bounds, starts)
                for reducer, child_bounds in zip(reducers, self._levels[0])
            )
            self._levels.insert(0, _BoundingBoxLevel(*bounds))

    def _bulk_load(self, indices: np.ndarray) -> np.ndarray:
        """Order sets for spatial locality by recursively splitting on the highest-variance dimension."""
        if len(indices) <= FAN_OUT:
            return indices
        coordinates = np.column_stack([self._points[indices], self.sizes[indices]])
        indices = indices[
            np.argsort(coordinates[:, coordinates.var(axis=0).argmax()], kind="stable")
        ]
        split_index = 1 << (len(indices) - 1).bit_length() - 1
        return np.concatenate(
            [
                self._bulk_load(indices[:split_index]),
                self._bulk_load(indices[split_index:]),
            ]
        )

    def candidates(
        self, probe: int, eligible: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the ``eligible`` indexed sets that may match ``probe``, in descending order of overlap bound."""
        point = self._points[probe]
        size = self.sizes[probe]
        boxes = np.zeros(1, np.int64)
        for level in self._levels:
            boxes = (boxes[:, None] * FAN_OUT + np.arange(FAN_OUT)).reshape(-1)
            boxes = boxes[boxes < len(level.upper)]
            if level is self._levels[-1]:
                boxes = boxes[eligible[self._order[boxes]]]
            minima_sum = np.minimum(level.upper[boxes], point).sum(
                axis=1, dtype=np.uint32
            )
            bound = np.minimum(minima_sum, level.largest_set[boxes])
            may_match = reaches(
                bound, size + np.maximum(level.smallest_set[boxes], bound), threshold
            )
            boxes, bound = boxes[may_match], bound[may_match]
        return self._order[boxes[np.argsort(-bound, kind="stable")]]

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact number of shingles that ``probe`` shares with each of the ``candidates``."""
        self._marks[self._codes[probe]] = True
        is_shared = self._marks.take(
            np.concatenate([self._codes[candidate] for candidate in candidates])
        )
        self._marks[self._codes[probe]] = False
        return np.add.reduceat(
            is_shared, sizes_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
