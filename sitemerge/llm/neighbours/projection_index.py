"""Per-shard vector index based on SRS (Sun, Wang, Qin, Zhang and Lin, 2014).

Under m Gaussian (2-stable) projections, the ratio of squared projected distance to squared true distance
is chi-square distributed with m degrees of freedom. Candidates are therefore verified in order of projected
distance, stopping once any point as close as the current k-th best would have been seen with high probability.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Mapping

import numpy as np

LEAF_SIZE = 128

_INITIAL_BATCH_SIZE = 64
# Projections are single precision. Without this tolerance, rounding could exclude an exact duplicate of the query.
_ROUNDING_TOLERANCE = 1e-6


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection on the series expansion of the incomplete gamma function."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree that recursively splits on the highest-variance axis and stores a bounding box for each leaf."""

    def __init__(self, points: np.ndarray) -> None:
        leaves = list(self._split(points, np.arange(len(points))))
        self._lower = np.array([points[leaf].min(axis=0) for leaf in leaves])
        self._upper = np.array([points[leaf].max(axis=0) for leaf in leaves])
        # Only the last leaf can be partially filled. Pad it with points at infinity, which are never returned.
        self._members = np.resize(
            np.concatenate(leaves), (len(leaves), LEAF_SIZE)
        ).astype(np.uint32)
        self._points = np.ascontiguousarray(points[self._members].transpose(0, 2, 1))
        self._points[-1, :, len(leaves[-1]) :] = np.inf

    def arrays(self) -> dict[str, np.ndarray]:
        return vars(self)

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> KdTree:
        tree = cls.__new__(cls)
        vars(tree).update(arrays)
        return tree

    def _split(self, points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
        if len(indices) <= LEAF_SIZE:
            yield indices
            return
        split_index = LEAF_SIZE * (-(-len(indices) // LEAF_SIZE) // 2)
        indices = indices[
            np.argpartition(
                points[indices, points[indices].var(axis=0).argmax()], split_index
            )
        ]
        yield from self._split(points, indices[:split_index])
        yield from self._split(points, indices[split_index:])

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of point indices and squared distances, in ascending order of distance from ``query``.

        Leaves are visited in order of bounding-box distance. A point is yielded once no unvisited
        leaf can contain a closer one.
        """
        box_offsets = np.maximum(
            np.maximum(self._lower - query, query - self._upper), 0
        )
        lower_bounds = (box_offsets * box_offsets).sum(axis=1)
        unvisited = np.argsort(lower_bounds)
        pending = np.empty(0, np.uint64)
        batch_size = 4
        while len(unvisited):
            leaf_batch = unvisited[:batch_size]
            unvisited = unvisited[batch_size:]
            batch_size = batch_size * 32
            offsets = self._points[leaf_batch]
            offsets -= query[:, None]
            # Non-negative floats sort like their bit patterns, so one 64-bit sort orders distances and indices together.
            distance_bits = (
                np.einsum("ldp,ldp->lp", offsets, offsets)
                .view(np.uint32)
                .astype(np.uint64)
            )
            pending = np.sort(
                np.append(
                    pending,
                    (distance_bits << np.uint64(32)) | self._members[leaf_batch],
                )
            )
            distances = (pending >> np.uint64(32)).astype(np.uint32).view(np.float32)
            num_ready = distances.searchsorted(
                lower_bounds[unvisited[0]] if len(unvisited) else np.float32(np.inf)
            )
            yield pending[:num_ready].astype(np.uint32), distances[:num_ready]
            pending = pending[num_ready:]


class Projection:
    """A low-dimensional random projection shared by all shards. ``radius`` is the maximum vector norm.

    An extra coordinate maps all vectors onto a sphere, reducing maximum inner product search to
    nearest neighbour search (Bachrach et al., 2014). That coordinate can dominate the others, so it
    is kept as a separate axis, scaled to match the stopping test, instead of being projected.
    """

    def __init__(self, count: int, confidence: float, seed: int, radius: float) -> None:
        self.count = count
        self.radius = radius
        self._seed = seed
        self._quantile = chi_square_quantile(confidence, count)

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors.astype(np.float64) / self.radius
        extra_coordinate = np.sqrt(
            self._quantile * np.maximum(1 - np.square(scaled).sum(axis=1), 0)
        )
        return np.column_stack(
            [
                scaled @ _random_directions(self._seed, scaled.shape[1], self.count),
                extra_coordinate,
            ]
        ).astype(np.float32)

    def of_query(self, query: np.ndarray) -> np.ndarray:
        unit_query = query / np.linalg.norm(query)
        return np.append(
            unit_query @ _random_directions(self._seed, len(query), self.count), 0
        ).astype(np.float32)

    def stopping_distance(self, score: float, query_norm: float) -> np.float32:
        """Return the squared projected distance that a vector scoring at least ``score`` is unlikely to exceed."""
        return np.float32(
            self._quantile
            * (2 - 2 * score / (query_norm * self.radius) + _ROUNDING_TOLERANCE)
        )


@functools.lru_cache(maxsize=8)
def _random_directions(seed: int, dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, count))


class ProjectionIndex:
    """An inner product index over non-zero vectors of equal dimension, backed by a kd-tree of their projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: Projection, tree: KdTree
    ) -> None:
        self._ids = ids
        self._vectors = vectors.astype(np.float64)
        self._projection = projection
        self._tree = tree
        self._rough = (self._vectors / projection.radius).astype(np.float32)
        self._rough_error = (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)

    def search(
        self, query_id: int, query: np.ndarray, k: int, score_threshold: float = -np.inf
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and inner products of the top ``k`` matches found, and the number of candidates verified.

        ``query_id`` is excluded. ``score_threshold`` is a score that ``k`` vectors in other shards are known to reach.
        """
        norm = np.linalg.norm(query)
        projection = self._projection
        projected_query = projection.of_query(query)
        unit_query = (query / norm).astype(np.float32)
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        num_verified = 0
        for indices, distances in _rebatch_for_early_stopping(
            self._tree.nearest_first(projected_query)
        ):
            num_in_range = distances.searchsorted(
                projection.stopping_distance(score_threshold, norm), "right"
            )
            # Prune most candidates in single precision, then compute exact inner products for the rest.
            approx_scores = (
                self._rough.take(indices[:num_in_range], axis=0) @ unit_query
            )
            candidates = indices[:num_in_range][
                approx_scores
                >= score_threshold / (norm * projection.radius) - self._rough_error
            ]
            candidates = candidates[self._ids[candidates] != query_id]
            # Unlike a matrix product, einsum sums every row in the same order, so equal vectors get identical scores.
            scores = np.concatenate(
                [scores, np.einsum("ij,j->i", self._vectors[candidates], query)]
            )
            ids = np.concatenate([ids, self._ids[candidates]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            num_verified = num_verified + num_in_range
            if num_in_range < len(indices):
                break
            if len(ids) == k:
                score_threshold = max(score_threshold, scores[-1])
        return ids, scores, num_verified


def _rebatch_for_early_stopping(
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split batches so the stopping test runs more often early on, while the k-th best score is changing quickly."""
    num_yielded = 0
    for indices, distances in batches:
        while len(indices):
            batch_size = min(max(3 * num_yielded, _INITIAL_BATCH_SIZE), len(indices))
            yield indices[:batch_size], distances[:batch_size]
            indices = indices[batch_size:]
            distances = distances[batch_size:]
            num_yielded = num_yielded + batch_size
