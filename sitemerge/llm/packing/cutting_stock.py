"""Column generation solver for the cutting-stock problem (Gilmore and Gomory, 1961).

A *pattern* specifies how many pieces of each size share a sequence. The linear program chooses how often
to use each pattern so that all pieces fit in the fewest sequences. It has one constraint per size, so
the solve time does not depend on the number of pieces.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np

log = logging.getLogger(__name__)

MAX_PRICING_ITERATIONS = 1000

_TOLERANCE = 1e-9


def find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using one unbounded knapsack. ``sizes`` must be ascending."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    for subcapacity, num_feasible in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        candidate_values = (
            best_values[subcapacity - sizes[:num_feasible]] + dual_prices[:num_feasible]
        )
        if (
            num_feasible
            and candidate_values[best_index := candidate_values.argmax()] > 0
        ):
            best_values[subcapacity], best_patterns[subcapacity] = (
                candidate_values[best_index],
                best_patterns[subcapacity - sizes[best_index]],
            )
            best_patterns[subcapacity, best_index] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def solve_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float = 1e-4,
    max_pricings: int = MAX_PRICING_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional counts that meet ``demand`` exactly, within ``gap`` of the optimum.

    Uses the revised simplex method, with a knapsack pricing subproblem generating the entering columns.
    The total piece size and Farley's bound provide lower bounds for the convergence check. Every iterate is
    feasible, so after ``max_pricings`` pricing iterations the current solution is returned and the
    remaining optimality gap is logged.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    pattern_counts = basis_inverse @ demand
    lower_bound = sizes @ demand / capacity
    for _ in range(max_pricings):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = find_best_patterns(sizes, dual_prices, capacity).astype(float)
        lower_bound = max(
            lower_bound,
            pattern_counts.sum() / (candidates @ dual_prices).max(initial=1),
        )
        if pattern_counts.sum() <= lower_bound * (1 + gap):
            break
        for _ in sizes:
            entering = candidates[(candidates @ dual_prices).argmax()]
            if (gain := entering @ dual_prices - 1) <= _TOLERANCE:
                break
            direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
            blocking = np.flatnonzero(direction > _TOLERANCE)
            leaving = blocking[
                (pattern_counts[blocking] / direction[blocking]).argmin()
            ]
            step = pattern_counts[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            pattern_counts = np.maximum(pattern_counts - step * direction, 0)
            dual_prices = dual_prices - gain * pivot_row
            pattern_counts[leaving], basis_inverse[leaving], patterns[leaving] = (
                step,
                pivot_row,
                entering,
            )
    else:
        log.warning(
            "a gap of %.3f%% is left after %d pricings",
            100 * (pattern_counts.sum() / lower_bound - 1),
            max_pricings,
        )
    return patterns, pattern_counts


def round_patterns(
    patterns: np.ndarray, pattern_counts: np.ndarray, demand: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield patterns with integer counts, without exceeding ``demand``.

    Counts are rounded down. Each pattern is then used once more, in descending order of fractional
    remainder, with its pieces capped at the remaining demand.
    """
    remaining_demand = demand.copy()
    for pattern, count in zip(patterns, pattern_counts):
        rounded_count = min(
            int(count + _TOLERANCE),
            int((remaining_demand[pattern > 0] // pattern[pattern > 0]).min()),
        )
        if rounded_count:
            remaining_demand -= rounded_count * pattern
            yield pattern, rounded_count
    for pattern in patterns[np.argsort(-(pattern_counts % 1), kind="stable")]:
        partial_pattern = np.minimum(pattern, remaining_demand)
        if partial_pattern.any():
            remaining_demand -= partial_pattern
            yield partial_pattern, 1
