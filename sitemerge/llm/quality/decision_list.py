"""Decision lists, learned by sequential covering with incremental reduced-error pruning.

Each rule is grown on two thirds of the examples, one threshold at a time, and pruned on the remaining
third. The examples it covers are removed, and the next rule is learned from the rest
(Fuernkranz and Widmer, 1994; Cohen, 1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def test(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    thresholds: tuple[Threshold, ...]
    verdict: bool

    def condition(self) -> Column:
        return reduce(
            operator.and_,
            (threshold.test(F.col(threshold.feature)) for threshold in self.thresholds),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that labels each row by the first matching rule, or with ``default`` if none matches."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self) -> Column:
        return self._first_fit(
            [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def reason(self) -> Column:
        """Return the text of the first matching rule, or null where the default applies."""
        return self._first_fit(
            [str(rule) for rule in self.rules], F.lit(None).cast("string")
        )

    def _first_fit(self, results: Sequence[object], otherwise: Column) -> Column:
        case_expr = F.when(F.lit(False), otherwise)
        for rule, result in zip(self.rules, results):
            case_expr = case_expr.when(rule.condition(), result)
        return case_expr.otherwise(otherwise)


def learn_decision_list(
    examples: Examples, labels: np.ndarray, min_support: int = 5, seed: int = 0
) -> DecisionList:
    """Learn rules for the minority class in ``labels``, with the majority class as the default (true on a tie).

    Training stops at the first rule that has fewer than ``min_support`` true positives among the remaining
    examples, or a precision of at most 0.5 on the pruning set.
    """
    default = bool(2 * labels.sum() >= len(labels))
    targets = labels != default
    remaining = np.ones(len(labels), bool)
    rng, rules = np.random.default_rng(seed), []
    while (targets & remaining).any():
        pruning_mask = np.zeros(len(labels), bool)
        for class_mask in (targets, ~targets):
            pruning_mask[
                rng.permutation(np.flatnonzero(remaining & class_mask))[2::3]
            ] = True
        thresholds = _prune_rule(
            _grow_rule(examples, targets, remaining & ~pruning_mask),
            examples,
            targets,
            pruning_mask,
        )
        covered = _get_coverage_mask(thresholds, examples, remaining)
        if (
            not thresholds
            or targets[covered].sum() < min_support
            or _laplace_precision(targets[covered & pruning_mask]) <= 0.5
        ):
            break
        rules.append(Rule(_drop_redundant_thresholds(thresholds), not default))
        remaining &= ~covered
    return DecisionList(tuple(rules), default)


def _get_coverage_mask(
    thresholds: Sequence[Threshold], examples: Examples, subset_mask: np.ndarray
) -> np.ndarray:
    return reduce(
        operator.and_,
        (threshold.test(examples[threshold.feature]) for threshold in thresholds),
        subset_mask,
    )


def _laplace_precision(targets: np.ndarray) -> float:
    """Return Laplace-smoothed precision, which favours higher coverage among rules with no errors."""
    return (targets.sum() + 1) / (len(targets) + 2)


def _grow_rule(
    examples: Examples, targets: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add thresholds until the rule covers only the target class or no threshold has a positive gain."""
    thresholds: list[Threshold] = []
    while targets[covered].any() and not targets[covered].all():
        candidates = (
            _find_best_threshold(name, values[covered], targets[covered])
            for name, values in examples.items()
        )
        gain, best = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        thresholds.append(best)
        covered = _get_coverage_mask([best], examples, covered)
    return thresholds


def _find_best_threshold(
    feature: str, values: np.ndarray, targets: np.ndarray
) -> tuple[float, Threshold | None]:
    """Find the best threshold by FOIL information gain, trying both sides of each midpoint between adjacent values.

    Splits with a wide margin are weighted by up to a factor of two. Otherwise a split close to the negative
    examples would win whenever it covers one more positive example by chance.
    """
    distinct, rank = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return 0.0, None
    positives_below = np.cumsum(np.bincount(rank, targets))[:-1]
    total_below = np.cumsum(np.bincount(rank))[:-1]
    positives = np.array([positives_below, targets.sum() - positives_below])
    sizes = np.array([total_below, len(values) - total_below])
    margins = np.minimum(np.diff(distinct) / values.std(), 1)
    gains = (
        positives
        * np.log2(np.maximum(positives, 1) / sizes / targets.mean())
        * (1 + margins)
    )
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    return gains[above, split_idx], Threshold(
        feature, bool(above), float(distinct[split_idx : split_idx + 2].mean())
    )


def _prune_rule(
    thresholds: list[Threshold],
    examples: Examples,
    targets: np.ndarray,
    pruning_mask: np.ndarray,
) -> list[Threshold]:
    """Return the rule prefix with the highest precision on the pruning set, preferring the shortest on a tie."""
    prefixes = (thresholds[:length] for length in range(1, len(thresholds) + 1))
    return max(
        prefixes,
        key=lambda prefix: _laplace_precision(
            targets[_get_coverage_mask(prefix, examples, pruning_mask)]
        ),
        default=[],
    )


def _drop_redundant_thresholds(
    thresholds: Sequence[Threshold],
) -> tuple[Threshold, ...]:
    """Keep only the last threshold for each feature and direction, since it implies the earlier ones."""
    return tuple(
        {
            (threshold.feature, threshold.above): threshold for threshold in thresholds
        }.values()
    )
