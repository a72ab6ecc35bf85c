"""Allocate a token budget across the leaves of a tree.

A node's capacity is the number of tokens its leaves can supply in ``max_epochs`` epochs. Each node splits
its budget among its children by weight, and any excess over a child's capacity is redistributed to its
siblings, also by weight. Excess moves to the node's own siblings only when all its children are at capacity.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitemerge.operators.lookup import lookup_join

ANY = "*"


@dataclass(frozen=True)
class Mixture:
    levels: Sequence[str] = ("domain", "lang", "source")
    """Columns or SQL expressions defining a document's path from root to leaf. Null is treated as a regular value."""
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    """Node weights relative to siblings, keyed by path, such as ("web", "en") or (ANY, "en"). The matching
    path with the fewest ANY wildcards takes precedence. A weight of 0 excludes the node and its subtree."""
    default_weight: float = 1.0
    max_epochs: int = 1
    """The maximum number of times a document may be used."""
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or any(
            not 0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError(
                "a weight's path must have from one value to one per level"
            )
        if self.max_epochs < 1 or not all(
            weight >= 0 for weight in (self.default_weight, *self.weights.values())
        ):
            raise ValueError(
                "weights cannot be negative, and max_epochs must be at least 1"
            )

    def weight_at(self, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` elements of the ``path`` column."""
        paths = sorted(
            (path for path in self.weights if len(path) == depth),
            key=lambda path: path.count(ANY),
        )
        overrides = [
            F.when(_has_path_prefix(path), float(self.weights[path])) for path in paths
        ]
        return F.coalesce(*overrides, F.lit(float(self.default_weight)))


def _has_path_prefix(prefix: Sequence[str | None]) -> Column:
    conditions = (
        F.col("path")[level].eqNullSafe(value)
        for level, value in enumerate(prefix)
        if value != ANY
    )
    return reduce(operator.and_, conditions, F.lit(True))


def allocate_leaf_budgets(
    leaves: DataFrame, mixture: Mixture, total_tokens: int
) -> DataFrame:
    """Add a ``budget`` to each leaf (``path``, ``supply`` in tokens), summing to ``total_tokens`` if capacity allows."""
    depths = range(1, len(mixture.levels) + 1)
    eligible_leaves = leaves.filter(
        reduce(operator.and_, (mixture.weight_at(depth) > 0 for depth in depths))
    )
    budgets = leaves.sparkSession.range(1, numPartitions=1).select(
        F.array().cast("array<string>").alias("node"),
        F.lit(total_tokens).cast("long").alias("budget"),
    )
    for depth in depths:
        nodes = eligible_leaves.groupBy(F.slice("path", 1, depth).alias("node")).agg(
            (F.sum("supply") * mixture.max_epochs).alias("capacity"),
            F.max(mixture.weight_at(depth)).alias("weight"),
        )
        children = nodes.withColumn("parent", F.slice("node", 1, depth - 1))
        budgets = _allocate_child_budgets(
            lookup_join(children, budgets, {"parent": "node"}, "inner")
        )
    return lookup_join(leaves, budgets, {"path": "node"}).fillna({"budget": 0})


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` by water-filling: each child gets min(capacity, weight * level).

    Children saturate in ascending order of capacity / weight. Each child's candidate level assumes all
    preceding children are saturated. No candidate exceeds the true level and one equals it, so the
    maximum is used.
    """
    sibling_window = Window.partitionBy("parent")
    sort_keys = [F.col("capacity") / F.col("weight"), F.col("node")]
    running_window = sibling_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = sibling_window.orderBy(*map(F.desc, sort_keys)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = F.col("budget") - (
        F.sum("capacity").over(running_window) - F.col("capacity")
    )
    shares = (
        children.withColumn(
            "level", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn(
            "share",
            F.least("capacity", F.col("weight") * F.max("level").over(sibling_window)),
        )
        .withColumn("until", F.round(F.sum("share").over(running_window)).cast("long"))
    )
    rounded_share = F.col("until") - F.lag("until", 1, 0).over(
        sibling_window.orderBy(*sort_keys)
    )
    return shares.select("node", F.least("capacity", rounded_share).alias("budget"))
