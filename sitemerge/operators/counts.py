"""Per-site counts over several tables, combined into one row per site."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.frames import union_all
from sitemerge.operators.id_sets import compute_partial_distinct_counts
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.watching import WriteMetrics

# The frequent-items sketch is exact as long as the number of sites fits within its capacity.
MAX_WATCHED_SITES = 10_000


class SiteCounts:
    """Per-site counts of the rows matching each condition, collected as metrics during a write."""

    def __init__(self, *conditions: str) -> None:
        self._conditions, self._watch = conditions, None

    def over(self, rows: DataFrame) -> DataFrame:
        """Attach the metrics to ``rows`` before a write. See ``WriteMetrics`` for the operations allowed in between."""
        sketch_template = "approx_top_k(if({0}, site, NULL), {1}, {1})"
        metric_exprs = (
            f"struct(count_if({cond}), {sketch_template.format(cond, MAX_WATCHED_SITES)})"
            for cond in self._conditions
        )
        self._watch = WriteMetrics(*metric_exprs)
        return self._watch.over(rows)

    def instead_of(self, rows: DataFrame, condition: str) -> DataFrame:
        """Return the observed counts for ``condition`` as an input to ``count_by_site``.

        Falls back to ``rows``, the rows matching the condition, if the metrics are missing or incomplete.
        """
        metrics = self._watch and self._watch.figures()
        if not metrics:
            return rows
        total, sketch_items = metrics[self._conditions.index(condition)]
        counts = {site: count for site, count in sketch_items if site is not None}
        if sum(counts.values()) != total:
            return rows
        weights = F.explode(
            F.from_json(F.lit(json.dumps(counts)), "map<string, bigint>")
        ).alias("site", "weight")
        return rows.sparkSession.range(1, numPartitions=1).select(weights)


def count_by_site(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per site, with a row count column for each named DataFrame (0 if it has no rows).

    Duplicates count once in a DataFrame with an ``id`` column, and rows are weighted in one with a
    ``weight`` column. The inputs are unioned and aggregated rather than joined on site, which can
    be heavily skewed.
    """
    tagged_df = union_all(
        df.selectExpr(
            "site",
            f"{index} AS measure",
            "id" if "id" in df.columns else "bigint(NULL) AS id",
            "weight" if "weight" in df.columns else "1L AS weight",
        )
        for index, df in enumerate(dfs_by_name.values())
    )
    total_exprs = (
        F.expr(f"sum(if(measure = {index}, distinct_rows * weight, 0)) AS {name}")
        for index, name in enumerate(dfs_by_name)
    )
    return compute_partial_distinct_counts(tagged_df).groupBy("site").agg(*total_exprs)


def count_children_per_target(
    id_map: DataFrame, children: DataFrame, link: str
) -> DataFrame:
    """Return the id map entries whose target has child rows, with the child count as ``weight``."""
    child_counts_df = children.groupBy(link).agg(F.count("*").alias("weight"))
    return lookup_join(
        id_map.select("site", "target_id"),
        child_counts_df,
        {"target_id": link},
        "inner",
    )
