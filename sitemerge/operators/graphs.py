"""Graph traversal to any depth in O(log depth) iterations.

A node is a value of any orderable type. ``scope`` lists additional columns, such as the site, within
which nodes are unique; edges never cross scopes. Each iteration is materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.frames import union_all
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.scratch import materialize, release_materialized
from sitemerge.runtime.watching import WriteMetrics

# A root is hot once this many rows point to it. The hottest roots, up to the limit, are salted in the next iteration.
HOT_ROOT_THRESHOLD = 1000
MAX_SALTED_ROOTS = 100


def find_roots(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` references (pointer jumping).

    ``links`` has one row per node. The result adds ``top``, the root (the first ancestor that is not
    itself a node); ``last``, the node that points directly to it; and ``steps``, the path length.
    All three are null for a node that is in a cycle or leads into one.
    """
    initial_df = links.selectExpr(
        *scope,
        "node",
        "parent AS top",
        "node AS last",
        "1L AS steps",
        "false AS arrived",
    )
    initial_df, _, _, hot_root_hashes = _materialize_iteration(initial_df, scope)
    resolved_dfs, pending_df = [], initial_df
    while True:
        jumped_df = _jump_pointers(
            pending_df, union_all([*resolved_dfs, pending_df]), scope, hot_root_hashes
        )
        iteration_df, num_resolved, num_pending, hot_root_hashes = (
            _materialize_iteration(jumped_df, scope)
        )
        resolved_dfs.append(iteration_df.filter("arrived"))
        pending_df = iteration_df.filter("NOT arrived")
        # Every iteration resolves at least the pending node closest to its root. If none was
        # resolved, all remaining nodes are in a cycle or lead into one.
        if not num_pending or not num_resolved:
            release_materialized(initial_df)
            return union_all([*resolved_dfs, pending_df.select(*scope, "node")]).drop(
                "arrived"
            )


def _materialize_iteration(
    rows: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, int, int, list[int]]:
    """Return the materialized rows, the resolved and pending counts, and the hashes of the pending rows' hot roots."""
    root_hash_sql = f"if(arrived, NULL, xxhash64({', '.join(['top', *scope])}))"
    sketch_sql = (
        f"approx_top_k({root_hash_sql}, {MAX_SALTED_ROOTS}, {3 * MAX_SALTED_ROOTS})"
    )
    metrics = WriteMetrics("count_if(arrived)", "count_if(NOT arrived)", sketch_sql)
    materialized_df = materialize(metrics.over(rows), "links")
    num_resolved, num_pending, root_counts = (
        metrics.figures() or materialized_df.selectExpr(*metrics.aggregates).first()
    )
    return (
        materialized_df,
        num_resolved,
        num_pending,
        [
            root
            for root, count in root_counts
            if root is not None and count >= HOT_ROOT_THRESHOLD
        ],
    )


def _jump_pointers(
    rows: DataFrame,
    state_df: DataFrame,
    scope: Sequence[str],
    hot_root_hashes: Sequence[int],
) -> DataFrame:
    """Advance each row's pointer to the target of its current ancestor's pointer.

    Pointer jumping converges a whole tree on one root, which skews the join. Rows pointing to a hot
    root are therefore salted by node across all partitions, and that root's row is replicated per salt.
    """
    ancestors_df = state_df.selectExpr(
        *scope, "node", "struct(top, last, steps, arrived) AS ahead"
    )
    join_keys = {"top": "node", **{column: column for column in scope}}
    if hot_root_hashes:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = {
            key: F.when(
                F.xxhash64(key, *scope).isin(hot_root_hashes), num_partitions
            ).otherwise(1)
            for key in ("top", "node")
        }
        rows = rows.withColumn("salt", F.pmod(F.hash("node"), num_salts["top"]))
        ancestors_df = ancestors_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts["node"] - 1))
        )
        join_keys["salt"] = "salt"
    return lookup_join(rows, ancestors_df, join_keys).selectExpr(
        *scope,
        "node",
        "coalesce(ahead.top, top) AS top",
        "coalesce(ahead.last, last) AS last",
        "steps + coalesce(ahead.steps, 0) AS steps",
        "coalesce(ahead.arrived, true) AS arrived",
    )


def label_connected_components(
    nodes: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add a ``component`` column to ``nodes``: the smallest node reachable over undirected edges (``a``, ``b``).

    Each iteration attaches every node to its smallest neighbour, contracts the resulting trees into
    their roots, and continues on the remaining edges. The number of nodes with edges at least halves
    every two iterations, and no step collects a node's full adjacency list.
    """
    labelled_df = nodes.withColumn("component", F.col("node"))
    stale_dfs = []
    while True:
        normalized_edges = edges.filter("a != b").selectExpr(
            *scope, "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges = materialize(normalized_edges.distinct(), "edges")
        release_materialized(*stale_dfs)
        if edges.isEmpty():
            release_materialized(edges)
            return labelled_df
        parents_df = edges.groupBy(F.col("a").alias("node"), *scope).agg(
            F.min("b").alias("parent")
        )
        roots_df = find_roots(parents_df, scope).select(*scope, "node", "top")
        labelled_df = _replace_with_roots(labelled_df, "component", roots_df, scope)
        stale_dfs = [edges]
        edges = _replace_with_roots(
            _replace_with_roots(edges, "a", roots_df, scope), "b", roots_df, scope
        )


def _replace_with_roots(
    rows: DataFrame, column: str, roots_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    joined_df = lookup_join(
        rows, roots_df, {column: "node", **{name: name for name in scope}}
    )
    return joined_df.withColumn(column, F.coalesce("top", column)).drop("top")
