"""Diff two dataset releases using only their manifests.

Leaves under a node shared by both manifests are identical, so they are not shuffled. Only the digests of
the lowest internal nodes are shuffled, followed by the leaves under nodes that differ. An edit changes one
node on each side; an insert or delete shifts, and therefore changes, the subsequent nodes of its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import save
from sitemerge.llm.manifests.tree import ROOT_TREE_ID, Manifest
from sitemerge.operators.id_sets import prefilter_by_hash_ranges
from sitemerge.operators.lookup import semi_join

# In a single-leaf source, the leaf is the subroot and has no parent within that source's tree.
_IS_ROOT_OR_SUBROOT = f"parent IS NULL OR parent.tree = {ROOT_TREE_ID}"


def changed_documents(old: Manifest, new: Manifest) -> DataFrame:
    """Return one row per changed ``doc_id``, with ``rows_removed``, ``rows_added`` and the ``change`` type.

    ``change`` is 'added' if no rows were removed, 'removed' if none were added, and 'changed' otherwise.
    Null ids are grouped together and duplicate rows are all counted. The result is empty if the manifests
    cover the same rows or are both empty. Both must hash the same columns; their fanouts may differ.
    """
    if list(old.columns) != list(new.columns):
        raise ValueError(
            f"a manifest of {list(old.columns)} cannot be compared with one of {list(new.columns)}"
        )
    deltas = (
        find_changed_leaves(old, new)
        .groupBy("doc_id", "digest")
        .agg(F.sum("sign").alias("surplus"))
    )
    counts = F.expr("sum(greatest(-surplus, 0)) AS rows_removed"), F.expr(
        "sum(greatest(surplus, 0)) AS rows_added"
    )
    change_type = F.expr(
        "CASE WHEN rows_removed = 0 THEN 'added' WHEN rows_added = 0 THEN 'removed' ELSE 'changed' END"
    )
    return (
        deltas.filter("surplus != 0")
        .groupBy("doc_id")
        .agg(*counts)
        .withColumn("change", change_type)
    )


def find_changed_leaves(old: Manifest, new: Manifest) -> DataFrame:
    """Return leaves not under a node that occurs equally often in both manifests, with ``sign`` -1 (old) or 1 (new)."""
    nodes = _union_with_sign(
        old.nodes.select("address", "digest"), new.nodes.select("address", "digest")
    )
    leaf_parents = nodes.filter(f"address.tree != {ROOT_TREE_ID} AND address.level = 1")
    changed_digests = (
        leaf_parents.groupBy("digest")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    changed_parents = save(
        semi_join(leaf_parents, changed_digests, ["digest"]).selectExpr(
            "sign", "address AS parent"
        ),
        "opened",
    )
    leaves = _union_with_sign(old.leaves, new.leaves)
    candidates = prefilter_by_hash_ranges(leaves, changed_parents, "parent")
    return semi_join(candidates, changed_parents, ["sign", "parent"]).unionByName(
        leaves.filter(_IS_ROOT_OR_SUBROOT)
    )


def _union_with_sign(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("sign", F.lit(-1)).unionByName(
        new.withColumn("sign", F.lit(1))
    )
