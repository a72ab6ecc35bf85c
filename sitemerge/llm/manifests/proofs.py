"""Generate Merkle inclusion proofs and verify documents against a manifest.

A proof has one step per level, from leaf to root: the concatenated sibling digests to the ``left`` and
``right`` of the node's slot. Proofs are propagated down from the root with one join per level. They are larger
than most texts, so they are shuffled only down to the leaves' parents and joined there to document digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import save
from sitemerge.llm.manifests.tree import (
    ROOT_TREE_ID,
    Manifest,
    leaf_digest,
    slot_columns,
)
from sitemerge.operators.lookup import anti_join, lookup_join

_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<left: string, right: string>>)"


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return one row per leaf: ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``."""
    return _with_proof(
        manifest.leaves, _build_leaf_parent_proofs(manifest), manifest
    ).select(
        "doc_id",
        "source",
        F.col("digest").alias("leaf"),
        "subroot",
        _root_hash_column(manifest),
        "proof",
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Verification needs only a trusted root, not the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256),
    )


def verify_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each document's current content against the manifest, returning one row per document.

    ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest leaf with a matching digest, falling back
    to the first leaf with the same ``doc_id``. ``folded_root`` is recomputed from that proof and the document's
    current digest, and ``verified`` is true if it equals the root. Unmatched documents get nulls and are not
    verified. Duplicate rows get the same result, and empty input returns no rows.
    """
    first_leaf = F.min(F.struct("parent", "slot", "digest"))
    by_digest = manifest.leaves.groupBy("digest").agg(first_leaf.alias("equal"))
    by_id = manifest.leaves.groupBy("doc_id").agg(first_leaf.alias("namesake"))
    current_digests = documents.select(
        F.col("doc_id").cast("long"), leaf_digest(manifest.columns).alias("shown")
    )
    joined = lookup_join(
        lookup_join(save(current_digests, "shown"), by_digest, {"shown": "digest"}),
        by_id,
        ["doc_id"],
    )
    joined = joined.withColumn("place", F.coalesce("equal", "namesake")).select(
        "doc_id", "shown", "place.*"
    )
    return (
        _with_proof(joined, _build_leaf_parent_proofs(manifest), manifest)
        .withColumn("folded_root", fold_proof(F.col("shown"), F.col("proof")))
        .select(
            "doc_id",
            F.col("digest").alias("leaf"),
            "subroot",
            _root_hash_column(manifest),
            "proof",
            "folded_root",
        )
        .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
    )


def missing_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the manifest leaves (``doc_id``, ``source``, ``leaf``) whose digest matches no current document."""
    current_digests = documents.select(leaf_digest(manifest.columns).alias("digest"))
    return anti_join(manifest.leaves, current_digests, ["digest"]).selectExpr(
        "doc_id", "source", "digest AS leaf"
    )


def _root_hash_column(manifest: Manifest) -> Column:
    return F.lit(manifest.root).cast("string").alias("root")


def _build_leaf_parent_proofs(manifest: Manifest) -> DataFrame:
    """Build proofs for the lowest internal nodes of all trees. Subroots of any height attach to the root tree."""

    def propagate_proofs(
        parents: DataFrame, comparison_op: str, level: int
    ) -> DataFrame:
        nodes = manifest.nodes.filter(
            f"address.tree {comparison_op} {ROOT_TREE_ID} AND address.level = {level}"
        )
        return _with_proof(nodes, parents, manifest)

    subroot_parents = manifest.nodes.limit(0).selectExpr(
        "*", f"{_EMPTY_PROOF_SQL} AS proof", "string(NULL) AS subroot"
    )
    for level in range(manifest.root_levels, 0, -1):
        subroot_parents = save(propagate_proofs(subroot_parents, "=", level), "proofs")
    parents = subroot_parents
    for level in range(manifest.source_levels, 0, -1):
        parents = propagate_proofs(parents, "!=", level).unionByName(subroot_parents)
    return parents


def _with_proof(
    children: DataFrame, parents: DataFrame, manifest: Manifest
) -> DataFrame:
    """Add ``proof`` and ``subroot``, prepending each child's sibling digests to its parent's proof."""
    slots = slot_columns(manifest.fanout)
    child_slot = F.col("slot")
    parent_lookup = parents.select(
        "address", F.struct(*slots, "proof", "subroot").alias("above")
    )
    left = F.concat_ws(
        "",
        *(
            F.when(child_slot > slot, F.col("above")[name])
            for slot, name in enumerate(slots)
        ),
    )
    right = F.concat_ws(
        "",
        *(
            F.when(child_slot < slot, F.col("above")[name])
            for slot, name in enumerate(slots)
        ),
    )
    steps = F.concat(
        F.array(F.struct(left.alias("left"), right.alias("right"))), "above.proof"
    )
    return lookup_join(children, parent_lookup, {"parent": "address"}).select(
        *children.columns,
        F.coalesce(
            steps, F.expr(f"if(digest IS NULL, NULL, {_EMPTY_PROOF_SQL})")
        ).alias("proof"),
        F.expr(f"if(parent.tree != {ROOT_TREE_ID}, above.subroot, digest) AS subroot"),
    )
