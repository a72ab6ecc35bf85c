"""Merkle tree manifests for datasets: one root digest over all rows and an inclusion proof for each row."""

from sitemerge.llm.manifests.changes import changed_documents
from sitemerge.llm.manifests.proofs import (
    fold_proof,
    inclusion_proofs,
    missing_documents,
    verify_documents,
)
from sitemerge.llm.manifests.tree import Manifest, build_manifest, leaf_digest

__all__ = [
    "Manifest",
    "build_manifest",
    "changed_documents",
    "fold_proof",
    "inclusion_proofs",
    "leaf_digest",
    "missing_documents",
    "verify_documents",
]
