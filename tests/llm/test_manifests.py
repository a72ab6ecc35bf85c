"""Test Merkle manifests against a pure-Python reference and check change detection. All documents are synthetic."""

import random
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sitemerge.llm import queries
from sitemerge.llm.manifests import (
    Manifest,
    build_manifest,
    changed_documents,
    fold_proof,
    inclusion_proofs,
    missing_documents,
    verify_documents,
)
from sitemerge.llm.manifests.changes import find_changed_leaves
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root of a list of digests and the inclusion proof for each digest."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = reference_merkle_tree(
        [digest(*group) for group in groups], fanout
    )
    positions = (
        (group, i, proof)
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *proof]
        for group, i, proof in positions
    ]


def reference_manifest(rows, fanout=16):
    """Yield (row, leaf hash, source subroot, root, inclusion proof) for each row."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], compute_leaf_hash(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        reference_merkle_tree(
            [compute_leaf_hash(row) for row in by_source[source]], fanout
        )
        for source in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    for source, (subroot, proofs), subroot_proof in zip(sources, trees, subroot_proofs):
        for row, proof in zip(by_source[source], proofs):
            yield row, compute_leaf_hash(row), subroot, root, proof + subroot_proof


def make_corpus(source_sizes):
    rng = random.Random(1)
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    keys = zip(rng.sample(range(-500, 10**10), len(sources)), sources)
    return [
        (*key, rng.choice(["en", None]), 3, rng.choice(EDGE_CASE_TEXTS)) for key in keys
    ]


SKEWED_SOURCE_SIZES = {
    "hot": 257,
    None: 16,
    "": 17,
    "\uffff": 1,
    "😀": 2,
    **dict.fromkeys("abcdefghijklZ", 3),
}
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    *[(7, "a", "en", 1, text) for text in ("x", "x", "y", "é" * 1_000_000)],
]


@pytest.mark.parametrize(
    "rows, fanout",
    [
        (make_corpus(SKEWED_SOURCE_SIZES) + EDGE_CASE_ROWS, 16),
        (make_corpus({"only": 9}), 2),
        (make_corpus({"a": 1, "b": 1, None: 1, "d": 1}), 3),
        (make_corpus({None: 1}), 16),
    ],
    ids=["uneven", "one source", "lone leaves", "one row"],
)
def test_inclusion_proofs_match_reference_and_reconstruct_root(spark, rows, fanout):
    input_df = table(spark, rows, SCHEMA).withColumns(
        {"digest": F.lit(1), "slot": F.expr("map(1, 2)")}
    )
    proofs_df = inclusion_proofs(build_manifest(input_df, fanout=fanout))
    assert_rows_equal(
        proofs_df.withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))),
        [
            (*row[:2], *digests, root, proof, root)
            for row, *digests, root, proof in reference_manifest(rows, fanout)
        ],
    )


def test_saved_manifest_detects_changed_added_and_missing_documents(spark, tmp_path):
    rows = [
        (doc_id, "ab"[doc_id % 2], "en", 4, "Text") for doc_id in range(40)
    ] + EDGE_CASE_ROWS
    build_manifest(table(spark, rows, SCHEMA)).write(f"{tmp_path}/manifest")
    manifest = Manifest.read(spark, f"{tmp_path}/manifest")
    changed = [
        (0, "a", "en", 4, "text"),
        (1, "a", "en", 4, "Text"),
        (2, "a", None, 4, "Text"),
        (3, "b", "en", 4, ""),
    ]
    added = [(99, "a", "en", 4, "Text"), (None, None, None, None, "")]
    current_df = table(spark, changed + added + rows[5:], SCHEMA)

    actual_df = verify_documents(current_df, manifest).selectExpr(
        "doc_id", "leaf", "folded_root = root", "verified"
    )
    expected = [(row[0], compute_leaf_hash(row), False, False) for row in rows[:4]]
    expected += [(row[0], None, None, False) for row in added]
    expected += [(row[0], compute_leaf_hash(row), True, True) for row in rows[5:]]
    assert_rows_equal(actual_df, expected)
    assert_rows_equal(
        missing_documents(current_df, manifest),
        [(*row[:2], compute_leaf_hash(row)) for row in rows[:5]],
    )


def test_manifest_diff_compares_only_changed_subtrees(spark):
    def build_release(edited_id, *extra_rows):
        rows = [
            (doc_id, "hot", "en", 4, "Edit" if doc_id == edited_id else "Text")
            for doc_id in range(100, 300)
        ]
        return build_manifest(table(spark, [*rows, *extra_rows], SCHEMA))

    null_row, duplicate_row, _, *extra_rows = EDGE_CASE_ROWS
    older = build_release(
        None,
        null_row,
        duplicate_row,
        duplicate_row,
        *extra_rows,
        (8, "lone", "en", 0, ""),
    )
    newer = build_release(
        150,
        duplicate_row,
        *extra_rows,
        (8, "moved", "en", 0, ""),
        (9, "a", "en", 0, None),
    )
    changed = [(150, 1, 1, "changed"), (8, 1, 1, "changed")]
    removed = [(None, 1, 0, "removed"), (7, 1, 0, "removed")]
    assert_rows_equal(
        changed_documents(older, newer), [*changed, *removed, (9, 0, 1, "added")]
    )
    assert (
        find_changed_leaves(older, newer).filter("source = 'hot'").count()
        == 2 * older.fanout
    )
    assert changed_documents(newer, newer).isEmpty()
    with pytest.raises(ValueError, match="cannot be compared"):
        changed_documents(older, replace(newer, columns=["text"]))


def test_empty_manifest_has_no_root_and_verifies_no_documents(spark):
    manifest = build_manifest(table(spark, [], SCHEMA))
    assert manifest.root is None and inclusion_proofs(manifest).isEmpty()
    assert changed_documents(manifest, manifest).isEmpty()
    assert_rows_equal(
        verify_documents(table(spark, EDGE_CASE_ROWS[:2], SCHEMA), manifest).select(
            "verified"
        ),
        [(False,)] * 2,
    )


def test_every_sample_document_is_verified(spark, sample_extract):
    count = queries.read_table(spark, sample_extract, "documents").count()
    assert_rows_equal(
        queries.dataset_manifest(spark, sample_extract).groupBy("verified").count(),
        [(True, count)],
    )
