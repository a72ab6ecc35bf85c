"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from sitemerge.llm.jaccard import drop_near_duplicates, jaccard_join
from sitemerge.llm.jaccard.count_tree import CountTree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    get_executed_plan,
    generate_words,
    words,
)
from tests.support import assert_rows_equal, settings


def get_shingles(text, width):
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_clusters(rows, width, threshold):
    sets, labels = [get_shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and sets[a]
            and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids = [
        [
            doc[0]
            for doc, label in zip(rows, labels)
            if label == cluster and doc[0] is not None
        ]
        for cluster in labels
    ]
    return [
        (row[0], len(shingles), min(members, default=None))
        for row, shingles, members in zip(rows, sets, ids)
    ]


def generate_near_duplicate_texts(seed):
    """Generate clusters of varying similarity, a chain of edits, and boilerplate-heavy and small-vocabulary texts."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_words(rng, 40)
    for size in (1, 2, 3, 5, 60):
        original = generate_words(rng, rng.choice([12, 90, 300]))
        texts += [
            apply_random_edits(rng, original, rng.randrange(len(original) // 25 + 2))
            for _ in range(size)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [boilerplate + generate_words(rng, rng.randrange(12)) for _ in range(40)]
    texts += [
        generate_words(rng, rng.randrange(1, 30), vocabulary=3) for _ in range(40)
    ]
    texts = [" ".join(text) for text in texts] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "ONE",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


@pytest.mark.parametrize(
    "width, threshold, seed", [(4, "0.85", 1), (5, "0.8", 2), (1, "0.5", 3)]
)
def test_connected_components_match_brute_force(spark, width, threshold, seed):
    rows = generate_near_duplicate_texts(seed)
    rows += [
        rows[0],
        (rows[1][0], "another text under a taken id"),
        (None, rows[2][1]),
        (None, "nobody's text"),
    ]
    result = jaccard_join(
        documents(spark, rows), width, float(threshold), chunk_bytes=5000, tile_sets=8
    )
    assert_rows_equal(
        result.documents, brute_force_clusters(rows, width, Fraction(threshold))
    )
    assert result.links.filter(f"similarity < {threshold}").isEmpty()


@pytest.mark.parametrize("width, threshold, seed", [(4, "0.85", 7), (1, "0.5", 8)])
def test_link_counts_match_brute_force(spark, width, threshold, seed):
    rows = generate_near_duplicate_texts(seed)
    rows += [*rows[:30], (None, rows[40][1])]
    sets = [get_shingles(text, width) for _, text in rows]
    counts = [
        (
            sum(len(a & b) >= Fraction(threshold) * len(a | b) for b in sets) - 1
            if a
            else 0
        )
        for a in sets
    ]
    expected = [
        (*row, count)
        for row, count in zip(
            brute_force_clusters(rows, width, Fraction(threshold)), counts
        )
    ]
    result = jaccard_join(
        documents(spark, rows), width, float(threshold), count_links=True, tile_sets=4
    )
    assert_rows_equal(result.documents, expected)


def test_links_pair_at_threshold_but_not_below(spark):
    first, second = ([f"{letter}{i}" for i in range(23)] for letter in "ab")
    result = jaccard_join(
        documents(spark, enumerate([first, first[:20], second, second[:19]])), 4, 0.85
    )
    assert_rows_equal(
        result.documents, [(0, 20, 0), (1, 17, 0), (2, 20, 2), (3, 16, 3)]
    )
    assert_rows_equal(
        result.links.selectExpr(
            "least(doc_a, doc_b)", "greatest(doc_a, doc_b)", "similarity"
        ),
        [(0, 1, 0.85)],
    )


def test_large_cluster_is_connected_with_linear_link_count(spark):
    rng = random.Random(4)
    original = generate_words(rng, 200)
    long_text = generate_words(rng, 200_000)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 50),
        *(apply_random_edits(rng, original, 1) for _ in range(3000)),
    ]
    result = jaccard_join(documents(spark, enumerate(texts)), tile_sets=128)
    assert_rows_equal(
        result.documents.groupBy("component_id").count(), [(0, 2), (2, 3000)]
    )
    assert result.links.count() < 3 * len(texts)


def test_count_tree_finds_all_matches_and_prunes_dissimilar_sets():
    rng = np.random.default_rng(5)
    sets = [rng.integers(0, 2**64, 200, np.uint64) for _ in range(400)]
    sets += [
        np.append(shingles[20:], rng.integers(0, 2**64, 20, np.uint64))
        for shingles in sets[:50]
    ]
    tree = CountTree(sets, np.arange(400))
    for probe in range(400, 450):
        candidates = tree.candidates(probe, np.ones(450, bool), Fraction(4, 5))
        assert candidates.tolist() == [probe - 400] and tree.overlaps(
            probe, candidates
        ).tolist() == [180]


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    rng = random.Random(6)
    text = generate_words(rng, 200)
    other_text = generate_words(rng, 200)
    expected = [(1, text), (2, other_text), (4, None), (5, ""), (None, "no id")]
    duplicates = [
        (1, text),
        (2, apply_random_edits(rng, text, 1)),
        (None, other_text),
        (None, "no id"),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, duplicates + expected)),
        documents(spark, expected),
    )


def test_deduplication_shuffles_texts_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(
            drop_near_duplicates(
                spark.range(9).selectExpr("id AS doc_id", "string(id % 3) AS text")
            )
        )
    assert plan.partition("Range (")[0].count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert jaccard_join(documents(spark, []), count_links=True).documents.isEmpty()
