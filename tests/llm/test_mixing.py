"""Tests for token budget allocation against hand-computed values, and for sampling documents to fill the budgets."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sitemerge.llm.mixing import ANY, Mixture, mix_documents
from sitemerge.llm.mixing.budgets import allocate_leaf_budgets
from tests.llm.support import EDGE_CASE_TEXTS, table, words
from tests.support import assert_rows_equal, to_multiset

SCHEMA = "doc_id long, text string, domain string, lang string, source string"
CAPACITIES = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 50,
    ("web", "de", "a"): 1000,
    ("book", None, "c"): 1000,
}
WEIGHTS = {("web",): 3, (ANY, "en"): 2}


@pytest.mark.parametrize(
    "total, changes, expected",
    [
        pytest.param(120, {}, [30, 30, 30, 30], id="by weight"),
        pytest.param(1200, {}, [550, 50, 300, 300], id="a sibling makes up a shortage"),
        pytest.param(2400, {}, [1000, 50, 750, 600], id="then the parent's sibling"),
        pytest.param(3000, {}, [1000, 50, 1000, 950], id="then the grandparent's"),
        pytest.param(9000, {}, [1000, 50, 1000, 1000], id="more than there is"),
        pytest.param(
            1200, {"max_epochs": 4}, [400, 200, 300, 300], id="epochs raise capacity"
        ),
        pytest.param(
            600,
            {"weights": {**WEIGHTS, ("web", "en"): 0}},
            [0, 0, 450, 150],
            id="a weight of zero",
        ),
        pytest.param(
            600,
            {"weights": {("book", None): 0}},
            [250, 50, 300, 0],
            id="a null node by name",
        ),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(
    spark, total, changes, expected
):
    leaves_df = spark.createDataFrame(
        CAPACITIES.items(), "path array<string>, supply long"
    ).coalesce(1)
    budgets_df = allocate_leaf_budgets(
        leaves_df, replace(Mixture(weights=WEIGHTS), **changes), total
    )
    assert_rows_equal(budgets_df.select("path", "budget"), zip(CAPACITIES, expected))


def make_corpus_rows():
    rng = random.Random(1)
    paths = rng.choices(list(CAPACITIES), weights=[20, 1, 6, 6], k=2000)
    rows = [(n, "word " * rng.randrange(40), *path) for n, path in enumerate(paths)]
    return rows + [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]


def test_fills_leaf_budgets_to_nearest_document_using_full_epochs_first(spark):
    rows = make_corpus_rows()
    input_df = table(spark, rows, SCHEMA)
    mix = mix_documents(
        input_df, Mixture(weights=WEIGHTS, max_epochs=3), total_tokens=50_000
    )
    assert mix.documents.columns == input_df.columns
    sample_counts = Counter(tuple(row[:5]) for row in mix.documents.collect())
    leaves = mix.leaves.collect()
    assert sum(leaf.budget for leaf in leaves) == 50_000
    for path, supply, budget in leaves:
        leaf_rows = [row for row in rows if list(row[2:]) == path]
        assert (
            abs(
                sum(sample_counts[row] * (len(words(row[1])) + 1) for row in leaf_rows)
                - budget
            )
            <= 20
        )
        assert {sample_counts[row] for row in leaf_rows} <= {
            budget // supply,
            -(-budget // supply),
        }


def reference_budgets(capacities, weights, budget, node=()):
    """Recursively allocate a budget by weight, capping each child at its capacity and redistributing the excess."""
    if node in capacities:
        return {node: budget}
    child_capacities, budgets = Counter(), {}
    for path, capacity in capacities.items():
        if path[: len(node)] == node:
            child_capacities[path[: len(node) + 1]] += capacity
    while child_capacities:
        shares = {
            child: budget * weights[child] / sum(map(weights.get, child_capacities))
            for child in child_capacities
        }
        for child in [
            child
            for child in child_capacities
            if shares[child] > child_capacities[child]
        ] or list(child_capacities):
            share = min(shares[child], child_capacities.pop(child))
            budgets, budget = (
                budgets | reference_budgets(capacities, weights, share, child),
                budget - share,
            )
    return budgets


def test_random_tree_matches_reference_allocation_and_sampling(spark):
    rng, epochs = random.Random(5), 3
    paths = [
        tuple(rng.choices(["a", "b", "c", None], [9, 3, 1, 1], k=3)) for _ in range(900)
    ]
    rows = [
        (n, "word " * (rng.randrange(40) if n else 200_000), *path)
        for n, path in enumerate(paths)
    ]
    weights = {
        path[:depth]: rng.choice([1, 2, 7]) for path in paths for depth in (1, 2, 3)
    }
    capacities = Counter()
    for (_, text, *_), path in zip(rows, paths):
        capacities[path] += epochs * (len(words(text)) + 1)

    input_df = table(spark, rows, SCHEMA)
    mix = mix_documents(
        input_df,
        Mixture(weights=weights, max_epochs=epochs, seed=4),
        total_tokens=20_000,
    )
    budgets = {tuple(leaf.path): leaf.budget for leaf in mix.leaves.collect()}
    assert budgets == pytest.approx(
        reference_budgets(capacities, weights, 20_000), abs=3
    )

    sort_keys = [
        F.xxhash64(F.lit(4), F.lit(epoch).cast("long"), F.xxhash64("doc_id", "text"))
        for epoch in range(epochs)
    ]
    candidates = sorted(
        input_df.select(F.posexplode(F.array(*sort_keys)), "doc_id").collect()
    )
    expected = []
    for epoch, _, doc_id in candidates:
        token_count = len(words(rows[doc_id][1])) + 1
        if token_count <= 2 * budgets[paths[doc_id]]:
            expected.append((doc_id, epoch))
        budgets[paths[doc_id]] -= token_count
    assert_rows_equal(mix.uses.select("document.doc_id", "epoch"), expected)


def test_samples_are_nested_and_depend_on_seed_not_partitioning(spark):
    rows = make_corpus_rows()
    rows += rows[:50]

    def sample_documents(rows, num_partitions, total_tokens, seed):
        sampled_df = mix_documents(
            table(spark, rows, SCHEMA, num_partitions), Mixture(seed=seed), total_tokens
        ).uses
        return to_multiset(sampled_df.select("document.doc_id", "epoch"))

    small_sample = sample_documents(rows, 2, 5000, seed=1)
    assert small_sample < sample_documents(rows[::-1], 5, 9000, seed=1)
    assert (
        small_sample & sample_documents(rows, 2, 5000, seed=2)
    ).total() < small_sample.total() / 2


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(table(spark, [], SCHEMA), Mixture()).documents.isEmpty()
