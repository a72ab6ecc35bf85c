"""Tests for nearest neighbour search against a brute-force matrix product."""

import math

import numpy as np
import pytest

from sitemerge.llm.neighbours import nearest_neighbours, search
from sitemerge.llm.neighbours.projection_index import (
    KdTree,
    Projection,
    ProjectionIndex,
    chi_square_quantile,
)
from tests.llm.support import table
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(
    "probability, degrees, tabled",
    [(0.95, 1, 3.841), (0.5, 7, 6.346), (0.99, 16, 32.0)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


@pytest.mark.parametrize("count", [1, 128, 5001])
def test_kd_tree_yields_each_point_once_in_distance_order(count):
    query, *points = (
        np.random.default_rng(1).standard_normal((count + 1, 3)).astype(np.float32)
    )
    indices, distances = map(
        np.concatenate, zip(*KdTree(np.array(points)).nearest_first(query))
    )
    assert sorted(indices) == list(range(count)) and (np.diff(distances) >= 0).all()
    assert distances == pytest.approx(
        ((np.array(points)[indices] - query) ** 2).sum(axis=1), rel=1e-5
    )


def test_early_termination_skips_most_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((100, 64)), 100, axis=0
    ) + 0.2 * rng.standard_normal((10_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    projection = Projection(16, confidence=0.97, seed=0, radius=1.0)
    index = ProjectionIndex(
        np.arange(10_000), vectors, projection, KdTree(projection.of_vectors(vectors))
    )
    ids, _, verified_count = index.search(0, vectors[0], 10)
    assert (
        verified_count <= 200
        and len(set(ids) & set(np.argsort(-vectors @ vectors[0])[1:11])) >= 9
    )


@pytest.mark.parametrize("spread_of_norms", [0, 0.5])
def test_recall_against_brute_force(spark, spread_of_norms):
    rng = np.random.default_rng(3)
    vectors = (
        rng.standard_normal((3000, 48)) * rng.lognormal(0, spread_of_norms, (3000, 1))
    ).astype(np.float32)
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), shard_rows=2000
    ).collect()
    dot_products = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-dot_products[query_id])[:20]
    }
    assert len(actual) == len(expected) and len(
        {(row.query_id, row.vec_id) for row in actual} & expected
    ) >= 0.95 * len(expected)
    assert [row.score for row in actual] == pytest.approx(
        [dot_products[row[0], row[2]] for row in actual], rel=1e-12
    )


def test_clustered_queries_probe_few_shards_with_high_recall(spark, monkeypatch):
    rng = np.random.default_rng(4)
    probe_dfs = []
    original_search = search._search
    monkeypatch.setattr(
        search,
        "_search",
        lambda df, *args: probe_dfs.append(df) or original_search(df, *args),
    )
    vectors = np.repeat(
        rng.standard_normal((80, 32)), 50, axis=0
    ) + 0.1 * rng.standard_normal((4000, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=10, shard_rows=150
    ).collect()

    probed_shards = [
        row.location
        for probe_df in probe_dfs
        for row in probe_df.select("location").collect()
    ]
    assert len(set(probed_shards)) == 32 and len(probed_shards) < 200 * 32 / 4
    dot_products = vectors.astype(float) @ vectors.astype(float).T - 9 * np.eye(4000)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 20)
        for vec_id in np.argsort(-dot_products[query_id])[:10]
    }
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.95 * len(
        expected
    )


def test_breaks_ties_among_many_duplicates_by_lowest_id(spark):
    vectors_df = table(
        spark, [(vec_id, [0.1, -0.7, 0.3]) for vec_id in range(1500)], SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 900)"), k=2, shard_rows=1000
    )
    assert_rows_equal(
        neighbours_df.drop("score"), [(1, 1, 0), (1, 2, 2), (900, 1, 0), (900, 2, 1)]
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [3.0, 4.0]),
        (3, [9.0, 9.0]),
        (4, [1.0] * 3),
    ]
    vectors_df = table(
        spark,
        [*enumerate(invalid_vectors, 10), (None, [5.0, 5.0]), *valid_rows],
        SCHEMA,
    )
    expected = [
        (1, 1, 3, 3.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, -2.0),
    ]
    assert_rows_equal(nearest_neighbours(vectors_df, vectors_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert nearest_neighbours(
        table(spark, [], SCHEMA), table(spark, [(1, [1.0])], SCHEMA)
    ).isEmpty()
