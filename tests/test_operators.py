"""Test the table-agnostic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sitemerge.operators.as_of import add_totals_as_of
from sitemerge.operators.conflicts import deduplicate_candidates
from sitemerge.operators.counts import compute_partial_distinct_counts
from sitemerge.operators.digest import BloomFilter
from sitemerge.operators.graphs import find_roots, label_connected_components
from sitemerge.operators.keys import DuplicateKeyError, require_unique_keys
from sitemerge.operators.layout import get_missing_columns, align_to_schema
from sitemerge.operators.lookup import (
    anti_join,
    flag_key_exists,
    semi_join,
    lookup_join,
)
from sitemerge.operators.numbering import allocate_ids
from sitemerge.schema import Table
from tests.support import assert_rows_equal, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize(
    ("partitions", "taken", "first"),
    [(1, [], 1), (7, [3, 2**40], 2**40 + 1), (64, [-9], -8)],
)
def test_allocated_ids_are_consecutive_for_any_partitioning(
    spark, partitions, taken, first
):
    rng = random.Random(partitions)
    keys = list(
        {
            (
                rng.choice("aaaabÜ"),
                rng.randrange(-(2**62), 2**62) >> rng.choice([0, 55]),
            )
            for _ in range(500)
        }
    )
    with settings(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.shuffle.partitions": partitions}
    ):
        df = spark.createDataFrame(keys, "site string, source_id bigint")
        result_df = allocate_ids(
            df,
            df.columns,
            spark.createDataFrame([(value,) for value in taken], "id bigint"),
        )
    assert_rows_equal(
        result_df,
        [(*key, target_id) for target_id, key in enumerate(sorted(keys), first)],
    )


def test_allocate_ids_handles_empty_input(spark):
    assert_rows_equal(allocate_ids(spark.range(0), ["id"], spark.range(5)), [])


def test_null_join_keys_never_match(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", None), (None, 1), ("b", 1), ("a", 1)],
        "site string, link bigint",
    )
    lookup_df = spark.createDataFrame(
        [("a", 1, "hit"), ("a", None, "no"), (None, 1, "no")],
        "site string, id bigint, value string",
    )
    on = {"link": "id", "site": "site"}
    assert Counter(row.value for row in lookup_join(df, lookup_df, on).collect()) == {
        "hit": 2,
        None: 3,
    }
    assert_rows_equal(
        semi_join(df, lookup_df.union(lookup_df), on), [("a", 1), ("a", 1)]
    )
    assert_rows_equal(anti_join(df, lookup_df, on), [("a", None), (None, 1), ("b", 1)])
    assert Counter(
        row.there
        for row in flag_key_exists(
            df, lookup_df.union(lookup_df), on, "there"
        ).collect()
    ) == {True: 2, False: 3}


def test_deduplication_keeps_first_candidate_per_composite_key(spark):
    schema = "site string, source_id bigint, run string, patient bigint"
    expected = [("a", 2, "r", 2), ("a", 3, None, 1), ("a", 4, None, 1)]
    duplicates = [("a", 1, "r", 1), ("a", 10, "r", 2), ("b", 1, "r", 2)]
    central_df = spark.createDataFrame(
        [("r", 1), (None, 1)], "run string, patient bigint"
    )
    deduped_df = deduplicate_candidates(
        spark.createDataFrame((duplicates + expected) * 2, schema),
        central_df,
        ["run", "patient"],
    )
    assert_rows_equal(
        deduped_df.select("site", "source_id", "run", "patient"), expected
    )


def test_partial_distinct_counts_include_each_id_once(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**32, 2**63 - 1]
    df = spark.createDataFrame(
        [("a", value) for value in ids * 3] + [("b", 1), ("b", None), ("b", None)],
        "site string, id bigint",
    )
    totals_df = (
        compute_partial_distinct_counts(df)
        .groupBy("site")
        .agg(F.sum("distinct_rows"), F.sum("all_rows"), F.max("largest_id"))
    )
    assert_rows_equal(totals_df, [("a", 10, 30, 2**63 - 1), ("b", 3, 3, 1)])


def test_duplicate_key_error_reports_table_and_key(spark):
    keys_df = spark.createDataFrame(
        [("a", 1), ("b", 1), ("b", 65)], "site string, source_id bigint"
    )
    require_unique_keys({"table": spark.range(200), "map": keys_df})
    with pytest.raises(DuplicateKeyError, match="map repeats .*'b'.* 65"):
        require_unique_keys(
            {
                "table": spark.range(200),
                "map": keys_df.union(keys_df.filter("source_id = 65")),
            }
        )


def test_align_to_schema_adds_missing_columns_and_is_idempotent(spark):
    table = Table(
        "example", {"id": "bigint", "name": "string", "roles": "array<string>"}
    )
    stored_df = spark.createDataFrame(
        [("x", 1, "dropped")], "NAME string, id int, obsolete string"
    )
    aligned_df = align_to_schema(stored_df, table)
    assert (
        get_missing_columns(stored_df, table),
        get_missing_columns(aligned_df, table),
    ) == (["roles"], [])
    assert dict(aligned_df.dtypes) == table.columns
    assert_rows_equal(align_to_schema(aligned_df, table), [(1, "x", None)])


def test_find_roots_handles_any_depth_and_detects_cycles(spark):
    rng = random.Random(5)
    parents = {("chain", node): node - 1 for node in range(1, 700)}
    parents |= {("ring", node): (node + 1) % 300 for node in range(400)}
    parents |= {("maze", node): rng.randrange(330) for node in range(300)} | {
        ("maze", 7): 7
    }

    def walk_to_root(site, node):
        path = [node]
        while len(path) <= len(parents):
            if (site, parents[site, path[-1]]) not in parents:
                return parents[site, path[-1]], path[-1], len(path)
            path.append(parents[site, path[-1]])
        return None, None, None

    edges_df = spark.createDataFrame(
        [(*key, parent) for key, parent in parents.items()],
        "site string, node bigint, parent bigint",
    )
    assert_rows_equal(
        find_roots(edges_df, ["site"]), [(*key, *walk_to_root(*key)) for key in parents]
    )


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(6)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (600, 600),
    ]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(170)]
    components = {node: {node} for node in range(610)}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    labelled_df = label_connected_components(
        spark.range(610).toDF("node"),
        spark.createDataFrame(edges, "a bigint, b bigint"),
    )
    assert_rows_equal(
        labelled_df, [(node, min(component)) for node, component in components.items()]
    )


def test_as_of_totals_include_only_strictly_earlier_events(spark):
    rng = random.Random(7)

    def random_timestamp():
        return datetime(2024, 3, 9) + timedelta(hours=6 * rng.randrange(16))

    events = [
        (rng.choice("aaab"), random_timestamp(), rng.randrange(5)) for _ in range(80)
    ]
    rows = [(rng.choice("abc"), random_timestamp()) for _ in range(60)]
    totals_df = add_totals_as_of(
        spark.createDataFrame(rows, "who string, at timestamp_ntz"),
        spark.createDataFrame(events, "who string, at timestamp_ntz, amount int"),
        ["who"],
        "at",
    )
    assert_rows_equal(
        totals_df,
        [
            (
                key,
                ts,
                sum(
                    amount
                    for event_key, event_ts, amount in events
                    if event_key == key and event_ts < ts
                ),
            )
            for key, ts in rows
        ],
    )


@pytest.mark.parametrize("size", [0, 3, 20_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, size):
    values_df = spark.range(size + 20_000).selectExpr(
        "id", "if(id = 0, NULL, concat('value ', id)) AS value"
    )
    flagged_rows = (
        BloomFilter.of(values_df.filter(F.col("id") < size), "value")
        .flag_absent(values_df, "value", "absent")
        .collect()
    )
    assert all(row.absent == (row.id == 0) for row in flagged_rows if row.id < size)
    assert sum(not row.absent for row in flagged_rows if row.id >= size) < 0.01 * 20_000
