"""Test sort-based exact deduplication against a dict-based reference across partitionings. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sitemerge.llm import queries
from sitemerge.llm.copies import (
    content_sort,
    drop_copies,
    find_copies,
    splitters,
    without_case_and_spacing,
)
from sitemerge.llm.copies.splitters import RangeBoundaries
from sitemerge.llm.expected import load_expected_sql
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_executed_plan, run_sql
from tests.support import assert_rows_equal


def reference_exact_dedup(rows, select_id=min):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), sha256(
                text.encode()
            ).hexdigest()


def make_edge_case_rows():
    rng = random.Random(1)
    header = "The same long header on every page. " * 3
    texts = (
        ["hot"] * 400
        + [f"{header}{rng.randrange(300)}" for _ in range(500)]
        + [*EDGE_CASE_TEXTS] * 9
    )
    texts += [
        "a",
        "a\0",
        "a\0\0",
        "A",
        "a ",
        "é",
        "e\u0301",
        *("x" * 2_000_000 + suffix for suffix in "aab"),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -50),
        (-(2**63), "hot"),
        (2**63 - 1, "hot"),
        (None, "hot"),
        *[(None, "nameless")] * 2,
    ]
    return rows + rows[:40] + rows[-5:]


@pytest.mark.parametrize(
    "keep, choose, range_bytes", [("smallest", min, 100_000), ("largest", max, 1 << 25)]
)
def test_duplicate_groups_match_reference(spark, keep, choose, range_bytes):
    rows = make_edge_case_rows()
    assert_rows_equal(
        find_copies(documents(spark, rows), keep=keep, range_bytes=range_bytes),
        reference_exact_dedup(rows, choose),
    )


def test_hash_collisions_do_not_merge_or_split_groups(spark, monkeypatch):
    real_hash = F.xxhash64
    monkeypatch.setattr(
        splitters.F,
        "xxhash64",
        lambda *cols: real_hash(*cols) if len(cols) > 1 else F.lit(0),
    )
    rows = [(doc_id, f"{'one beginning ' * 3}{doc_id % 7}") for doc_id in range(400)]
    assert_rows_equal(
        find_copies(documents(spark, rows), range_bytes=1000),
        reference_exact_dedup(rows),
    )


@pytest.mark.parametrize("doc_id", ["id", "bigint(NULL)"])
def test_duplicates_and_common_prefixes_do_not_skew_range_partitions(spark, doc_id):
    content_expr = (
        "binary(repeat('boilerplate ', 9) || if(id % 3 = 0, '', string(id))) AS content"
    )
    df = spark.range(30_000, numPartitions=60).selectExpr(
        f"{doc_id} AS doc_id", content_expr
    )
    boundaries = RangeBoundaries.sample(df, range_bytes=100_000)
    partition_sizes = Counter(
        boundaries.place(df).select("range").toArrow()["range"].to_pylist()
    )
    assert (
        len(partition_sizes) == boundaries.ranges > 30
        and max(partition_sizes.values()) < 2000
    )


def test_range_partitions_follow_content_sort_order(spark):
    df = spark.range(2000).selectExpr(
        "id AS doc_id", "binary(string(xxhash64(id))) AS content"
    )
    rows = sorted(
        RangeBoundaries.sample(df, range_bytes=2000)
        .place(df)
        .select("content", "range")
        .collect()
    )
    assert [row.range for row in rows] == sorted(row.range for row in rows) and rows[
        -1
    ].range > 10


def test_texts_are_shuffled_once_and_stay_in_the_jvm(
    spark, sample_extract, monkeypatch
):
    plans, real_save = [], content_sort.save
    monkeypatch.setattr(
        content_sort,
        "save",
        lambda df, label: plans.append(get_executed_plan(df)) or real_save(df, label),
    )
    actual_df = queries.exact_copies(spark, sample_extract)
    assert plans[0].count("Exchange") == 1 and not re.search(
        "Python|Arrow|RDD", plans[0] + get_executed_plan(actual_df)
    )
    assert_rows_equal(
        actual_df, run_sql(load_expected_sql("exact_copies"), sample_extract)
    )


def test_deduplication_preserves_all_columns_and_original_text(spark):
    rows = [
        (3, "two words"),
        (1, " Two\tWORDS\n"),
        (2, "twowords"),
        (4, None),
        (5, " "),
        (6, "ÄÖ"),
        (7, "äö"),
    ]
    input_df = documents(spark, [*rows, rows[1]]).withColumn(
        "content", F.expr("map('a', doc_id)")
    )
    deduplicated_df = drop_copies(input_df, without_case_and_spacing)
    assert deduplicated_df.columns == input_df.columns
    assert_rows_equal(
        deduplicated_df,
        [row for row in input_df.collect()[:-1] if row.doc_id in (1, 2, 4, 6)],
    )


def test_empty_input_returns_no_rows_and_invalid_keep_raises(spark):
    assert find_copies(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="keep must be"):
        find_copies(documents(spark, []), keep="newest")
