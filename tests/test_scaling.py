"""Test that query plans scale: skewed keys must not be concentrated in a single task."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators import graphs
from sitemerge.operators.conflicts import deduplicate_candidates, resolve_uuid_owners
from sitemerge.operators.frames import drop_duplicates_by_key
from sitemerge.operators.lookup import lookup_join
from sitemerge.operators.numbering import allocate_ids
from sitemerge.operators.pairing import join_in_tiles
from sitemerge.plans.rejects import get_rejected_rows
from sitemerge.queries import audits
from sitemerge.queries.workspace import create_dry_run_merge
from sitemerge.runtime.scratch import materialize
from tests.support import assert_rows_equal, settings

NUM_ROWS = 120_000

# Simulate a cluster on small data: disable automatic broadcasts and treat a few kilobytes as a large partition.
SMALL_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture(autouse=True)
def miniature_cluster(spark):
    with settings(spark, SMALL_SCALE_SETTINGS):
        yield


def make_skewed_df(spark, hot_key: str) -> DataFrame:
    """Return an unordered DataFrame in which a third of the rows have ``hot_key`` as their key."""
    df = spark.range(NUM_ROWS, numPartitions=16)
    return df.selectExpr(
        "'a' AS site",
        "xxhash64(id) AS source_id",
        f"if(id % 3 = 0, {hot_key}, id) AS key",
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    sizes = (
        df.select(F.spark_partition_id(), "*")
        .toArrow()
        .column(0)
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(sizes) / sum(sizes)


def get_explain_output(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_hot_key_is_split_when_lookup_table_is_aggregated(spark, how):
    df = make_skewed_df(spark, "7")
    assert (
        get_max_partition_fraction(
            lookup_join(df, df.groupBy("key").count(), ["key"], how)
        )
        < 0.1
    )


def test_null_keys_are_distributed_without_aqe(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            get_max_partition_fraction(
                lookup_join(
                    make_skewed_df(spark, "NULL"), spark.range(NUM_ROWS), {"key": "id"}
                )
            )
            < 0.05
        )


def test_find_roots_distributes_skewed_group_in_every_iteration(spark, monkeypatch):
    max_fractions = []

    def materialize_spy(df, label):
        materialized_df = materialize(
            df.withColumn("task", F.spark_partition_id()), label
        )
        max_fractions.append(
            max(
                (
                    count
                    for _, count in materialized_df.groupBy("task").count().collect()
                ),
                default=0,
            )
            / NUM_ROWS
        )
        return materialize(materialized_df.drop("task"), label)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    # Rows 0 to 299 are groups nested under group 1, and a third of all rows are their children.
    parent_expr = "CASE WHEN id = 1 THEN -1 WHEN id < 300 THEN 1 WHEN id % 3 = 0 THEN id % 300 ELSE -id END AS parent"
    with settings(
        spark, {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g"}
    ):
        roots_df = graphs.find_roots(
            spark.range(NUM_ROWS, numPartitions=16).selectExpr(
                "id AS node", parent_expr
            )
        )
        assert roots_df.filter("top = -1").count() == NUM_ROWS // 3 + 200
    assert len(max_fractions) > 2 and max(max_fractions) < 0.1


def test_tiled_join_distributes_large_block_and_returns_all_pairs(spark):
    members_df = spark.range(9000).selectExpr("if(id < 8000, 0, id) AS block", "id")
    pairs_df = join_in_tiles(
        members_df.filter("id % 100 = 0").withColumnRenamed("id", "other"),
        members_df,
        ["block"],
    )
    assert (
        pairs_df.distinct().count() == 80 * 8000 + 10
        and get_max_partition_fraction(pairs_df) < 0.25
    )


def test_get_rejected_rows_reuses_materialized_admitted_rows(
    spark, sample_extract, capsys
):
    merge = create_dry_run_merge(spark, sample_extract)
    assert set(merge["visit"].admitted().inputFiles()) < set(
        get_rejected_rows(merge["visit"]).inputFiles()
    )
    assert (
        get_explain_output(get_rejected_rows(merge["obs"]), capsys).count(
            "/obs.parquet]"
        )
        == 1
    )


def test_approx_uuid_screen_shuffles_site_rows_once(spark, sample_extract, capsys):
    plan_tree = get_explain_output(
        audits.approx_uuid_screen(spark, sample_extract), capsys
    ).partition("\n\n")[0]
    assert plan_tree.count("Exchange") == plan_tree.count("Scan parquet") == 2


def test_allocate_ids_distributes_large_site_across_tasks(spark):
    result_df = allocate_ids(
        make_skewed_df(spark, "7"), ["site", "source_id"], spark.range(1)
    )
    assert len(result_df.inputFiles()) == 32


def test_duplicates_are_dropped_before_shuffle(spark, capsys):
    plan = get_explain_output(
        drop_duplicates_by_key(make_skewed_df(spark, "7"), ["key"]), capsys
    )
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_deduplicate_candidates_shuffles_once_after_partial_aggregation(spark, capsys):
    plan = get_explain_output(
        deduplicate_candidates(
            make_skewed_df(spark, "7"), spark.range(9).toDF("key"), ["key"]
        ),
        capsys,
    )
    assert re.findall(r"Exchange \(\d+\)\s+\+- (\w+)", plan) == ["SortAggregate"]


def test_owners_of_deduplicated_uuids_are_resolved_without_extra_shuffle(spark, capsys):
    central_df = spark.range(12).selectExpr("id", "nullif(id % 5, 0) AS uuid")
    candidates_df = spark.range(40).selectExpr(
        "'a' AS site", "id AS source_id", "nullif(id % 9, 0) AS uuid"
    )
    added_df = allocate_ids(
        deduplicate_candidates(candidates_df, central_df, ["uuid"]),
        ["site", "source_id"],
        central_df.select("id"),
    )
    owners_df = resolve_uuid_owners(central_df, added_df, claimed=True)
    assert re.search(
        r"\n   \+- Project \(\d+\)\s+\+- Filter \(\d+\)\s+\+- Scan parquet",
        get_explain_output(owners_df, capsys),
    )
    assert_rows_equal(owners_df, resolve_uuid_owners(central_df, added_df))


def test_candidate_selection_prunes_columns_and_pushes_down_filters(
    spark, sample_extract, capsys
):
    merge = create_dry_run_merge(spark, sample_extract)
    assert "value_text" not in get_explain_output(merge["obs"].newcomers(), capsys)
    plan = get_explain_output(merge["provider_attribute"].newcomers(), capsys)
    assert "EqualTo(voided,0)" in plan and "EqualTo(entity,provider_attribute)" in plan
    assert "LeftOuter" not in plan


@pytest.mark.parametrize(
    "job",
    [
        audits.orphan_check,
        audits.uuid_conflict_report,
        audits.content_drift,
        audits.central_only_rows,
        lambda spark, folder: create_dry_run_merge(spark, folder)["obs"].merged(),
    ],
)
def test_plan_has_no_single_partition_stage_or_forced_broadcast(
    spark, sample_extract, capsys, job
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python",
        get_explain_output(job(spark, sample_extract), capsys),
    )


@pytest.mark.parametrize(
    "how, count", [("left", NUM_ROWS), ("left_anti", NUM_ROWS // 3)]
)
def test_lookup_join_distributes_null_keys_with_map_and_variant_columns(
    spark, how, count
):
    df = make_skewed_df(spark, "NULL").selectExpr(
        "key",
        "array(map(1, 2)) AS tags",
        "parse_json('1') AS json",
        "struct(source_id, map('a', site)) AS `the.row`",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = lookup_join(df, spark.range(NUM_ROWS), {"key": "id"}, how).drop(
            "json"
        )
        assert (
            joined_df.count() == count and get_max_partition_fraction(joined_df) < 0.05
        )
