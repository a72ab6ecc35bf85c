"""State reused by incremental merges: redirects, UUID indexes and clustered charts. All rows are synthetic."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sitemerge.functions.collation import Collation
from sitemerge.operators.crowds import SkewProfile, repartition_with_skew
from sitemerge.operators.id_sets import in_unsettled_blocks
from sitemerge.operators.redirects import compose_redirects
from sitemerge.plans import charts
from sitemerge.plans.locations import backfill_stored_table
from sitemerge.plans.merge import Merge
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import parallel_map
from sitemerge.sources import uuid_index
from sitemerge.sources.extracts import Extract
from sitemerge.sources.published import PublishedCentral, update_table
from sitemerge.sources.store import Store
from sitemerge.sources.uuid_index import UuidIndex, join_holder_ids
from tests.support import assert_rows_equal, make_row, settings, write_extract
from tests.test_scaling import (
    SMALL_SCALE_SETTINGS,
    get_max_partition_fraction,
    make_skewed_df,
)


def test_redirect_chains_collapse_to_single_hop_across_merges(spark):
    redirects_df = None
    for monthly_redirects in ([(1, 2), (5, 6)], [(2, 3), (7, 6)], [(3, 6)], [(6, 9)]):
        redirects_df = compose_redirects(
            redirects_df,
            spark.createDataFrame(
                monthly_redirects, "old_id long, new_id long"
            ).coalesce(1),
        )
    assert_rows_equal(redirects_df, [(old_id, 9) for old_id in (1, 2, 3, 5, 6, 7)])


def merge_obs(store, extract, sites, **options):
    """Stage the given sites' persons and observations on top of the store's latest version."""
    base = store.latest()
    central = PublishedCentral(base, extract.central())
    merge = Merge(
        extract.sites(sites), central, store.staging(), base=base.datasets, **options
    )
    staged = parallel_map(store.spark, merge.stage, ["person", "obs"])
    return merge, [dataset for datasets in staged for dataset in datasets]


@pytest.fixture(scope="module")
def first_month(spark, tmp_path_factory):
    """Merge site a, which has a third of its rows on one chart. Site b shares some UUIDs, partly in uppercase."""

    def make_observation(site, obs_id, uuid):
        foreign_keys = {
            "person_id": 0 if obs_id % 3 == 0 else obs_id % 200,
            "location_id": obs_id % 7 or None,
        }
        return make_row(
            site,
            obs_id,
            uuid=uuid if obs_id % 50 else None,
            previous_version=obs_id // 2,
            **foreign_keys,
        )

    people = [
        make_row(site, person_id, voided=0) for site in "ab" for person_id in range(199)
    ]
    rows = [make_observation("a", obs_id, f"u{obs_id}") for obs_id in range(9000)]
    rows += [
        make_observation("b", obs_id, f"{'uU'[obs_id % 2]}{obs_id // 3 * 40}")
        for obs_id in range(900)
    ]
    rows += [make_row("central", obs_id, uuid="u7") for obs_id in (4, 3)]
    folder = tmp_path_factory.mktemp("months")
    extract = Extract(
        spark,
        write_extract(
            folder / "extract", person=people, patient=people, obs=rows + rows[::90]
        ),
    )
    store = Store(spark, str(folder / "the store"))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 12,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        merge, staged = merge_obs(store, extract, ["a"], indexed=["obs"])
    merge.staging.publish(staged)
    return store, extract


def test_indexed_merge_avoids_central_uuid_shuffle_and_matches_unindexed_merge(
    spark, first_month, monkeypatch
):
    plans = []

    def materialize_spy(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(uuid_index, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        indexed, unindexed = (
            merge_obs(*first_month, ["a", "b"], indexed=entities)[0]["obs"]
            for entities in (["obs"], [])
        )
    assert re.search(
        r"\n {6}\+- Sort .*\n +\+- Project .*\n +\+- Filter .*\n +\+- FileScan .*Bucketed: true",
        plans[0],
    )
    for step_df in (indexed.newcomers(), indexed.site_targets()):
        assert not any(
            re.search("uuid_index|tables/obs", file) for file in step_df.inputFiles()
        )
    assert_rows_equal(indexed.table(), unindexed.table())
    assert_rows_equal(
        indexed.id_map().drop("merged_at"), unindexed.id_map().drop("merged_at")
    )

    index = UuidIndex.of(indexed.saved_table())
    expected_df = (
        unindexed.table()
        .filter("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(F.min("obs_id"))
    )
    with index.bucketed(first_month[0]) as index_df:
        assert_rows_equal(index_df, expected_df)
    assert (
        len(index.parts) == 2
        and UuidIndex.of(unindexed.saved_table()) is None
        and not spark.catalog.listTables()
    )


def test_rebuilds_incompatible_index(first_month):
    loose_options = {"collation": Collation.LOOSE}
    indexed, unindexed = (
        merge_obs(*first_month, ["b"], indexed=entities, **loose_options)[0]["obs"]
        for entities in (["obs"], [])
    )
    assert_rows_equal(
        indexed.id_map().drop("merged_at"), unindexed.id_map().drop("merged_at")
    )
    index = UuidIndex.of(indexed.saved_table())
    assert (
        len(index.parts) == 1
        and index.serves(10**6, **loose_options)
        and not index.serves(10**9, **loose_options)
    )
    assert not replace(index, parts=index.parts * uuid_index.MAX_PARTS).serves(
        1, **loose_options
    )


def test_non_chart_entity_keeps_index_after_merge_with_no_inserts(
    spark, tmp_path, store
):
    manifests = [
        make_row("a", 1, uuid="x"),
        make_row("b", 1, uuid="y"),
        make_row("b", 2, uuid="x"),
    ]
    extract = Extract(
        spark, write_extract(tmp_path / "extract", lab_manifest=manifests)
    )
    for site in "aab":
        base = store.latest()
        central = PublishedCentral(base, extract.central())
        merge = Merge(
            extract.sites([site]),
            central,
            store.staging(),
            base=base.datasets,
            indexed=["lab_manifest"],
        )
        merge.staging.publish(merge.stage("lab_manifest"))
    assert len(UuidIndex.of(merge["lab_manifest"].saved_table()).parts) == 3
    assert_rows_equal(
        merge["lab_manifest"].id_map().select("source_id", "target_id"),
        [(1, 2), (2, 1)],
    )


def test_incremental_merge_updates_existing_orders_and_processes_only_changed_blocks(
    spark, tmp_path, store, monkeypatch
):
    captured_dfs = []

    def unsettled_blocks_spy(*args):
        captured_dfs.append(materialize(in_unsettled_blocks(*args), "opened"))
        return captured_dfs[-1]

    def get_default_values(order_id):
        return order_id - 1 if order_id % 2 == 0 else None, (
            {"dose": 1.0} if order_id % 4 == 0 else None
        )

    def merge_month(folder, updates):
        values_by_id = {
            order_id: updates.get(order_id, get_default_values(order_id))
            for order_id in range(1, 4000)
        }
        orders = [
            make_row(
                "a",
                order_id,
                patient_id=1,
                encounter_id=1,
                uuid=f"u{order_id}",
                previous_order_id=previous_id,
                drug_order=drug,
            )
            for order_id, (previous_id, drug) in values_by_id.items()
        ]
        parents = dict.fromkeys(
            ("person", "patient", "encounter"),
            [make_row("a", 1, patient_id=1, voided=0, uuid="one")],
        )
        extract = Extract(
            spark, write_extract(folder, **parents, clinical_order=orders * 2)
        )
        base = store.latest()
        central = PublishedCentral(base, extract.central())
        merge = Merge(
            extract.sites(),
            central,
            store.staging(),
            base=base.datasets,
            indexed=["clinical_order"],
        )
        return merge.staging.publish(merge.stage("clinical_order")).read(
            "tables/clinical_order"
        )

    monkeypatch.setattr(charts, "in_unsettled_blocks", unsettled_blocks_spy)
    merge_month(tmp_path / "january", {})
    # Cover a new, a changed and a dangling reference, plus new drug details. Changes to existing details are ignored.
    updates = {
        601: (7, None),
        1102: (9, None),
        1602: (-1, None),
        2101: (None, {"dose": 2.0}),
    }
    merged_df = merge_month(
        tmp_path / "february", updates | {3000: (2999, {"dose": 3.0})}
    )

    expected = (
        {order_id: get_default_values(order_id) for order_id in range(1, 4000)}
        | updates
        | {1602: (None, None)}
    )
    assert_rows_equal(
        merged_df.select("order_id", "previous_order_id", "drug_order.dose"),
        [
            (order_id, previous_id, drug and drug["dose"])
            for order_id, (previous_id, drug) in expected.items()
        ],
    )
    assert_rows_equal(
        captured_dfs[0].select("id"), [(order_id,) for order_id in range(512, 2560)]
    )


@pytest.mark.parametrize("hot", ["'7'", "'unknown'", "NULL"])
def test_skewed_placeholder_uuid_lookup_is_distributed_across_buckets(
    spark, store, hot
):
    holders_df = spark.range(50_000).selectExpr(
        "string(id) AS uuid", "-id AS holder_id"
    )
    index = UuidIndex(16, Collation.EXACT.name).extended(
        store.staging(), "obs", holders_df
    )
    skewed_df = make_skewed_df(spark, "-1").selectExpr(
        "site", "source_id", f"if(key < 0, {hot}, string(key)) AS uuid"
    )
    with settings(spark, SMALL_SCALE_SETTINGS), index.bucketed(store) as index_df:
        joined_df = join_holder_ids(
            skewed_df, index_df, SkewProfile.of(skewed_df, "uuid")
        )
        expected_expr = (
            "if(try_cast(uuid AS bigint) < 50000, -try_cast(uuid AS bigint), NULL)"
        )
        assert (
            get_max_partition_fraction(joined_df) < 0.1
            and joined_df.filter(f"NOT holder_id <=> {expected_expr}").isEmpty()
        )


def test_only_hot_key_is_split_across_range_partitions(spark):
    skewed_df = make_skewed_df(spark, "7").withColumn("key", F.expr("key % 5000"))
    with settings(spark, SMALL_SCALE_SETTINGS):
        partitioned_df = materialize(
            repartition_with_skew(
                skewed_df, SkewProfile.of(skewed_df, "key"), "source_id"
            ),
            "clustered",
        )
    split_keys_df = (
        partitioned_df.groupBy("key")
        .agg(F.count_distinct("_metadata.file_path").alias("files"))
        .filter("files > 1")
    )
    assert [(key, file_count >= 10) for key, file_count in split_keys_df.collect()] == [
        (7, True)
    ]


def test_reassigning_one_chart_rewrites_at_most_two_files(first_month):
    store = first_month[0]
    table = backfill_stored_table(
        store.staging(), "obs", store.latest().dataset("tables/obs"), 9
    )
    file_counts_df = (
        store.read(table)
        .groupBy("person_id")
        .agg(F.count_distinct("_metadata.file_path").alias("files"))
    )
    assert len(store.files(table)) > 12 and [
        row.person_id for row in file_counts_df.filter("files > 2").collect()
    ] == [1]

    updates_df = (
        store.read(table)
        .filter("person_id = 50")
        .selectExpr("obs_id AS id", "51L AS person_id")
    )
    updated_table = update_table(store.staging(), table, updates_df)
    assert 0 < len(set(store.files(table)) - set(store.files(updated_table))) <= 2
    assert store.read(updated_table).filter(
        "person_id = 50"
    ).isEmpty() and UuidIndex.of(updated_table) == UuidIndex.of(table)
