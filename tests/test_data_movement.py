"""Tests for the compute, shuffle and storage costs of merge steps. All rows are synthetic."""

from hashlib import md5
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from sitemerge.functions.collation import Collation, restore_original_values
from sitemerge.functions.uuids import pack_uuids, unpack_uuids, with_packed_uuids
from sitemerge.operators.conflicts import deduplicate_candidates
from sitemerge.operators.crowds import SkewProfile, repartition_with_skew
from sitemerge.operators.frames import drop_duplicates_by_key
from sitemerge.operators.id_maps import map_by_uuid
from sitemerge.plans.changes import get_changed_rows
from sitemerge.queries.workspace import create_merge
from sitemerge.sources.extracts import Extract
from sitemerge.sources.published import PublishedCentral, stage_table, update_table
from sitemerge.sources.store import Staging
from sitemerge.sources.uuid_index import UuidIndex
from tests.support import (
    assert_rows_equal,
    make_row,
    settings,
    measure_shuffle_write,
    list_input_files,
    write_extract,
)

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize("clustered", [True, False])
def test_update_shuffles_only_affected_patient_charts(
    spark, store, monkeypatch, clustered
):
    df = spark.range(NUM_ROWS).selectExpr(
        "id AS obs_id", "nullif(id % 300, 0) AS person_id", "-id AS `a note`"
    )
    table = stage_table(
        store.staging(),
        "obs",
        df,
        clustering=SkewProfile.of(df, "person_id") if clustered else None,
    )
    updates_df = df.filter("person_id = 5 OR obs_id = 300").selectExpr(
        "int(obs_id) AS id", "6L AS person_id"
    )
    written_dfs, original_write = [], Staging.write
    monkeypatch.setattr(
        Staging,
        "write",
        lambda *args: written_dfs.append(args[2]) or original_write(*args),
    )
    result_df = store.read(update_table(store.staging(), table, updates_df))

    assert_rows_equal(
        result_df,
        df.withColumn(
            "person_id", F.expr("if(person_id = 5 OR obs_id = 300, 6, person_id)")
        ),
    )
    # Finding the affected charts in a clustered table shuffles the IDs of all rows.
    assert measure_shuffle_write(written_dfs[0]) < NUM_ROWS * (clustered + 0.1)
    assert (
        not clustered
        or result_df.filter("person_id = 6")
        .select("_metadata.file_path")
        .distinct()
        .count()
        == 1
    )


def test_clustering_computes_each_row_once(spark):
    eval_count = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.range(500, numSlices=2).map(
        lambda n: eval_count.add(1) or (n, n % 9)
    )
    assert (
        len(
            repartition_with_skew(
                rdd.toDF("id long, owner long"), SkewProfile("owner", 500, []), "id"
            ).collect()
        )
        == 500
    )
    assert eval_count.value == 500


def count_scans(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def publish(store, database, entities) -> PublishedCentral:
    staging = store.staging()
    tables = [
        stage_table(staging, entity, database.stored(entity)) for entity in entities
    ]
    return PublishedCentral(staging.publish(tables), database)


def test_published_entities_in_same_table_share_one_scan(spark, tmp_path, store):
    ids = {"users": 1, "provider": 1, "provider_attribute": 2, "visit": 3}
    folder = write_extract(
        tmp_path / "extract",
        **{entity: [make_row("central", ids[entity])] for entity in ids},
    )
    central = publish(
        store,
        Extract(spark, folder).central(),
        ["users", "provider", "provider_attribute"],
    )
    df = central.delivered_together(ids)
    assert_rows_equal(df.select("entity", "id"), ids.items())
    assert count_scans(df) == len(ids) - 1


def make_uuid(seed: int) -> str:
    return str(UUID(md5(str(seed).encode()).hexdigest()))


def site_rows(spark):
    return (
        spark.range(NUM_ROWS, numPartitions=2)
        .selectExpr("'a' AS site", "id AS source_id")
        .withColumn(
            "uuid",
            F.regexp_replace(
                F.md5(F.expr("string(source_id)")),
                "^(.{8})(.{4})(.{4})(.{4})",
                "$1-$2-$3-$4-",
            ),
        )
    )


def measure_baseline_shuffle_bytes(df) -> int:
    return measure_shuffle_write(df.repartition("uuid"), "Bytes")


def test_uuid_packing_round_trips_any_string_without_collisions(spark):
    valid = make_uuid(1)
    texts = [
        valid,
        valid.upper(),
        f"{valid} ",
        f"{valid}\n",
        valid.replace("-", ""),
        "",
        "x" * 16,
        "\0",
        "é",
        None,
    ]
    texts += [str(UUID(int=0)), str(UUID(bytes=b"x" * 16)), "\0" * 16]
    df = spark.createDataFrame([(text,) for text in texts * 2], "uuid string")
    assert_rows_equal(
        with_packed_uuids(lambda packed_df: packed_df.groupBy("uuid").count(), df),
        [(text, 2) for text in texts],
    )


@pytest.mark.parametrize(
    "step",
    [
        lambda df: drop_duplicates_by_key(df, ["source_id"]),
        lambda df: deduplicate_candidates(df, None, ["uuid"]),
        lambda df: repartition_with_skew(
            df, SkewProfile("site", NUM_ROWS, ["a"]), "source_id"
        ),
    ],
)
def test_uuids_are_packed_before_shuffle(spark, step):
    df = site_rows(spark)
    assert_rows_equal(step(df).select(*df.columns), df)
    assert measure_shuffle_write(
        step(df), "Bytes"
    ) < 0.8 * measure_baseline_shuffle_bytes(df)


def get_table_size_bytes(df) -> int:
    return sum(file.stat().st_size for file in list_input_files(df))


def test_stored_row_is_smaller_than_its_uuid_string(spark, store):
    stored_df = store.read(store.staging().write("rows", site_rows(spark)))
    assert_rows_equal(stored_df, site_rows(spark))
    assert get_table_size_bytes(stored_df) < 30 * NUM_ROWS


@pytest.mark.parametrize("collation", Collation)
def test_id_maps_are_joined_on_packed_uuids(spark, collation):
    df = site_rows(spark)
    id_map_df = map_by_uuid(
        df, df.selectExpr("uuid", "source_id + 1 AS holder_id"), collation
    )
    assert_rows_equal(
        id_map_df, df.selectExpr("site", "source_id", "source_id + 1", "uuid")
    )
    assert measure_shuffle_write(
        id_map_df, "Bytes"
    ) < 1.6 * measure_baseline_shuffle_bytes(df)


@pytest.mark.parametrize("indexed", [[], ["lab_manifest"]])
def test_packed_uuid_variants_match_and_keep_original_values(
    spark, tmp_path, store, indexed
):
    old_uuid, new_uuid = make_uuid(1), make_uuid(2)
    variants = [old_uuid, new_uuid.upper(), new_uuid, f"{new_uuid} "]
    manifests = [
        make_row("central", 5, uuid=old_uuid.upper()),
        *(make_row("a", n, uuid=text) for n, text in enumerate(variants)),
    ]
    folder = write_extract(tmp_path / "extract", lab_manifest=manifests)
    merge = create_merge(
        spark, folder, "loose", store.root, collation=Collation.LOOSE, indexed=indexed
    )["lab_manifest"]
    assert_rows_equal(
        merge.table().select("row_id", "uuid"),
        [(5, old_uuid.upper()), (6, new_uuid.upper())],
    )
    assert_rows_equal(
        merge.id_map().select("target_id", "source_uuid"), zip((5, 6, 6, 6), variants)
    )


def test_change_feed_shuffles_existing_rows_once_and_no_appended_rows(
    spark, tmp_path, store
):
    providers = [make_row("central", n, uuid=make_uuid(n)) for n in range(NUM_ROWS)]
    old_db = Extract(
        spark, write_extract(tmp_path / "older", provider=providers[1:100])
    ).central()
    new_db = Extract(
        spark,
        write_extract(tmp_path / "newer", provider=providers[:99] + providers[100:]),
    ).central()
    changes_df = get_changed_rows(
        old_db,
        PublishedCentral(publish(store, new_db, ["provider"]).version),
        "provider",
    )
    expected_inserts = [
        (n, "inserted", None, make_uuid(n)) for n in (0, *range(100, NUM_ROWS))
    ]
    result_df = changes_df.select("row_id", "change_type", "old.uuid", "new.uuid")
    assert_rows_equal(
        result_df, [*expected_inserts, (99, "deleted", make_uuid(99), None)]
    )
    assert measure_shuffle_write(changes_df) == 2 * 99


def test_original_value_is_stored_only_if_it_differs_from_collation_key(spark):
    variant_expr = "CASE source_id WHEN 1 THEN upper(uuid) WHEN 2 THEN uuid || ' ' WHEN 3 THEN NULL ELSE uuid END"
    df = site_rows(spark).withColumn("uuid", F.expr(variant_expr))
    keyed_df = Collation.LOOSE.keyed(df, ["uuid"])
    assert_rows_equal(restore_original_values(keyed_df), df)
    assert_rows_equal(
        keyed_df.filter("_spellings.uuid IS NOT NULL").select("source_id"), [(1,), (2,)]
    )


@pytest.mark.parametrize("form", [pack_uuids, unpack_uuids])
def test_index_part_stores_uuid_strings_in_one_compact_file_per_bucket(
    spark, store, form
):
    entries_df = site_rows(spark).selectExpr("uuid", "source_id AS holder_id")
    stored_df = (
        UuidIndex(8, Collation.EXACT.name)
        .extended(store.staging(), "obs", form(entries_df))
        .read(store)
    )
    assert_rows_equal(stored_df, entries_df)
    assert (
        len(list_input_files(stored_df)) == 8
        and get_table_size_bytes(stored_df) < 30 * NUM_ROWS
    )
