"""Test that publishing is atomic and published versions are immutable."""

from dataclasses import replace
from pathlib import Path

import pytest

from sitemerge.operators.keys import DuplicateKeyError
from sitemerge.sources.older_layouts import migrate_and_publish
from sitemerge.sources.published import (
    PublishedCentral,
    read_table,
    stage_table,
    update_table,
)
from sitemerge.sources.store import NotPublished
from tests.support import assert_rows_equal


def publish(store, **dfs):
    staging = store.staging()
    return staging.publish(
        [staging.write(name, df, key=["id"]) for name, df in dfs.items()]
    )


def test_staged_rows_are_not_visible(spark, store):
    store.staging().write("numbers", spark.range(3))
    with pytest.raises(NotPublished):
        store.latest().read("numbers")


def test_publish_replaces_only_given_datasets_and_keeps_older_versions_readable(
    spark, store
):
    publish(store, changing=spark.range(1), steady=spark.range(2))
    publish(store, changing=spark.range(3))
    assert [store.latest().read(name).count() for name in ("changing", "steady")] == [
        3,
        2,
    ]
    assert store.version(1).read("changing").count() == 1


def test_failed_check_aborts_entire_publish(spark, store):
    publish(store, good=spark.range(1), bad=spark.range(1))
    with pytest.raises(DuplicateKeyError, match="bad"):
        publish(store, good=spark.range(5), bad=spark.range(5).union(spark.range(1)))
    assert store.version_numbers() == [1]
    assert store.latest().read("good").count() == 1


def test_append_rescans_existing_keys_only_if_new_id_is_not_above_max_id(
    spark, store, monkeypatch
):
    original_read, folder_counts = store.read, []
    monkeypatch.setattr(
        store,
        "read",
        lambda dataset: folder_counts.append(len(dataset.folders))
        or original_read(dataset),
    )

    def append(start, end):
        folder_counts.clear()
        staging = store.staging()
        staged = stage_table(staging, "obs", spark.range(start, end).toDF("obs_id"))
        table = staging.publish(
            [staged.after(store.latest().datasets.get(staged.name))]
        ).dataset(staged.name)
        return table.largest_id, list(folder_counts)

    assert append(0, 0) == (None, [1])
    assert append(-9, -4) == (-5, [1])
    assert append(0, 1) == (0, [1])
    assert append(-3, -1) == (0, [1, 4])
    assert append(0, 0) == (0, [1])
    for existing_id in (-9, -2, 0):
        with pytest.raises(DuplicateKeyError, match=f"'obs_id': {existing_id},"):
            append(existing_id, 70)

    version = store.latest()
    max_id_df = PublishedCentral(version).taken_ids("obs")
    assert max_id_df.collect() == [(0,)] and not max_id_df.inputFiles()
    datasets_without_stats = {
        name: replace(table, checked=(), largest_id=None)
        for name, table in version.datasets.items()
    }
    assert (
        PublishedCentral(replace(version, datasets=datasets_without_stats))
        .taken_ids("obs")
        .count()
        == 8
    )


def test_update_that_duplicates_validated_row_is_rejected(spark, store):
    staging = store.staging()
    df = spark.range(8, numPartitions=4).selectExpr("id AS obs_id", "0 AS voided")
    table = staging.publish([stage_table(staging, "obs", df)]).dataset("tables/obs")
    with pytest.raises(DuplicateKeyError, match="'obs_id': 3"):
        store.check(
            [
                update_table(
                    staging, table, spark.range(2).selectExpr("3L AS id", "1 AS voided")
                )
            ]
        )


def test_stale_writer_cannot_overwrite_newer_version(spark, store):
    stale_version = store.latest()
    publish(store, numbers=spark.range(1))
    with pytest.raises(FileExistsError):
        store.publish(
            store.check([store.staging().write("numbers", spark.range(9))]),
            stale_version,
        )
    assert store.latest().read("numbers").count() == 1


def test_truncated_version_file_is_ignored(spark, store):
    publish(store, numbers=spark.range(1))
    # Simulate the partial file left by a writer that crashes mid-write.
    Path(store.root, "versions", "00000002.json.0a1b.draft").write_text('{"notes": ')
    assert store.latest().number == 1


def test_updating_one_foreign_key_rewrites_one_file(spark, store):
    def stage_batch(start: int):
        df = spark.range(start, start + 40, numPartitions=4)
        df = df.selectExpr("id AS obs_id", "0L AS obs_group_id", "id AS source_id")
        return stage_table(store.staging(), "obs", df)

    table = original = stage_batch(40).after(stage_batch(0))
    for obs_id in (7, 8, 47):
        update_df = spark.sql(f"SELECT {obs_id}L AS id, bigint(NULL) AS obs_group_id")
        updated = update_table(store.staging(), table, update_df)
        assert len(set(store.files(table)) ^ set(store.files(updated))) == 2
        table = updated
    expected = [
        (n, None if n in (7, 8, 47) else 0, n if n >= 40 else None) for n in range(80)
    ]
    assert_rows_equal(
        read_table(
            store, store.staging().publish([table]).store.latest().dataset(table.name)
        ),
        expected,
    )
    assert store.read(original).filter("obs_group_id = 0").count() == 80


def test_legacy_schemas_are_appended_by_column_name(spark, store, tmp_path):
    paths = {"old": str(tmp_path / "old"), "shuffled": str(tmp_path / "shuffled")}
    spark.sql("SELECT 1 AS person_id, 'F' AS gender").write.parquet(paths["old"])
    spark.sql("SELECT 8L AS person_id2, 'M' AS gender, 2L AS person_id").write.parquet(
        paths["shuffled"]
    )
    aligned_df = migrate_and_publish(paths, "person", store).select(
        "layout", "columns_added", "person_id", "gender", "person_id2"
    )
    assert_rows_equal(
        aligned_df, [("old", 17, 1, "F", None), ("shuffled", 16, 2, "M", 8)]
    )
