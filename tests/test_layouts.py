"""Merges preserve extra columns and reject tables that do not match their declared schema."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitemerge.operators.layout import LayoutMismatch
from sitemerge.plans.changes import change_feed_name, publish_changes_between
from sitemerge.plans.monthly import run_merge
from sitemerge.queries import entities, streams
from sitemerge.schema import (
    ENTITIES,
    FACILITY,
    TABLE_BY_ENTITY,
    TABLES,
    Layout,
    get_entity_columns,
)
from sitemerge.sources import footers
from sitemerge.sources.extracts import (
    EXTRA_COLUMNS_FILE,
    DRIVER_SCHEMA_CHECK_MAX_FILES,
    Extract,
)
from sitemerge.sources.store import Store
from tests.support import (
    assert_rows_equal,
    counting_jobs,
    make_row,
    write_extract,
    write_parquet_file,
)

PEOPLE = [make_row("a", 1, voided=0)]


def alter_table(folder, table_name, transform):
    path = Path(folder, f"{table_name}.parquet")
    pq.write_table(transform(pq.read_table(path)), path)
    return folder


@pytest.mark.parametrize(
    "change, complaint",
    [
        (
            lambda table: table.append_column("birthtime", [["noon"]]),
            "person has the undeclared column birthtime",
        ),
        (
            lambda table: table.rename_columns({"voided": "void"}),
            "person lacks the column voided and has the undeclared",
        ),
        (
            lambda table: table.drop_columns("dead").append_column("dead", [["no"]]),
            "person has the column dead as str",
        ),
    ],
)
def test_rejects_schema_mismatch_before_writing(
    spark, tmp_path, store, change, complaint
):
    folder = alter_table(
        write_extract(tmp_path / "extract", person=PEOPLE), "person", change
    )
    with pytest.raises(LayoutMismatch, match=complaint):
        run_merge(spark, folder, store.root)
    assert not Path(store.root).exists()


def write_part_files(folder, table, file_count):
    paths = [
        Path(folder, table.file_name, f"part {index:02d}.parquet")
        for index in range(file_count)
    ]
    for index, path in enumerate(paths):
        write_parquet_file(
            path, table, [{table.id_column: index, "site": "a", "voided": 0}]
        )
    return paths


@pytest.mark.parametrize("count", [3, DRIVER_SCHEMA_CHECK_MAX_FILES + 1])
def test_missing_column_error_includes_file_name(spark, tmp_path, store, count):
    for table in (*TABLES.values(), FACILITY):
        paths = write_part_files(
            tmp_path / "voided=0", table, count if table.name == "visit" else 1
        )
        for path in paths[1:3]:
            pq.write_table(
                pq.read_table(path, partitioning=None).drop_columns("voided"), path
            )
    with pytest.raises(
        LayoutMismatch,
        match="visit lacks the column voided, in .*/part 01.parquet and 1 more",
    ):
        run_merge(spark, str(tmp_path / "voided=0"), store.root)
    assert not Path(store.root).exists()


def test_footer_check_runs_no_jobs_for_few_files_and_one_query_for_all_large_tables(
    spark, tmp_path, monkeypatch
):
    with counting_jobs(spark) as jobs:
        Extract(spark, write_extract(tmp_path / "small")).check()
    assert not jobs

    monkeypatch.setattr(footers, "layouts_by_driver", None)
    for table in TABLES.values():
        write_part_files(tmp_path / "large", table, DRIVER_SCHEMA_CHECK_MAX_FILES + 1)
    with counting_jobs(spark) as jobs:
        extract = Extract(spark, str(tmp_path / "large"))
        assert all(
            extract.table(table).columns == list(table.columns)
            for table in TABLES.values()
        )
    assert len(jobs) == 3, "one for each stage of the query"


@pytest.mark.parametrize("count", [1, DRIVER_SCHEMA_CHECK_MAX_FILES + 1])
def test_truncated_file_error_includes_file_name(spark, tmp_path, count):
    corrupt_path = write_part_files(tmp_path, TABLES["visit"], count)[0]
    # Deliberately corrupted for this test.
    corrupt_path.write_bytes(corrupt_path.read_bytes()[:-20])
    with pytest.raises(LayoutMismatch, match="part 00.parquet is cut off"):
        Extract(spark, str(tmp_path)).check(["visit"])


def test_reads_unsigned_ids_and_rejects_undeclared_partition_column(spark, tmp_path):
    (path,) = write_part_files(tmp_path, TABLES["visit"], 1)
    pq.write_table(
        pq.read_table(path).set_column(
            0, "visit_id", pa.array([2**32 - 1], pa.uint32())
        ),
        path,
    )
    assert_rows_equal(
        Extract(spark, str(tmp_path)).sites().delivered("visit"), [("a", 2**32 - 1)]
    )
    write_parquet_file(
        tmp_path / "obs.parquet" / "month=1" / "rows.parquet", TABLES["obs"], []
    )
    with pytest.raises(LayoutMismatch, match="obs has the undeclared column month"):
        Extract(spark, str(tmp_path)).check(["obs"])


def test_declared_extra_column_is_required(spark, tmp_path, store):
    with pytest.raises(LayoutMismatch, match="staff lacks the column password"):
        run_merge(
            spark,
            write_extract(tmp_path),
            store.root,
            extra_columns={"users": {"password": "string"}},
        )


def test_origin_columns_are_optional(spark, tmp_path):
    folder = write_extract(tmp_path, person=PEOPLE)
    alter_table(
        folder,
        "person",
        lambda table: table.drop_columns(["origin_site", "person_id2"]),
    )
    assert_rows_equal(
        entities.merge_persons(spark, folder).select("site", "source_id", "target_id"),
        [("a", 1, 1)],
    )


@pytest.mark.parametrize(
    "declared",
    [{"staff": {"x": "int"}}, {"obs": {"source_id": "int"}}, {"obs": {"uuid": "int"}}],
)
def test_rejects_invalid_extra_column_declarations(declared):
    with pytest.raises(ValueError, match="no entities|name is taken"):
        Layout(declared)


def test_entity_columns_cover_all_table_columns():
    for table in TABLES.values():
        entity_columns = {
            name
            for entity in ENTITIES
            if TABLE_BY_ENTITY[entity] is table
            for name in get_entity_columns(entity)
        }
        assert entity_columns == set(table.content)


def test_preserves_extra_columns_through_relinking_backfill_and_incremental_merge(
    spark, tmp_path, store
):
    # One name needs quoting, and the other collides with an internal merge column.
    extra_columns = {"obs": {"Value Drug": "bigint", "target_id": "array<string>"}}
    observations = [
        make_row("central", 20, uuid="member"),
        make_row("a", 1, person_id=1, uuid="group", location_id=2),
        make_row("a", 2, person_id=1, uuid="member", obs_group_id=1),
        make_row("b", 3, person_id=1, uuid="correction"),
        make_row("b", 4, person_id=1, uuid="group", previous_version=3),
    ]
    people = [*PEOPLE, make_row("b", 1, voided=0)]
    folder = write_extract(
        tmp_path / "extract",
        [(4, "Main")],
        person=people,
        patient=people,
        obs=observations,
    )
    alter_table(
        folder, "obs", lambda table: table.append_column("Value Drug", table["obs_id"])
    )
    alter_table(
        folder,
        "obs",
        lambda table: table.append_column(
            "target_id", pa.array([["x"], None, [], ["y", None], []])
        ),
    )

    first = run_merge(
        spark,
        folder,
        store.root,
        sites=["a"],
        fallback_location="Main",
        extra_columns=extra_columns,
    ).after
    Path(folder, EXTRA_COLUMNS_FILE).write_text(json.dumps(extra_columns))
    second = run_merge(
        spark, folder, store.root, sites=["b"], fallback_location="Main"
    ).after
    assert_rows_equal(
        second.stored("obs")[
            "obs_id",
            "obs_group_id",
            "previous_version",
            "location_id",
            "value drug",
            "target_id",
        ],
        [
            (20, 21, None, 4, 20, ["x"]),
            (21, None, 22, 2, 1, None),
            (22, None, None, 4, 3, ["y", None]),
        ],
    )

    feed_store = Store(spark, str(tmp_path / "feed"))
    expected_inserts = [
        (entity, row_id, "inserted", None)
        for entity, row_id in (("person", 2), ("patient", 2), ("obs", 22))
    ]
    changes_df = publish_changes_between(first.version, second.version, feed_store)
    assert_rows_equal(
        changes_df, [*expected_inserts, ("obs", 21, "updated", "previous_version")]
    )
    values_df = (
        feed_store.latest()
        .read(change_feed_name("obs"))
        .selectExpr("old.`value drug`", "new.`value drug`")
    )
    assert_rows_equal(values_df, [(1, 1), (None, 3)])

    with pytest.raises(
        LayoutMismatch, match="the published obs has the undeclared column value drug"
    ):
        run_merge(spark, write_extract(tmp_path / "narrower"), store.root)


def test_stream_preserves_declared_columns_and_rejects_undeclared_columns(
    spark, tmp_path, store
):
    folder = write_extract(
        tmp_path / "feed",
        person=PEOPLE,
        patient=PEOPLE,
        obs=[make_row("a", 1, person_id=1, uuid="u")],
    )
    alter_table(folder, "obs", lambda table: table.append_column("value_drug", [[7]]))
    with pytest.raises(LayoutMismatch, match="value_drug"):
        streams.stream_merge_obs(spark, folder)
    alter_table(
        folder,
        "obs",
        lambda table: table.append_column(
            "tags", pa.array([{"a": "b"}], pa.map_(pa.utf8(), pa.utf8()))
        ),
    )
    Path(folder, EXTRA_COLUMNS_FILE).write_text(
        '{"obs": {"value_drug": "bigint", "tags": "map<string,string>"}}'
    )
    streams.stream_merge_obs(spark, folder, store.root)
    assert_rows_equal(
        store.latest().read("added_obs").select("target_id", "value_drug", "tags"),
        [(1, 7, {"a": "b"})],
    )
