"""Merge rule edge cases, each tested on a few rows against hand-computed results."""

import pytest

from sitemerge.plans.locations import backfill_stored_table
from sitemerge.plans.rejects import get_rejected_rows
from sitemerge.queries import entities, repairs, runs, sections
from sitemerge.queries.workspace import create_dry_run_merge
from sitemerge.schema import PERSON, Table
from tests.support import assert_rows_equal, make_row, write_extract, write_parquet_file

# Patient 1 at each of sites a and b, mapped to central patients 1 and 2.
PATIENTS = {
    entity: [make_row("a", 1, voided=0), make_row("b", 1, voided=0)]
    for entity in ("person", "patient")
}


@pytest.fixture
def merge_of(spark, tmp_path):
    return lambda **rows_by_entity: create_dry_run_merge(
        spark, write_extract(tmp_path, **rows_by_entity)
    )


def entries(entity_merge):
    return entity_merge.id_map().select("site", "source_id", "target_id")


def test_person_map_uses_newest_duplicate_and_patient_map_uses_oldest(merge_of):
    duplicates = [
        make_row("central", person_id, origin_site="a", person_id2=7)
        for person_id in (10, 20)
    ]
    merge = merge_of(
        person=[
            *duplicates,
            make_row("a", 7, voided=1),
            make_row("b", 7, voided=0),
            make_row("b", 8),
        ],
        patient=[
            make_row("a", 7, voided=0),
            make_row("b", 7, voided=0),
            make_row("b", 8, voided=0),
        ],
    )
    assert_rows_equal(entries(merge.persons), [("a", 7, 20), ("b", 7, 21)])
    assert_rows_equal(entries(merge["patient"]), [("a", 7, 10), ("b", 7, 21)])


def test_adds_missing_origin_columns_to_central(spark, tmp_path):
    legacy_table = Table(
        "person",
        {
            name: dtype
            for name, dtype in PERSON.columns.items()
            if name not in ("origin_site", "person_id2")
        },
    )
    persons = [
        {"site": "central", "person_id": 4},
        {"site": "a", "person_id": 9, "voided": 0},
    ]
    write_parquet_file(tmp_path / "person.parquet", legacy_table, persons)
    merged_df = create_dry_run_merge(spark, str(tmp_path)).persons.table()
    assert_rows_equal(
        merged_df.select("person_id", "origin_site", "person_id2"),
        [(4, None, None), (5, "a", 9)],
    )


def test_records_reason_for_address_uuid_replacement(merge_of):
    def make_address(row_id, uuid, street):
        return make_row("a", row_id, person_id=7, voided=0, uuid=uuid, address1=street)

    merge = merge_of(
        person=[
            make_row("central", 1, origin_site="a", person_id2=7),
            make_row("a", 7, voided=0),
        ],
        person_address=[
            make_row(
                "central", 1, person_id=1, uuid="own", address1="Hill Road", voided=1
            ),
            make_row("central", 2, person_id=5, uuid="foreign"),
            make_address(1, "own", "anywhere"),
            make_address(2, "foreign", "Hill Road"),
            make_address(3, None, "Hill Road"),
            make_address(4, "new", "hill road"),
            make_address(5, "new", None),
            make_address(6, None, None),
        ],
    )
    inserted_df = merge["person_address"].merged().filter("source_id IS NOT NULL")
    assert_rows_equal(
        inserted_df.selectExpr("source_id", "uuid_action", "length(uuid)"),
        [
            (2, "uuid_clash", 36),
            (3, "same_address", 36),
            (4, "kept", 3),
            (5, "uuid_clash", 36),
            (6, "kept", None),
        ],
    )


def test_retired_account_roles_transfer_to_successor(merge_of):
    merge = merge_of(
        **PATIENTS,
        users=[
            make_row("a", 1, person_id=1, system_id="7-1", retired=1, roles=["Clerk"]),
            make_row(
                "a",
                2,
                person_id=1,
                system_id="7-1",
                retired=0,
                roles=["Nurse", "Nurse", None],
            ),
            make_row("a", 3, person_id=1, system_id="7-1", retired=0),
            make_row(
                "a", 4, person_id=1, system_id="admin", retired=0, roles=["Everything"]
            ),
            make_row("b", 1, person_id=1, system_id="7-1", retired=1, roles=["Doctor"]),
        ],
    )
    assert_rows_equal(
        merge.users.merged("roles").select("source_id", "roles"),
        [(2, ["Clerk", "Nurse"]), (3, None)],
    )


def test_rejected_row_is_still_mapped_by_uuid(merge_of):
    merge = merge_of(
        **PATIENTS,
        visit=[
            make_row("central", 5, uuid="old"),
            make_row("central", 9, uuid="old"),
            make_row("a", 1, patient_id=404, uuid="moved"),
            make_row("a", 2, patient_id=1, uuid=None),
            make_row("a", 3, patient_id=1, uuid="old"),
            make_row("b", 1, patient_id=1, uuid="moved"),
            make_row("b", 2, patient_id=1, uuid="moved"),
            make_row("b", 3, patient_id=1, uuid="OLD"),
        ],
    )
    assert_rows_equal(
        merge["visit"].admitted().select("site", "source_id", "target_id"),
        [("a", 2, 10), ("b", 1, 11), ("b", 3, 12)],
    )
    assert_rows_equal(
        entries(merge["visit"]),
        [("a", 1, 11), ("a", 3, 5), ("b", 1, 11), ("b", 2, 11), ("b", 3, 12)],
    )
    assert_rows_equal(
        get_rejected_rows(merge["visit"]),
        [
            ("a", 1, "parent_missing"),
            ("a", 3, "already_central"),
            ("b", 2, "duplicate_uuid"),
        ],
    )


def test_site_row_overwrites_self_references_of_existing_row(spark, tmp_path):
    def make_linked_rows(entity, parent_column, previous_column):
        return {
            entity: [
                make_row(
                    "central",
                    1,
                    uuid="child",
                    **{parent_column: 70, previous_column: 80},
                ),
                make_row("central", 2, uuid="parent"),
                make_row("a", 11, uuid="child", **{parent_column: 12}),
                make_row("a", 12, uuid="parent"),
                make_row(
                    "b", 21, uuid="child", **{parent_column: 404, previous_column: 21}
                ),
            ]
        }

    rows_by_entity = make_linked_rows(
        "obs", "obs_group_id", "previous_version"
    ) | make_linked_rows("order_group", "parent_order_group", "previous_order_group")
    assert_rows_equal(
        entities.relink_self_references(
            spark, write_extract(tmp_path, **rows_by_entity)
        ),
        [
            ("obs", 1, "obs_group_id", 70, 2),
            ("obs", 1, "previous_version", 80, 1),
            ("order_group", 1, "parent_order_group", 70, 2),
            ("order_group", 1, "previous_order_group", 80, None),
        ],
    )


def test_location_backfill_is_noop_without_fallback_facility(spark, tmp_path):
    folder = write_extract(
        tmp_path, [(1, "clinic"), (2, "Clinic ")], visit=[make_row("central", 1)]
    )
    assert_rows_equal(repairs.backfill_locations(spark, folder, "Clinic"), [])
    assert_rows_equal(
        repairs.backfill_locations(spark, folder, "clinic"), [("visit", 1, 1)]
    )
    assert_rows_equal(
        sections.location_section(spark, folder, "Clinic"),
        [(name, None, 0) for name in ("encounter", "visit", "obs")],
    )


def test_backfills_null_locations_from_earlier_merge(spark, store):
    staging = store.staging()

    def stage_visit(name, visit_id):
        visit_df = spark.sql(
            f"SELECT {visit_id}L AS visit_id, bigint(NULL) AS location_id, 9L AS source_id"
        )
        return staging.write(name, visit_df)

    dataset = stage_visit("this month", 2).after(stage_visit("last month", 1))
    assert_rows_equal(
        store.read(backfill_stored_table(staging, "visit", dataset, 4)),
        [(1, 4, None), (2, 4, 9)],
    )


def test_summary_rate_covers_only_mismatched_patients(spark, tmp_path):
    folder = write_extract(
        tmp_path,
        person=[
            make_row("a", 1, voided=0),
            make_row("a", 2, voided=0),
            make_row("central", 5, origin_site="a", person_id2=1),
        ],
        visit=[
            make_row("a", 1, patient_id=1),
            make_row("a", 2, patient_id=2),
            make_row("a", 3),
            make_row("central", 1, patient_id=5),
        ],
    )
    assert_rows_equal(
        runs.validation_summary(spark, folder).drop("site"),
        [
            ("person", 2, 1, -1, 1, "50.00%"),
            ("patient", 0, 0, 0, 1, "0%"),
            ("visit", 2, 0, -2, 2, "0.00%"),
        ],
    )
    assert_rows_equal(
        runs.true_migration_rate(spark, folder),
        [("a", "visit", 3, 1, 3, 1, 0, 100 / 3)],
    )
