"""Test reports, audits and repairs on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest

from sitemerge.plans.monthly import run_merge
from sitemerge.queries import audits, repairs, reports
from tests.support import assert_rows_equal, make_row, write_extract

JAN, FEB, MAR = (datetime(2024, month, 15) for month in (1, 2, 3))

# Both sites have a patient with ID 1. Site a's maps to existing central ID 10; site b's is assigned ID 11.
PEOPLE = {
    "person": [
        make_row("central", 10, voided=0, origin_site="a", person_id2=1),
        *(make_row(site, 1, voided=0) for site in "ab"),
    ],
    "patient": [
        make_row(site, row_id, voided=0)
        for site, row_id in (("central", 10), ("a", 1), ("b", 1))
    ],
}


def make_duplicate_and_unmatched_rows(**columns):
    """Build central row 10, two site rows matching its UUID (one duplicated), and a site row with no UUID."""
    matching_rows = [
        make_row("a", row_id, uuid="known", **columns) for row_id in (1, 2, 2)
    ]
    return [
        make_row("central", 10, uuid="known"),
        *matching_rows,
        make_row("a", 3, **columns),
    ]


def make_existing_and_new_child_rows(foreign_key, **columns):
    """Build an existing and a new child row that reference parent 10 after the merge, plus one with an unmapped parent."""
    children = [("central", 10, 10), ("a", 1, 1), ("a", 2, 3)]
    return [
        make_row(
            site, n, uuid=f"{site} {n}", voided=0, **{foreign_key: parent}, **columns
        )
        for site, n, parent in children
    ]


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    patient_entities = (
        "patient_program",
        "patient_identifier",
        "patient_appointment",
        "visit",
        "encounter",
    )
    extract_dir = write_extract(
        tmp_path_factory.mktemp("sections"),
        [(5, "Main"), (4, "Main"), (3, "main")],
        **PEOPLE,
        **{
            entity: make_duplicate_and_unmatched_rows(patient_id=1)
            for entity in patient_entities
        },
        person_address=[
            make_row(
                "central",
                10,
                person_id=10,
                uuid="home",
                address1="1 Lake Road",
                preferred=1,
                voided=1,
            ),
            *(
                make_row("central", row_id, person_id=99, uuid="taken", preferred=1)
                for row_id in (11, 12)
            ),
            make_row(
                "a",
                1,
                person_id=1,
                uuid="same place",
                address1="1 Lake Road",
                preferred=1,
                voided=0,
            ),
            make_row("a", 2, person_id=1, uuid="taken", voided=0),
            make_row("a", 3, person_id=7, voided=0),
            make_row("a", 4, person_id=1, voided=1, preferred=1),
        ],
        users=[
            make_row("central", 10, uuid="known", roles=["Admin", "Clerk"]),
            make_row(
                "a",
                1,
                person_id=1,
                uuid="known",
                system_id="1-1",
                retired=0,
                roles=["Clerk", "Nurse", "Nurse", None],
            ),
            make_row(
                "a",
                2,
                person_id=1,
                uuid="known",
                system_id="1-2",
                retired=0,
                roles=["Nurse"],
            ),
            make_row("a", 3, person_id=1, system_id="admin", retired=0, roles=["Root"]),
        ],
        provider=make_duplicate_and_unmatched_rows(retired=0),
        provider_attribute=make_existing_and_new_child_rows("provider_id"),
        appointment_provider=make_existing_and_new_child_rows(
            "appointment_id", provider_id=3
        ),
        appointment_audit=[make_row("b", 1, appointment_id=1)],
        visit_attribute=make_existing_and_new_child_rows("visit_id"),
        encounter_provider=make_existing_and_new_child_rows(
            "encounter_id", provider_id=404
        ),
        clinical_order=make_duplicate_and_unmatched_rows(patient_id=1, encounter_id=1),
        obs=[
            *make_duplicate_and_unmatched_rows(person_id=1, location_id=3),
            make_row("b", 1, uuid="known"),
        ],
        relationship=make_duplicate_and_unmatched_rows(person_a=1, person_b=1),
        patient_contact=make_duplicate_and_unmatched_rows(patient_related_to=1),
        client_trace=make_existing_and_new_child_rows("client_id"),
        risk_score=[
            make_row("central", 10, patient_id=10),
            make_row("a", 1, patient_id=1),
            make_row("a", 2),
        ],
        lab_manifest=[*make_duplicate_and_unmatched_rows(), make_row("b", 1, uuid="b")],
        lab_manifest_order=make_existing_and_new_child_rows("manifest_id", order_id=1),
    )
    return run_merge(
        spark,
        extract_dir,
        str(tmp_path_factory.mktemp("merged")),
        fallback_location="Main",
    ).after


@pytest.mark.parametrize(
    "report, expected",
    {
        "persons": [("a", 3, 2, 3, 1), ("b", 0, 0, 0, 0)],
        "preferred_address_conflicts": [(10, 2)],
        "users": [("a", 3, 2, 4, 3, 3)],
        "providers": [("a", 3, 2, 1, 2, 4)],
        "programs": [("a", 3, 2, 3, 2)],
        "appointments": [("a", 3, 2, 1, 2, 4, 0, 0), ("b", 0, 0, 0, 0, 0, 1, 0)],
        "visits": [("a", 3, 2, 1, 2, 4)],
        "encounters": [("a", 3, 2, 1, 2, 2)],
        "orders_obs": [("a", 3, 2, 1, 3, 2, 1), ("b", 0, 0, 0, 1, 1, 0)],
        "linked_records": [
            ("a", 3, 2, 3, 2, 2, 4, 2, 2, 3, 3, 2, 2),
            ("b", 0, 0, 0, 0, 0, 0, 0, 0, 1, 3, 0, 2),
        ],
        "locations": [("encounter", 4, 2), ("visit", 4, 2), ("obs", 4, 1)],
    }.items(),
)
def test_reports_double_count_children_when_two_source_ids_share_a_target(
    merged, report, expected
):
    assert_rows_equal(merged.report(report), expected)


def test_orphan_check_is_scoped_to_source_database_and_entity(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        [(4, "Main")],
        patient=[make_row("a", 1, voided=1), make_row("b", 2)],
        users=[make_row("a", 6)],
        visit=[
            make_row("a", 1, patient_id=1, location_id=4),
            *(make_row("a", n, patient_id=2) for n in (2, 2, 3)),
            make_row("a", 4),
        ],
        encounter_provider=[make_row("a", 1, provider_id=6)],
    )
    assert_rows_equal(
        audits.orphan_check(spark, extract_dir),
        [
            ("a", "patient", "patient_id", 1, 1, 1),
            ("b", "patient", "patient_id", 1, 1, 1),
            ("a", "visit", "patient_id", 3, 2, 1),
            ("a", "visit", "location_id", 1, 0, 0),
            ("a", "child_record", "provider_id", 1, 1, 1),
        ],
    )


def test_uuid_near_matches_exclude_exact_central_matches(spark, tmp_path):
    site_uuids = ["ab", " AB ", "\tab", "É", "twice", "twice", None, None]
    visits = [
        make_row("a", row_id, uuid=uuid) for row_id, uuid in enumerate(site_uuids)
    ]
    other_visits = [
        make_row("central", 1, uuid="ab"),
        make_row("central", 2, uuid="é"),
        make_row("b", 1, uuid=" AB "),
    ]
    extract_dir = write_extract(
        tmp_path,
        visit=[*visits, visits[0], *other_visits],
        obs=[make_row("a", 1, uuid="ab")],
    )
    assert_rows_equal(
        audits.uuid_conflict_report(spark, extract_dir),
        [
            ("visit", "a", 8, 2, 1, 1, 2, 1),
            ("visit", "b", 1, 0, 0, 1, 0, 1),
            ("obs", "a", 1, 0, 0, 0, 0, 0),
        ],
    )


def test_content_drift_uses_first_central_match_and_treats_nans_as_equal(
    spark, tmp_path
):
    observations = [
        make_row("central", 5, uuid="u", value_numeric=math.nan, value_text="x"),
        make_row("central", 6, uuid="u"),
        make_row(
            "a",
            1,
            uuid="u",
            value_numeric=math.nan,
            value_text="x",
            comments="not compared",
        ),
        make_row("a", 2, uuid="u", value_text="X", voided=0),
        make_row("a", 3, uuid="U"),
    ]
    drift_df = audits.content_drift(spark, write_extract(tmp_path, obs=observations))
    assert_rows_equal(drift_df, [("obs", "a", 2, 5, "value_numeric,value_text,voided")])


def test_central_only_rows_reports_rows_missing_from_patient_origin_site(
    spark, tmp_path
):
    central_visits = [
        (10, "at home"),
        (10, "moved"),
        (10, "gone"),
        (10, None),
        (None, "nobody's"),
    ]
    visits = [
        make_row("central", n, patient_id=patient_id, uuid=uuid)
        for n, (patient_id, uuid) in enumerate(central_visits)
    ]
    visits += [make_row("a", 1, uuid="at home"), make_row("b", 1, uuid="moved")]
    extract_dir = write_extract(
        tmp_path, **PEOPLE, visit=visits, encounter=[make_row("a", 1, uuid="gone")]
    )
    assert_rows_equal(
        audits.central_only_rows(spark, extract_dir),
        [("visit", 1, 10, "a", "moved", True), ("visit", 2, 10, "a", "gone", False)],
    )


def test_upsert_requires_strictly_newer_edit_and_breaks_ties_by_site_order(
    spark, tmp_path
):
    visits = [
        make_row(
            "central", 1, uuid="tie with central", visit_type_id=0, date_changed=FEB
        ),
        make_row("a", 1, uuid="tie with central", visit_type_id=1, date_created=FEB),
        make_row(
            "central",
            2,
            uuid="tie of sites",
            visit_type_id=0,
            date_created=JAN,
            date_stopped=JAN,
            patient_id=10,
        ),
        make_row("b", 1, uuid="tie of sites", visit_type_id=2, date_changed=MAR),
        make_row("a", 2, uuid="tie of sites", visit_type_id=1, date_voided=MAR),
        make_row("central", 3, uuid="undated", visit_type_id=0),
        make_row("b", 2, uuid="undated", visit_type_id=0, date_created=JAN),
        make_row("b", 3, uuid="new", visit_type_id=2, patient_id=1),
    ]
    upserted_df = repairs.upsert_site_edits(
        spark, write_extract(tmp_path, **PEOPLE, visit=visits)
    )
    assert_rows_equal(
        upserted_df.select(
            "visit_id", "action", "patient_id", "visit_type_id", "date_stopped"
        ),
        [
            (1, "unchanged", None, 0, None),
            (2, "updated", 10, 1, None),
            (3, "updated", None, 0, None),
            (4, "inserted", 11, 2, None),
        ],
    )


def test_audit_user_ids_are_remapped_per_site(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        **PEOPLE,
        users=[
            make_row("central", 40),
            *(
                make_row("a", 7 + retired, person_id=1, system_id="7", retired=retired)
                for retired in (0, 1)
            ),
        ],
        visit=[
            make_row("a", 1, patient_id=1, creator=7, changed_by=8),
            make_row("b", 1, patient_id=1, voided_by=7),
        ],
    )
    remapped_df = repairs.remap_audit_users(spark, extract_dir)
    assert_rows_equal(
        remapped_df,
        [("visit", "a", 1, 41, 1, None, 1), ("visit", "b", 1, 1, None, 1, 2)],
    )


def test_owner_mismatch_flags_new_encounter_linked_to_another_patients_visit(
    spark, tmp_path
):
    extract_dir = write_extract(
        tmp_path,
        **PEOPLE,
        visit=[
            make_row("central", 5, patient_id=10, uuid="v"),
            make_row("b", 1, patient_id=1, uuid="v"),
        ],
        encounter=[
            make_row("central", 7, visit_id=5),
            make_row("b", 1, patient_id=1, visit_id=1),
        ],
    )
    assert_rows_equal(
        reports.owner_mismatch_after_merge(spark, extract_dir),
        [("encounter", 8, "visit_id", 5, 11, 10, True)],
    )


def test_identifier_collisions_ignore_case_and_surrounding_spaces(spark, tmp_path):
    identifier_data = [
        ("central", 10, 1, "nr1"),
        ("a", 1, 1, "NR1"),
        ("b", 1, 1, " Nr1 "),
        ("b", 1, 2, "NR1"),
    ]
    identifier_data += [("a", 1, 1, ""), ("b", 1, 1, " ")]
    identifiers = [
        make_row(
            site,
            row_id,
            patient_id=patient_id,
            identifier_type=identifier_type,
            identifier=identifier,
            voided=0,
        )
        for row_id, (site, patient_id, identifier_type, identifier) in enumerate(
            identifier_data
        )
    ]
    extract_dir = write_extract(tmp_path, **PEOPLE, patient_identifier=identifiers)
    assert_rows_equal(
        reports.identifier_collisions(spark, extract_dir), [(1, "NR1", 2, 1, 10, 11)]
    )


def test_summaries_by_patient_and_by_facility(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        [(4, "Main")],
        **PEOPLE,
        encounter=[
            make_row(
                "central",
                1,
                patient_id=10,
                encounter_datetime=JAN,
                location_id=4,
                voided=0,
            ),
            make_row("central", 2, encounter_datetime=JAN, voided=0),
            make_row("a", 1, patient_id=1, encounter_datetime=JAN, voided=0),
            make_row(
                "a", 2, patient_id=1, encounter_datetime=FEB, location_id=9, voided=0
            ),
            make_row("a", 3, patient_id=1, encounter_datetime=MAR, voided=1),
            make_row("a", 4, patient_id=1, voided=0),
        ],
        obs=[
            make_row(
                "central",
                1,
                person_id=10,
                obs_datetime=FEB,
                concept_id=1,
                value_numeric=1.0,
                voided=0,
            ),
            make_row(
                "a",
                1,
                person_id=1,
                obs_datetime=FEB,
                concept_id=2,
                value_numeric=0.5,
                voided=0,
            ),
            make_row("a", 2, person_id=1, obs_datetime=MAR, concept_id=3, voided=0),
        ],
    )
    assert_rows_equal(
        reports.unified_patient_summary(spark, extract_dir),
        [
            (10, "a", 0, 4, 0, 3, JAN, FEB, 2, 0.5),
            (11, "b", 0, 0, 0, 0, None, None, None, None),
        ],
    )
    assert_rows_equal(
        reports.monthly_facility_activity(spark, extract_dir, "Main"),
        [(4, date(2024, 1, 1), "Main", 3, 1, 1), (9, date(2024, 2, 1), None, 1, 1, 1)],
    )
