"""Tests for string comparison that ignores case and trailing spaces. All rows are synthetic."""

from itertools import product

import pytest

from sitemerge.functions.collation import Collation
from sitemerge.plans.locations import find_location_id
from sitemerge.plans.rejects import get_rejected_rows
from sitemerge.plans.strict import find_strict_violations
from sitemerge.queries.workspace import create_merge
from sitemerge.sources.extracts import Extract
from tests.support import assert_rows_equal, make_row, write_extract

TEXTS = (
    "e",
    "E",
    "e  ",
    " e",
    "e\t",
    "e\N{NO-BREAK SPACE}",
    "é",
    "É ",
    "ß",
    "SS",
    "Ж",
    "ж",
    "",
    " ",
    None,
)


@pytest.mark.parametrize("collation", Collation)
def test_key_equality_matches_spark_collation(spark, collation):
    pairs_df = spark.createDataFrame(
        product(TEXTS, TEXTS), "a string, b string"
    ).coalesce(1)
    key_expr = f"{collation.key('a')} = {collation.key('b')}"
    collate_expr = f"a = b COLLATE {collation.value}"
    assert_rows_equal(
        pairs_df.selectExpr("a", "b", key_expr),
        pairs_df.selectExpr("a", "b", collate_expr),
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def make_user(row_id, system_id, **columns):
        return make_row(
            "a",
            row_id,
            **{"person_id": 1, "retired": 0, "system_id": system_id, **columns},
        )

    address_defaults = {"person_id": 1, "voided": 0}
    return write_extract(
        tmp_path_factory.mktemp("spellings"),
        [(3, "main clinic "), (5, "Main Clinic"), (1, " Main Clinic")],
        person=[
            make_row("central", 9, origin_site="a", person_id2=1, uuid="p"),
            *(make_row(site, 1, voided=0, uuid="P") for site in "aA"),
        ],
        patient=[make_row("a", 1, voided=0)],
        person_address=[
            make_row("central", 1, person_id=9, uuid="home", address1="Über Weg"),
            make_row("a", 1, uuid="HOME", **address_defaults),
            make_row("a", 2, uuid="Second", address1="über weg ", **address_defaults),
            make_row("a", 3, uuid="Third ", address1="Uber Weg", **address_defaults),
        ],
        users=[
            make_row("central", 1, uuid="u", roles=["Nurse", "NURSE"]),
            make_user(1, "Admin "),
            make_user(2, "x", uuid="U ", roles=["nurse ", "Clerk", "clerk"]),
            make_user(3, "X ", retired=1, roles=["CLERK", "Doctor"]),
        ],
        visit=[
            *(
                make_row("central", row_id, uuid=uuid)
                for row_id, uuid in ((4, "OLD"), (6, "old"))
            ),
            *(
                make_row("a", n, patient_id=1, uuid=uuid)
                for n, uuid in enumerate(["old", "New ", "new", " new", None])
            ),
        ],
        risk_score=[
            make_row("central", 1, patient_id=9, source_system_uuid="run"),
            *(
                make_row("a", n, patient_id=1, source_system_uuid=run)
                for n, run in enumerate(["RUN", "Other"])
            ),
        ],
    )


@pytest.fixture(scope="module")
def merge(spark, folder):
    return create_merge(spark, folder, "loose", None, collation=Collation.LOOSE)


def test_uuids_collide_under_collation_and_keep_original_values(merge):
    visits = merge["visit"]
    assert_rows_equal(
        visits.table()["visit_id", "uuid"],
        [(4, "OLD"), (6, "old"), (7, "New "), (8, " new"), (9, None)],
    )
    assert_rows_equal(
        visits.id_map()["source_uuid", "target_id"],
        [("old", 4), ("New ", 7), ("new", 7), (" new", 8)],
    )
    assert_rows_equal(
        get_rejected_rows(visits),
        [("a", 0, "already_central"), ("a", 2, "duplicate_uuid")],
    )
    assert_rows_equal(
        merge["risk_score"].table()[["source_system_uuid"]], [("run",), ("Other",)]
    )


def test_default_collation_is_exact(spark, folder):
    id_map_df = create_merge(spark, folder, "exact", None)["visit"].id_map()
    assert_rows_equal(
        id_map_df["source_uuid", "target_id"],
        [("old", 6), ("New ", 7), ("new", 8), (" new", 9)],
    )


def test_collation_applies_to_persons_and_addresses_but_not_site_names(merge):
    assert_rows_equal(
        merge.persons.table()["origin_site", "uuid_action"],
        [("a", None), ("A", "uuid_clash")],
    )
    addresses_df = (
        merge["person_address"]
        .table()
        .selectExpr("address1", "uuid_action", "uuid = 'Third '")
    )
    expected = [
        ("Über Weg", None, False),
        ("über weg ", "same_address", False),
        ("Uber Weg", "kept", True),
    ]
    assert_rows_equal(addresses_df, expected)


def test_user_merge_skips_roles_equivalent_to_existing_ones(merge):
    assert_rows_equal(
        merge.users.table()["row_id", "roles"],
        [(1, ["Nurse", "NURSE", "CLERK", "Doctor"])],
    )
    assert_rows_equal(merge.users.id_map()["source_id", "source_uuid"], [(2, "U ")])


def test_fallback_location_and_strict_mode_respect_collation(spark, folder, merge):
    facilities_df = Extract(spark, folder).facilities()
    assert [
        find_location_id(facilities_df, "Main Clinic", collation)
        for collation in Collation
    ] == [5, 3]
    for collation, check in zip(Collation, ("user_person", "user_uuid")):
        assert_rows_equal(
            find_strict_violations(merge.sites, merge.central, collation).select(
                "check_name"
            ),
            [(check,)],
        )
