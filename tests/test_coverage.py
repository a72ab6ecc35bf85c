"""Tests for detecting columns that are present but entirely null for a site. All rows are synthetic."""

import pytest

from sitemerge.audits.coverage import (
    profile_column_completeness,
    validate_required_columns,
)
from sitemerge.operators.layout import LayoutMismatch
from sitemerge.plans.monthly import run_merge
from sitemerge.schema import Layout
from sitemerge.sources.extracts import Extract
from tests.support import assert_rows_equal, write_extract, write_parquet_file

EXTRA_COLUMNS = {"person": {"nick.name": "string"}}


@pytest.fixture
def extract(spark, tmp_path):
    """Build an extract where three normally populated columns are null at sites b and c. Site c is too small to flag."""
    defaults = {"voided": 0, "gender": "", "nick.name": "Al"}
    persons = [
        {"site": "a", "person_id": n, **defaults, "dead": 1 if n < 3 else None}
        for n in range(100)
    ]
    persons += [
        {"site": site, "person_id": n}
        for site, num_rows in (("b", 11), ("c", 9))
        for n in range(num_rows)
    ]
    folder = write_extract(tmp_path / "extract")
    write_parquet_file(
        tmp_path / "extract" / "person.parquet",
        Layout(EXTRA_COLUMNS).of("person"),
        persons * 2,
    )
    return Extract(spark, folder, EXTRA_COLUMNS)


def test_all_null_column_is_flagged_only_when_values_are_expected(extract):
    expected = []
    for column, non_null_count in {
        "voided": 100,
        "gender": 100,
        "nick.name": 100,
        "dead": 3,
    }.items():
        site_stats = (
            ("a", 100, non_null_count, False),
            ("b", 11, 0, column != "dead"),
            ("c", 9, 0, False),
        )
        expected += [
            (site, column, *counts, column == "voided", suspect)
            for site, *counts, suspect in site_stats
        ]
    assert_rows_equal(
        profile_column_completeness(extract.everything()),
        [("person", *row) for row in expected],
    )


def test_strict_merge_rejects_site_with_all_null_required_column(spark, extract, store):
    with pytest.raises(
        LayoutMismatch, match="^b has no voided in its 11 rows of person$"
    ):
        run_merge(
            spark, extract.folder, store.root, extra_columns=EXTRA_COLUMNS, strict=True
        )
    assert not store.version_numbers()
    validate_required_columns(extract.sites(without=["b"]))
