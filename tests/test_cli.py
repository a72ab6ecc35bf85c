"""Tests for the command-line interface."""

import pytest

from sitemerge.cli import main
from sitemerge.sources.store import Store
from tests.support import assert_rows_equal, make_row, write_extract


@pytest.fixture
def extract(spark, tmp_path):
    people = [make_row(site, 1, voided=0) for site in ("north", "south")]
    visits = [
        make_row("central", 5),
        *(make_row(site, 1, patient_id=1, uuid=site) for site in ("north", "south")),
    ]
    return write_extract(
        tmp_path / "extract",
        [(3, "Main clinic")],
        person=people,
        patient=people,
        visit=visits,
    )


def test_merge_then_validate_then_show(spark, extract, tmp_path, capsys):
    merged_path = str(tmp_path / "merged")
    validation_path = str(tmp_path / "checked")
    (tmp_path / "keys.json").write_text(
        '{"visit": {"start": ["patient_id", "date_started"]}}'
    )
    options = [
        "--sites",
        "north",
        "--fallback-location",
        "MAIN CLINIC",
        "--collation",
        "loose",
        "--run-id",
        "january",
    ]
    options += [
        "--unique-keys",
        str(tmp_path / "keys.json"),
        "--created-before",
        "2025-01-01 02:00",
    ]
    options += ["--map-skipped", "visit"]
    main(["merge", extract, merged_path, *options])
    main(["merge", extract, merged_path, *options, "--unify"])
    assert {"reports/skipped/visit", "tracking/folded_persons"} < Store(
        spark, merged_path
    ).version(12).datasets.keys()
    visits_df = Store(spark, merged_path).latest().read("tables/visit")
    assert_rows_equal(
        visits_df.select("visit_id", "uuid", "location_id"),
        [(5, None, 3), (6, "north", 3)],
    )

    main(["validate", extract, validation_path, "--central", merged_path])
    listing_df = (
        Store(spark, validation_path).latest().read("reports/validation_listing")
    )
    assert_rows_equal(
        listing_df.select("site", "status").distinct(),
        [("north", "✓ Match"), ("south", "✗ Missing in destination")],
    )

    main(["validate-contents", extract, merged_path, validation_path])
    diff_df = Store(spark, validation_path).latest().read("reports/content_differences")
    assert_rows_equal(
        diff_df.select("entity", "site", "uuid", "status"),
        [("visit", "south", "south", "missing")],
    )

    capsys.readouterr()
    main(["backlog", extract, merged_path])
    assert "|visit|south|0|1|0|" in capsys.readouterr().out.replace(" ", "")
    main(["show", merged_path, "reports/visits"])
    assert "migrated_visits" in capsys.readouterr().out


def test_run_passes_parameters_and_saves_the_result(spark, extract, tmp_path):
    main(
        [
            "run",
            "backfill_locations",
            extract,
            "--set",
            "fallback_name=Main clinic",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [("visit", 5, 3)])


def test_error_prints_one_line_and_exits_nonzero(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["show", str(tmp_path), "tables/visit"])
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.endswith("has no tables/visit\n")


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    assert "orphan_check: Count" in capsys.readouterr().out
