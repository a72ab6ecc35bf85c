"""End-to-end tests of the monthly merge: published output and behavior across runs and retries."""

import logging
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sitemerge.analytics.consolidated import summarize_patients
from sitemerge.plans.locations import BACKFILLED_ENTITIES, DEFAULT_FALLBACK_NAME
from sitemerge.plans.monthly import ConflictingMerge, MergeStopped, run_merge
from sitemerge.plans.sections import SECTIONS
from sitemerge.queries import runs
from sitemerge.queries.expected import expected_sql, prepend_shared_ctes
from sitemerge.runtime.threads import parallel_map
from sitemerge.schema import ENTITIES, GRANTED_ROLES_EXPR, TABLE_BY_ENTITY, TABLES
from sitemerge.sources.published import PublishedCentral
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_scratch_root,
    write_extract,
    write_parquet_file,
)

FALLBACK_LOCATION_SQL = (
    f"(SELECT min(location_id) FROM facility WHERE name = '{DEFAULT_FALLBACK_NAME}')"
)
SECTION_JOBS = {
    "persons": "person_section",
    "preferred_address_conflicts": "preferred_address_conflicts",
    "users": "user_section",
    "providers": "provider_section",
    "patients": "patient_section",
    "programs": "program_section",
    "appointments": "appointment_section",
    "visits": "visit_section",
    "encounters": "encounter_section",
    "orders_obs": "orders_obs_section",
    "linked_records": "linked_records_section",
    "locations": "location_section",
}


def final_table_sql(entity: str) -> str:
    """Build SQL selecting all columns of an entity after the full merge, with each user's roles as a sorted set."""
    user_overrides = {
        "roles": "(SELECT coalesce(list(role ORDER BY role), []) FROM merged_grants WHERE user_id = id)"
    }
    overrides = user_overrides if entity == "users" else {}
    if entity in BACKFILLED_ENTITIES:
        overrides = {"location_id": f"coalesce(location_id, {FALLBACK_LOCATION_SQL})"}
    columns = ", ".join(
        f"{overrides.get(column, column)} AS {column}"
        for column in TABLE_BY_ENTITY[entity].columns
    )
    return prepend_shared_ctes(f"SELECT {columns} FROM merged_{entity}")


def assert_matches_expected_merge(central: PublishedCentral, folder: str) -> None:
    def assert_entity_matches(entity: str) -> None:
        actual_df = central.stored(entity)
        if entity == "users":
            actual_df = actual_df.withColumn(
                "roles", F.array_sort(F.expr(GRANTED_ROLES_EXPR))
            )
        assert_matches_sql(actual_df, final_table_sql(entity), folder)

    parallel_map(central.version.store.spark, assert_entity_matches, ENTITIES)
    assert_matches_sql(
        central.id_maps().drop("merged_at"), expected_sql("save_id_maps"), folder
    )


def derive_extract(
    target: Path, source: str, site_filter: str, merged_from: str | None = None
) -> str:
    """Write an extract of the site rows matching ``site_filter``.

    Central rows come from the reference SQL merge of ``merged_from`` if given, otherwise from ``source``.
    """
    target.mkdir()
    connection = connect_duckdb(merged_from or source)
    connection.execute(f"COPY facility TO '{target}/facility.parquet'")
    for table in TABLES.values():
        subqueries = [
            f"FROM '{source}/{table.name}.parquet' WHERE site <> 'central' AND {site_filter}"
        ]
        if merged_from:
            subqueries += [
                final_table_sql(entity)
                for entity in ENTITIES
                if TABLE_BY_ENTITY[entity] is table
            ]
        else:
            subqueries.append(f"FROM {table.name} WHERE site = 'central'")
        connection.execute(
            f"COPY (({') UNION ALL ('.join(subqueries)})) TO '{target}/{table.name}.parquet'"
        )
    return str(target)


@pytest.fixture(scope="module")
def outcome(spark, sample_extract, tmp_path_factory):
    return run_merge(
        spark, sample_extract, str(tmp_path_factory.mktemp("merged")), run_id="january"
    )


def test_publishes_every_table_and_id_map_with_all_columns(outcome, sample_extract):
    assert_matches_expected_merge(outcome.after, sample_extract)


@pytest.mark.parametrize("report", SECTION_JOBS)
def test_each_section_publishes_its_report(outcome, sample_extract, report):
    assert_matches_sql(
        outcome.after.report(report), expected_sql(SECTION_JOBS[report]), sample_extract
    )


def test_publishes_one_version_per_section_in_order(outcome):
    expected_tables = set()
    for name, central in outcome.after_each_section().items():
        expected_tables |= {f"tables/{entity}" for entity in SECTIONS[name].entities}
        assert {
            dataset
            for dataset in central.version.datasets
            if dataset.startswith("tables/")
        } == expected_tables
    assert list(outcome.after_each_section()) == list(SECTIONS)


@pytest.mark.parametrize("entity", ["person", "person_name", "person_address"])
def test_replacement_uuids_are_well_formed_and_unique(outcome, entity):
    rows = (
        outcome.after.version.read(f"tables/{entity}")
        .select("uuid", "uuid_action")
        .collect()
    )
    all_uuids = [row.uuid for row in rows]
    replacements = [row.uuid for row in rows if row.uuid_action not in (None, "kept")]
    assert replacements
    for uuid in replacements:
        assert re.fullmatch(
            "[0-9a-f]{8}-[0-9a-f]{4}-3[0-9a-f]{3}-8[0-9a-f]{3}-[0-9a-f]{12}", uuid
        )
        assert all_uuids.count(uuid) == 1


@pytest.mark.parametrize("entity", BACKFILLED_ENTITIES)
def test_locations_section_rewrites_only_rows_with_null_location(outcome, entity):
    snapshots = outcome.after_each_section()
    before, after = (
        snapshots[name].version.dataset(f"tables/{entity}")
        for name in ("linked_records", "locations")
    )
    store = outcome.after.version.store
    rewritten_df = store.read_files(
        after, set(store.files(after)) - set(store.files(before))
    )
    assert_rows_equal(
        rewritten_df.select(*after.key),
        store.read(before).filter("location_id IS NULL").select(*before.key),
    )


def test_reports_run_on_a_published_version(outcome, sample_extract):
    assert_matches_sql(
        summarize_patients(outcome.after),
        expected_sql("unified_patient_summary"),
        sample_extract,
    )


def test_retrying_completed_merge_is_idempotent(spark, outcome, sample_extract):
    store = outcome.after.version.store
    retry_outcome = run_merge(spark, sample_extract, store.root, run_id="january")
    assert retry_outcome.after.version.number == store.latest().number == len(SECTIONS)


def test_stopped_merge_cleans_up_scratch_and_rejects_changed_input(
    spark, tmp_path, store
):
    folder = write_extract(tmp_path / "extract")
    scratch_root = get_scratch_root(spark)
    initial_paths = set(scratch_root.iterdir())
    with pytest.raises(MergeStopped):
        run_merge(spark, folder, store.root, stop_after="users")
    assert set(scratch_root.iterdir()) == initial_paths
    write_parquet_file(
        Path(folder, "visit.parquet"),
        TABLE_BY_ENTITY["visit"],
        [{"site": "a", "visit_id": 1}],
    )
    with pytest.raises(ConflictingMerge, match="changed after"):
        run_merge(spark, folder, store.root)


def test_merging_empty_databases_returns_zero_counts(spark, tmp_path):
    counts_df = runs.monthly_merge(spark, write_extract(tmp_path))
    assert_rows_equal(
        counts_df,
        [(entity, 0, 0, 0, 0) for entity in (*ENTITIES, "user_role", "drug_order")],
    )
