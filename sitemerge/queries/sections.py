"""Run one section of the merge, publish it atomically and return its verification counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitemerge.plans.locations import (
    DEFAULT_FALLBACK_NAME,
    find_location_id,
    stage_backfilled_table,
)
from sitemerge.plans.sections import (
    LOCATIONS_SECTION,
    SECTIONS,
    prepare_locations,
    prepare_section,
)
from sitemerge.queries.workspace import create_merge
from sitemerge.sources.extracts import Extract
from sitemerge.sources.published import get_report_dataset_name
from sitemerge.sources.store import Dataset, Release, Store


def _publish_and_read_report(store: Store, release: Release, section: str) -> DataFrame:
    return store.publish(release, store.latest()).read(get_report_dataset_name(section))


def _run(
    spark: SparkSession, data_dir: str, output_dir: str | None, section: str
) -> DataFrame:
    merge = create_merge(spark, data_dir, section, output_dir)
    return _publish_and_read_report(
        merge.staging.store, prepare_section(merge, SECTIONS[section]), section
    )


def person_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge persons, names and addresses. Return address statistics per site."""
    return _run(spark, data_dir, output_dir, "persons")


def user_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge user accounts and their roles."""
    return _run(spark, data_dir, output_dir, "users")


def provider_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge providers and their attributes."""
    return _run(spark, data_dir, output_dir, "providers")


def patient_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge patients."""
    return _run(spark, data_dir, output_dir, "patients")


def program_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge program enrolments and patient identifiers."""
    return _run(spark, data_dir, output_dir, "programs")


def appointment_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge appointments, their providers and their audit trail."""
    return _run(spark, data_dir, output_dir, "appointments")


def visit_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge visits and their attributes."""
    return _run(spark, data_dir, output_dir, "visits")


def encounter_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge encounters and their providers."""
    return _run(spark, data_dir, output_dir, "encounters")


def orders_obs_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge orders, prescription details, order groups and observations."""
    return _run(spark, data_dir, output_dir, "orders_obs")


def linked_records_section(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge relationships, contacts, traces, risk scores and lab shipments."""
    return _run(spark, data_dir, output_dir, "linked_records")


def location_section(
    spark: SparkSession,
    data_dir: str,
    fallback_name: str = DEFAULT_FALLBACK_NAME,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the five entities that require a location, backfill nulls, and count rows with the fallback location."""
    merge = create_merge(spark, data_dir, LOCATIONS_SECTION.name, output_dir)
    fallback_id = find_location_id(Extract(spark, data_dir).facilities(), fallback_name)

    def backfill(entity: str) -> Dataset:
        return stage_backfilled_table(
            merge.staging,
            entity,
            merge[entity].as_table(merge[entity].merged()),
            fallback_id,
        )

    return _publish_and_read_report(
        merge.staging.store,
        prepare_locations(merge.staging, backfill, fallback_id),
        LOCATIONS_SECTION.name,
    )
