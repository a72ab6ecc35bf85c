"""Reports on merge results and the consolidated database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitemerge.analytics import consolidated
from sitemerge.plans import rejects, verification
from sitemerge.plans.locations import DEFAULT_FALLBACK_NAME
from sitemerge.queries.workspace import create_merge, create_dry_run_merge
from sitemerge.sources.extracts import Extract


def reject_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return a log of every site row that the merge does not insert, with the reason."""
    merge = create_merge(spark, data_dir, "rejects", output_dir)
    version = merge.staging.publish(rejects.stage_reject_log(merge))
    return version.read(rejects.REJECT_LOG).select(
        "entity", "site", "source_id", "reason"
    )


def provider_links_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserted appointment and encounter links whose provider was not merged."""
    return rejects.find_links_without_provider(create_dry_run_merge(spark, data_dir))


def preferred_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the merged persons who end up with more than one preferred address."""
    merge = create_dry_run_merge(spark, data_dir)
    addresses_df = merge["person_address"].merged("person_id", "preferred")
    return verification.preferred_address_conflicts(
        merge.persons.id_map(), addresses_df
    )


def owner_mismatch_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merged rows that reference another patient's visit, encounter or order."""
    return consolidated.find_patient_mismatches(create_dry_run_merge(spark, data_dir))


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers shared by multiple patients after the sites are merged."""
    return consolidated.find_shared_identifiers(create_dry_run_merge(spark, data_dir))


def unified_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per patient in the consolidated database, for cross-site analysis."""
    return consolidated.summarize_patients(create_dry_run_merge(spark, data_dir))


def monthly_facility_activity(
    spark: SparkSession, data_dir: str, fallback_name: str = DEFAULT_FALLBACK_NAME
) -> DataFrame:
    """Count encounters and patients per facility and month, showing how much this merge revises past months."""
    facilities_df = Extract(spark, data_dir).facilities()
    return consolidated.summarize_facility_activity(
        create_dry_run_merge(spark, data_dir), facilities_df, fallback_name
    )
