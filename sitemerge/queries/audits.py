"""Data quality checks and estimates for the databases in an extract. These jobs do not run a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitemerge.audits import coverage, estimates, histories, origins, orphans, uuids
from sitemerge.plans.strict import find_strict_violations
from sitemerge.queries.workspace import get_output_store
from sitemerge.sources.extracts import Extract


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned references per database, table and foreign key."""
    extract = Extract(spark, data_dir)
    return orphans.orphan_counts(extract.everything(), extract.facilities())


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate file schemas, then profile column completeness per database and flag unexpectedly empty columns."""
    extract = Extract(spark, data_dir)
    extract.check()
    return coverage.profile_column_completeness(extract.everything())


def strict_insert_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys that would cause ``run_merge(..., strict=True)`` to reject a site."""
    extract = Extract(spark, data_dir)
    return find_strict_violations(extract.sites(), extract.central())


def uuid_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uuid conflicts per entity and site: with central, with other sites and within the site."""
    return uuids.count_uuid_conflicts(Extract(spark, data_dir).everything())


def content_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that differ from their central copy. Neither row counts nor the merge detect this drift."""
    extract = Extract(spark, data_dir)
    return uuids.find_drifted_rows(extract.sites(), extract.central())


def central_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List central rows for merged patients that no longer exist at the patient's home site."""
    extract = Extract(spark, data_dir)
    return uuids.find_rows_missing_from_home_site(extract.sites(), extract.central())


def legacy_id_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site persons whose legacy id can resolve to more than one central person."""
    extract = Extract(spark, data_dir)
    return origins.ambiguous_origins(extract.sites(), extract.central())


def patient_merge_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each non-voided site patient as 'merged', 'pending' or 'unmapped'."""
    extract = Extract(spark, data_dir)
    return origins.patient_statuses(extract.sites(), extract.central())


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster person records that represent the same individual across all databases."""
    return origins.identity_clusters(Extract(spark, data_dir).everything())


def obs_version_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each corrected observation to its original and detect broken or cyclic version chains."""
    chains = histories.trace_to_roots(
        Extract(spark, data_dir).everything(), "obs", "previous_version"
    )
    return chains.withColumnRenamed("id", "obs_id")


def order_revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site orders into revision chains and identify those that are incomplete in central."""
    extract = Extract(spark, data_dir)
    return histories.summarize_order_revisions(extract.sites(), extract.central())


def obs_group_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that nested observation groups were fully migrated to central."""
    extract = Extract(spark, data_dir)
    return histories.compute_obs_group_completeness(extract.sites(), extract.central())


def approx_merge_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the potential size of each central table from distinct uuid counts."""
    return estimates.estimate_distinct_uuids(Extract(spark, data_dir).everything())


def approx_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's data entry lag for observations, which determines the lookback window for a merge."""
    return estimates.estimate_entry_lag_percentiles(Extract(spark, data_dir).sites())


def approx_heavy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters by observation count, to detect catch-all charts before they are merged as one patient."""
    return estimates.find_heavy_hitter_charts(Extract(spark, data_dir).sites())


def approx_uuid_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a digest of central's observation uuids and use it to flag site rows that are definitely new."""
    extract = Extract(spark, data_dir)
    store = get_output_store(spark, "uuid-digest", output_dir)
    estimates.publish_uuid_digest(extract.central(), "obs", store)
    return estimates.flag_new_rows_by_digest(
        extract.sites(), "obs", store
    ).withColumnRenamed("id", "obs_id")
