"""Repair jobs that backfill or correct the output of the standard merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitemerge.plans import repairs
from sitemerge.plans.locations import (
    BACKFILLED_ENTITIES,
    DEFAULT_FALLBACK_NAME,
    find_location_id,
    coalesce_location,
    stage_backfilled_table,
)
from sitemerge.queries.workspace import (
    create_merge,
    get_output_store,
    create_dry_run_merge,
)
from sitemerge.runtime.threads import parallel_map
from sitemerge.sources.extracts import Extract
from sitemerge.sources.published import stage_table
from sitemerge.sources.store import Dataset

# Visit columns that a site may update after the visit has been merged.
EDITABLE_VISIT_COLUMNS = (
    "visit_type_id",
    "date_started",
    "date_stopped",
    "voided",
    "date_changed",
    "date_voided",
)


def backfill_locations(
    spark: SparkSession,
    data_dir: str,
    fallback_name: str = DEFAULT_FALLBACK_NAME,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill null locations in central with the fallback location, publish, and return the updated rows."""
    extract = Extract(spark, data_dir)
    central = extract.central()
    staging = get_output_store(spark, "backfill", output_dir).staging()
    fallback_id = find_location_id(extract.facilities(), fallback_name)

    def backfill(entity: str) -> Dataset:
        return stage_backfilled_table(
            staging, entity, central.full_rows(entity), fallback_id
        )

    staging.publish(parallel_map(spark, backfill, BACKFILLED_ENTITIES))
    null_location_df = central.delivered_together(
        BACKFILLED_ENTITIES, "location_id"
    ).filter("location_id IS NULL")
    backfilled_df = central.without_repeats(null_location_df).withColumn(
        "location_id", coalesce_location(fallback_id)
    )
    return backfilled_df.filter("location_id IS NOT NULL").selectExpr(
        "entity", "id AS row_id", "location_id"
    )


def remap_audit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the users who created, changed and voided each inserted clinical row to central user ids."""
    return repairs.translated_audit_users(
        create_dry_run_merge(spark, data_dir),
        ("visit", "encounter", "clinical_order", "obs"),
    )


def restore_order_group_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Relink merged orders to their order groups. Return one row per relinked order."""
    merge = create_merge(spark, data_dir, "group-links", output_dir)
    links_dataset = merge.staging.write(
        "order_group_links", repairs.restored_group_links(merge), key=["order_id"]
    )
    return merge.staging.publish([links_dataset]).read(links_dataset.name)


def upsert_site_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert visits, applying later site edits and voids. Return one row per central visit after the upsert."""
    merge = create_merge(spark, data_dir, "visit-upsert", output_dir)
    upserted_df = repairs.with_site_edits(merge["visit"], EDITABLE_VISIT_COLUMNS)
    visit_dataset = stage_table(
        merge.staging, "visit", merge["visit"].as_table(upserted_df)
    )
    visits_df = merge.staging.publish([visit_dataset]).read(visit_dataset.name)
    return visits_df.select("visit_id", "action", "patient_id", *EDITABLE_VISIT_COLUMNS)
