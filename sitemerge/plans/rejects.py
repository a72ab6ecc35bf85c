"""Build the reject log: every site row that a merge does not insert, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.conflicts import SOURCE_KEY
from sitemerge.operators.frames import drop_duplicates_by_key, union_all
from sitemerge.operators.lookup import lookup_join
from sitemerge.plans.entity_merge import EntityMerge, RowChecks
from sitemerge.plans.merge import Merge
from sitemerge.plans.rules import RULES, LinkRequirement
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import parallel_map, run_parallel
from sitemerge.schema import ENTITIES
from sitemerge.sources.published import get_report_dataset_name
from sitemerge.sources.store import Dataset

REJECT_LOG = get_report_dataset_name("reject_log")
MISSING_PROVIDER_REPORT = get_report_dataset_name("links_without_provider")

PROVIDER_LINK_ENTITIES = ("appointment_provider", "encounter_provider")

# Entities whose new rows are materialized anyway, to validate child rows or build the missing provider report.
_ALWAYS_ADMITTED_ENTITIES = {
    *(
        link.parent
        for rule in RULES.values()
        for link in rule.links
        if link.need is LinkRequirement.MAPPED
    ),
    *PROVIDER_LINK_ENTITIES,
}


def get_rejected_rows(entity_merge: EntityMerge) -> DataFrame:
    """Return an entity's rejected site rows, each with the first reason that applies.

    Rows that pass validation are joined to the new rows. A match means the row was either inserted
    or is a duplicate of an earlier one; no match means it already exists in central. The log is
    derived from the merge's own steps, so the two are always consistent.
    """
    df, checks = entity_merge.screened()
    if entity_merge.entity in _ALWAYS_ADMITTED_ENTITIES:
        new_rows = entity_merge.admitted()
    else:
        # The new ids are not needed, and materializing the check results is cheaper than assigning them.
        df = materialize(df, f"{entity_merge.entity}-screened")
        new_rows = entity_merge.newcomers_among(RowChecks(df, checks).passing())
    failures = (
        F.when(~F.coalesce(flag, F.lit(False)), reason) for reason, flag in checks
    )
    df = df.withColumn("reason", F.coalesce(*failures, F.lit(None).cast("string")))

    join_keys = (
        ["uuid"] if entity_merge.rule.known_by == ("uuid",) else ["source_id", "site"]
    )
    if join_keys == ["uuid"]:
        df, new_rows = (
            entity_merge.merge.collation.keyed(frame, join_keys)
            for frame in (df, new_rows)
        )
    inserted_keys = new_rows.selectExpr(*join_keys, "struct(site, source_id) AS winner")
    # A candidate without a uuid is always inserted.
    possible_rejects = df.filter(f"reason IS NOT NULL OR {join_keys[0]} IS NOT NULL")
    duplicate_reason = "CASE WHEN winner IS NULL THEN 'already_central' WHEN winner != (site, source_id) THEN 'duplicate_uuid' END"
    joined = lookup_join(
        possible_rejects.select(*dict.fromkeys([*SOURCE_KEY, *join_keys]), "reason"),
        inserted_keys,
        join_keys,
    )
    rejected = joined.selectExpr(
        *SOURCE_KEY, f"coalesce(reason, {duplicate_reason}) AS reason"
    ).filter("reason IS NOT NULL")
    return drop_duplicates_by_key(rejected, ["source_id", "site"])


def find_links_without_provider(merge: Merge) -> DataFrame:
    """Return the inserted appointment and encounter links whose provider is null because it was not merged."""

    def find_for_entity(entity: str) -> DataFrame:
        links = (
            merge[entity]
            .merged("provider_id")
            .filter("source_id IS NOT NULL AND provider_id IS NULL")
        )
        return links.selectExpr(
            f"'{entity}' AS entity",
            "source_site AS site",
            "source_id",
            "id AS target_id",
        )

    return union_all(parallel_map(merge.spark, find_for_entity, PROVIDER_LINK_ENTITIES))


def stage_reject_log(merge: Merge) -> list[Dataset]:
    """Write the reject log, partitioned by entity and reason, and the missing provider report."""

    def write_log() -> Dataset:
        return merge.staging.write_each(
            REJECT_LOG,
            "entity",
            ENTITIES,
            lambda entity: get_rejected_rows(merge[entity]),
            partition_by=["reason"],
        )

    return run_parallel(
        merge.spark,
        write_log,
        lambda: merge.staging.write(
            MISSING_PROVIDER_REPORT, find_links_without_provider(merge)
        ),
    )
