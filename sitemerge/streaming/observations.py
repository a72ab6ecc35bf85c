"""Streaming merge of observations that inserts each new uuid exactly once."""

from __future__ import annotations

from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.conflicts import SOURCE_KEY, deduplicate_candidates
from sitemerge.operators.frames import drop_duplicates_by_key
from sitemerge.operators.id_maps import remap_foreign_key
from sitemerge.operators.numbering import allocate_ids
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import run_parallel
from sitemerge.schema import OBS, quoted
from sitemerge.sources.database import Database
from sitemerge.sources.store import Dataset, Staging, Store, Version
from sitemerge.streaming.feed import FileFeed, process_available_batches
from sitemerge.streaming.keys import BatchKeys
from sitemerge.streaming.tables import StreamTable

_SITE_OBS_SCHEMA = OBS.ddl.replace(OBS.id_column, "source_id", 1)

ADDED_OBS = StreamTable(
    "added_obs", f"target_id bigint, {_SITE_OBS_SCHEMA}", key=("uuid",)
)
QUARANTINED_OBS = StreamTable(
    "quarantined_obs", f"reason string, {_SITE_OBS_SCHEMA}", key=("source_id", "site")
)

# Single-row dataset holding the maximum id in use after the last batch.
MAX_OBS_ID_KEY = "highest_obs_id"


def merge_new_observations(
    feed: FileFeed, central: Database, patient_map: DataFrame, store: Store
) -> DataFrame:
    """Upsert incoming observations whose uuid is not in central, and return all observations added so far.

    Each uuid is assigned a stable ``target_id`` when first seen. Its values come from its first row
    ordered by site and id, so a late row that sorts earlier overwrites them. ``person_id`` is remapped
    to the merged patient; other foreign keys keep their site values. Rows with a null uuid or an
    unmapped patient are quarantined. Extra columns declared by the feed are passed through.
    """
    stream_df = feed.site_rows(OBS)
    extra_ddl = "".join(
        f", {quoted(name)} {dtype}"
        for name, dtype in stream_df.dtypes
        if name not in OBS.columns
    )
    added_table, quarantine_table = (
        replace(table, schema=table.schema + extra_ddl)
        for table in (ADDED_OBS, QUARANTINED_OBS)
    )

    @cache
    def get_max_central_id() -> int:
        return central.delivered("obs").agg(F.max("id")).first()[0] or 0

    def upsert_observations(
        candidates: DataFrame, version: Version, staging: Staging
    ) -> list[Dataset]:
        uuids = BatchKeys(candidates.select("uuid"))
        existing_df = added_table.matching(
            store, version.datasets.get(added_table.name), uuids
        )
        allocated_ids = (
            version.read(MAX_OBS_ID_KEY)
            if MAX_OBS_ID_KEY in version.datasets
            else added_table.read(version)
        )
        max_id_df = allocated_ids.agg(
            F.greatest(F.max("target_id"), F.lit(get_max_central_id())).alias(
                "target_id"
            )
        )
        upserts = _compute_upserts(
            candidates,
            uuids.narrow(central.delivered("obs", "uuid")),
            existing_df,
            max_id_df,
        )
        staged = added_table.add(upserts, version, staging)
        new_max_id_df = max_id_df.union(staged.new_rows.select("target_id")).agg(
            F.max("target_id").alias("target_id")
        )
        return [staged.dataset, staging.write(MAX_OBS_ID_KEY, new_max_id_df)]

    def merge_batch(
        batch_df: DataFrame, version: Version, staging: Staging
    ) -> list[Dataset]:
        reason = F.when(F.col("uuid").isNull(), "null_uuid").when(
            F.col("patient").isNull(), "unmapped_person"
        )
        patients = BatchKeys(
            batch_df.selectExpr("person_id AS source_id", "site")
        ).narrow(patient_map)
        flagged_df = remap_foreign_key(
            batch_df, "person_id", patients, into="patient"
        ).withColumn("reason", reason)
        flagged_df = materialize(flagged_df, "arrivals")
        invalid_df = drop_duplicates_by_key(
            flagged_df.filter("reason IS NOT NULL"), QUARANTINED_OBS.key
        )
        candidates = flagged_df.filter("reason IS NULL").withColumn(
            "person_id", F.col("patient")
        )
        staged_datasets, staged_quarantine = run_parallel(
            store.spark,
            lambda: upsert_observations(candidates, version, staging),
            lambda: quarantine_table.add(invalid_df, version, staging),
        )
        return [*staged_datasets, staged_quarantine.dataset]

    return added_table.read(
        process_available_batches(
            stream_df.withColumnRenamed(OBS.id_column, "source_id"), store, merge_batch
        )
    )


def _compute_upserts(
    candidates: DataFrame,
    central_uuids: DataFrame,
    existing_df: DataFrame,
    max_id_df: DataFrame,
) -> DataFrame:
    """Return candidates that have a new uuid or sort before their uuid's stored row, with their ``target_id``."""
    existing_keys = existing_df.selectExpr(
        "uuid", "target_id", "struct(site, source_id) AS stored_row"
    )
    joined_df = deduplicate_candidates(
        candidates.select(*SOURCE_KEY, "uuid"), central_uuids, ["uuid"]
    ).join(existing_keys, "uuid", "left")
    upsert_keys = joined_df.filter(
        "stored_row IS NULL OR struct(site, source_id) < stored_row"
    )
    upsert_keys = materialize(upsert_keys.select(*SOURCE_KEY, "target_id"), "claims")
    new_ids = allocate_ids(
        upsert_keys.filter("target_id IS NULL").drop("target_id"), SOURCE_KEY, max_id_df
    )
    id_map = new_ids.union(upsert_keys.filter("target_id IS NOT NULL"))
    return drop_duplicates_by_key(candidates, ["source_id", "site"]).join(
        id_map, ["source_id", "site"]
    )
