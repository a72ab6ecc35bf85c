"""Running distinct counts over streams that may contain duplicate rows.

State is stored as bitmaps rather than individual ids, which needs up to 64 times fewer keys. Setting
a bit is idempotent, and each task pre-aggregates its bitmaps before the shuffle, so neither a
high-volume patient nor a heavily duplicated row causes skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.dates import cycle_start
from sitemerge.functions.grading import grade_discrepancy
from sitemerge.operators.id_maps import build_latest_copy_map
from sitemerge.operators.id_sets import compute_partial_distinct_counts
from sitemerge.runtime.scratch import materialize
from sitemerge.schema import CENTRAL, ENCOUNTER, OBS, PERSON
from sitemerge.sources.database import Database
from sitemerge.sources.store import Dataset, Staging, Store, Version
from sitemerge.streaming.feed import FileFeed, process_available_batches
from sitemerge.streaming.keys import BatchKeys
from sitemerge.streaming.tables import StreamTable

ENCOUNTER_COUNTS = StreamTable(
    "encounter_counts",
    "site string, patient_id bigint, source_count bigint, dest_count bigint, discrepancy bigint, status string",
    key=("patient_id", "site"),
)
PERSON_MAP = StreamTable(
    "person_map",
    "site string, old_person_id bigint, new_person_id bigint, first_person_id bigint, copies bigint",
    key=("old_person_id", "site"),
)
INTAKE_COUNTS = StreamTable(
    "intake",
    "site string, cycle_start timestamp_ntz, observations bigint, entered_late bigint, without_location bigint",
    key=("cycle_start", "site"),
)


def update_encounter_counts(
    feed: FileFeed, sites: Database, central: Database, store: Store
) -> DataFrame:
    """Update each site patient's running encounter count and grade its discrepancy from central's count."""

    def get_central_counts(patient_keys: BatchKeys) -> DataFrame:
        site_persons = patient_keys.narrow(
            sites.delivered("person", "person_id AS patient_id")
        ).distinct()
        central_persons = central.delivered(
            "person", "origin_site", "person_id2", "person_id2 AS patient_id"
        )
        central_persons = patient_keys.narrow(
            central_persons.withColumn("site", F.col("origin_site"))
        )
        person_map = materialize(
            build_latest_copy_map(site_persons, central_persons), "person-map"
        )
        encounters = central.delivered("encounter", "patient_id AS target_id")
        counts = compute_partial_distinct_counts(
            BatchKeys(person_map.select("target_id")).narrow(encounters)
        )
        counts = counts.groupBy("target_id").agg(
            F.sum("distinct_rows").alias("dest_count")
        )
        return person_map.join(counts, "target_id").select(
            "site", "patient_id", "dest_count"
        )

    def aggregate_totals(
        partial_counts: DataFrame, patient_keys: BatchKeys
    ) -> DataFrame:
        discrepancy = F.col("dest_count") - F.col("source_count")
        return (
            partial_counts.groupBy("patient_id", "site")
            .agg(F.sum("distinct_rows").alias("source_count"))
            .join(get_central_counts(patient_keys), ["patient_id", "site"], "left")
            .fillna({"dest_count": 0})
            .withColumns(
                {"discrepancy": discrepancy, "status": grade_discrepancy(discrepancy)}
            )
        )

    encounters = feed.site_rows(ENCOUNTER).selectExpr(
        "encounter_id AS id", "site", "patient_id"
    )
    return _update_running_counts(encounters, aggregate_totals, ENCOUNTER_COUNTS, store)


def update_person_map(feed: FileFeed, store: Store) -> DataFrame:
    """Update the mapping from each source person to the latest and earliest central person ids received."""

    def aggregate_totals(partial_counts: DataFrame, _: BatchKeys) -> DataFrame:
        return partial_counts.groupBy("old_person_id", "site").agg(
            F.max("largest_id").alias("new_person_id"),
            F.min("smallest_id").alias("first_person_id"),
            F.sum("distinct_rows").alias("copies"),
        )

    persons = feed.rows(PERSON).filter(F.col("site") == CENTRAL)
    copies = persons.selectExpr(
        "person_id AS id", "origin_site AS site", "person_id2 AS old_person_id"
    ).dropna()
    return _update_running_counts(copies, aggregate_totals, PERSON_MAP, store)


def update_intake(feed: FileFeed, store: Store) -> DataFrame:
    """Update counts of observations entered per site and monthly cycle. Late data updates its original cycle."""

    def aggregate_totals(partial_counts: DataFrame, _: BatchKeys) -> DataFrame:
        return partial_counts.groupBy("cycle_start", "site").agg(
            F.expr("sum(distinct_rows) AS observations"),
            F.expr("sum(if(late, distinct_rows, 0)) AS entered_late"),
            F.expr("sum(if(unplaced, distinct_rows, 0)) AS without_location"),
        )

    observations = (
        feed.site_rows(OBS)
        .filter("date_created IS NOT NULL")
        .withColumn("cycle_start", cycle_start(F.col("date_created")))
        .selectExpr(
            "obs_id AS id",
            *INTAKE_COUNTS.key,
            "obs_datetime < cycle_start AS late",
            "isnull(location_id) AS unplaced",
        )
    )
    return _update_running_counts(observations, aggregate_totals, INTAKE_COUNTS, store)


def _update_running_counts(
    df: DataFrame,
    aggregate_totals: Callable[[DataFrame, BatchKeys], DataFrame],
    totals: StreamTable,
    store: Store,
) -> DataFrame:
    """Maintain partial counts for a stream and recompute ``totals`` for the keys affected by each batch."""
    partial_counts = compute_partial_distinct_counts(df).drop("all_rows")
    schema = ", ".join(f"{column} {dtype}" for column, dtype in partial_counts.dtypes)
    partials = StreamTable(
        "tallies",
        schema,
        key=["id_run", *(column for column in df.columns if column != "id")],
    )

    def upsert_totals(
        batch_df: DataFrame, version: Version, staging: Staging
    ) -> list[Dataset]:
        staged = partials.add(batch_df, version, staging)
        keys = BatchKeys(staged.new_rows.select(*totals.key))
        affected_df = (
            partials.matching(store, staged.dataset, keys)
            if version.number
            else staged.new_rows
        )
        return [
            staged.dataset,
            totals.add(aggregate_totals(affected_df, keys), version, staging).dataset,
        ]

    return totals.read(process_available_batches(partial_counts, store, upsert_totals))
