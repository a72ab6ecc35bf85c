"""Post-merge reports on the central database. They run on either a published version or a dry-run merge."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.dates import month_start
from sitemerge.functions.text import tidy_identifier
from sitemerge.operators.frames import union_all
from sitemerge.operators.lookup import lookup_join
from sitemerge.plans.locations import find_location_id, coalesce_location
from sitemerge.schema import OWNER_COLUMN_BY_ENTITY

# (child entity, foreign key, parent entity). Child and parent must belong to the same patient.
PATIENT_OWNED_FOREIGN_KEYS = (
    ("encounter", "visit_id", "visit"),
    ("clinical_order", "encounter_id", "encounter"),
    ("obs", "encounter_id", "encounter"),
    ("obs", "order_id", "clinical_order"),
)


class ConsolidatedDatabase(Protocol):
    """The central database after a merge, implemented by ``Merge`` and ``PublishedCentral``."""

    def merged(self, columns: Mapping[str, Sequence[str]]) -> Mapping[str, DataFrame]:
        """Return each entity's ``id``, the requested columns, and ``source_id`` (set only on inserted rows)."""


def summarize_patients(central: ConsolidatedDatabase) -> DataFrame:
    """Return each patient's origin site, record counts, encounter date range and latest measurement, excluding voided rows."""
    tables = central.merged(
        {
            "person": ["origin_site"],
            "patient": ["voided"],
            "visit": ["voided", "patient_id"],
            "encounter": ["voided", "patient_id", "encounter_datetime"],
            "clinical_order": ["voided", "patient_id"],
            "obs": [
                "voided",
                "person_id",
                "obs_datetime",
                "concept_id",
                "value_numeric",
            ],
        }
    )
    has_measurement = "obs_datetime IS NOT NULL AND value_numeric IS NOT NULL"
    agg_exprs_by_entity = {
        "visit": ["count(*) AS visits"],
        "encounter": [
            "count(*) AS encounters",
            "min(encounter_datetime) AS first_encounter",
            "max(encounter_datetime) AS last_encounter",
        ],
        "clinical_order": ["count(*) AS clinical_orders"],
        "obs": [
            "count(*) AS observations",
            f"max(if({has_measurement}, struct(obs_datetime, id, concept_id, value_numeric), NULL)) AS latest",
        ],
    }
    summary_df = tables["patient"].filter("voided = 0").selectExpr("id AS patient")
    summary_df = summary_df.join(
        tables["person"].selectExpr("id AS patient", "origin_site"), "patient", "left"
    )
    for entity, agg_exprs in agg_exprs_by_entity.items():
        by_patient = (
            tables[entity]
            .filter("voided = 0")
            .groupBy(F.col(OWNER_COLUMN_BY_ENTITY[entity]).alias("patient"))
        )
        summary_df = summary_df.join(
            by_patient.agg(*map(F.expr, agg_exprs)), "patient", "left"
        )
    return summary_df.selectExpr(
        "patient AS patient_id",
        "origin_site",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("visits", "encounters", "clinical_orders", "observations")
        ),
        "first_encounter",
        "last_encounter",
        "latest.concept_id AS last_concept_id",
        "latest.value_numeric AS last_value",
    )


def summarize_facility_activity(
    central: ConsolidatedDatabase, facilities_df: DataFrame, fallback_name: str
) -> DataFrame:
    """Count non-voided encounters, those inserted by the merge, and distinct patients per facility and month."""
    columns = ["voided", "patient_id", "location_id", "encounter_datetime"]
    encounters_df = central.merged({"encounter": columns})["encounter"]
    monthly_df = (
        encounters_df.filter("voided = 0 AND encounter_datetime IS NOT NULL")
        .groupBy(
            coalesce_location(find_location_id(facilities_df, fallback_name)).alias(
                "location_id"
            ),
            month_start(F.col("encounter_datetime")).alias("month_start"),
        )
        .agg(
            F.count("*").alias("encounters"),
            F.count("source_id").alias("added_encounters"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )
    return monthly_df.join(facilities_df, "location_id", "left").selectExpr(
        "location_id",
        "month_start",
        "name AS facility_name",
        "encounters",
        "added_encounters",
        "patients",
    )


def find_shared_identifiers(central: ConsolidatedDatabase) -> DataFrame:
    """Return non-voided identifiers shared by multiple patients, ignoring ASCII case and surrounding spaces."""
    entity = "patient_identifier"
    identifiers_df = central.merged(
        {entity: ["voided", "patient_id", "identifier_type", "identifier"]}
    )[entity]
    return (
        identifiers_df.withColumn("identifier", tidy_identifier("identifier"))
        .filter(
            "voided = 0 AND patient_id IS NOT NULL AND identifier_type IS NOT NULL AND identifier != ''"
        )
        .groupBy("identifier_type", "identifier", "patient_id")
        .agg(F.expr("bool_or(source_id IS NULL) AS held_before"))
        .groupBy("identifier_type", "identifier")
        .agg(
            F.count("*").alias("patients"),
            F.count_if("held_before").alias("patients_before"),
            F.min("patient_id").alias("first_patient_id"),
            F.max("patient_id").alias("last_patient_id"),
        )
        .filter("patients > 1")
    )


def find_patient_mismatches(central: ConsolidatedDatabase) -> DataFrame:
    """Return rows whose parent visit, encounter or order belongs to a different patient.

    A transferred chart exists in two databases with the same uuids. Its new rows are assigned to the new
    site's patient, but their parents are matched by uuid and still belong to the original patient.
    """
    columns = {
        entity: [OWNER_COLUMN_BY_ENTITY[entity]]
        for child, _, parent in PATIENT_OWNED_FOREIGN_KEYS
        for entity in (child, parent)
    }
    for child, foreign_key, _ in PATIENT_OWNED_FOREIGN_KEYS:
        columns[child].append(foreign_key)
    tables = central.merged(columns)

    def join_parent_owner(child: str, foreign_key: str, parent: str) -> DataFrame:
        parents_df = tables[parent].selectExpr(
            "id", f"{OWNER_COLUMN_BY_ENTITY[parent]} AS parent_owner_id"
        )
        return lookup_join(
            tables[child], parents_df, {foreign_key: "id"}, "inner"
        ).selectExpr(
            f"'{child}' AS entity",
            "id AS row_id",
            f"'{foreign_key}' AS column_name",
            f"{foreign_key} AS parent_id",
            f"{OWNER_COLUMN_BY_ENTITY[child]} AS owner_id",
            "parent_owner_id",
            "source_id IS NOT NULL AS added",
        )

    return union_all(
        join_parent_owner(*relation) for relation in PATIENT_OWNED_FOREIGN_KEYS
    ).filter("owner_id != parent_owner_id")
