"""Reconcile the site databases against central by uuid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitemerge.functions.text import tidy_identifier
from sitemerge.operators.frames import get_first_per_key, union_all
from sitemerge.operators.lookup import anti_join, flag_key_exists, lookup_join
from sitemerge.schema import CENTRAL, ENTITIES_WITH_UUID, OWNER_COLUMN_BY_ENTITY
from sitemerge.sources.database import Database

# Columns that must match between a site row and its copy in central.
CONTENT_COLUMNS: Mapping[str, Sequence[str]] = {
    "visit": ("voided", "visit_type_id", "date_started", "date_stopped"),
    "encounter": ("voided", "encounter_type", "form_id", "encounter_datetime"),
    "patient_appointment": ("voided", "start_date_time", "status"),
    "clinical_order": ("voided", "concept_id", "date_stopped", "fulfiller_status"),
    "obs": (
        "voided",
        "concept_id",
        "value_coded",
        "value_datetime",
        "value_numeric",
        "value_text",
    ),
}


def count_uuid_conflicts(databases: Database) -> DataFrame:
    """Count rows per entity and site whose uuid also appears in central, at another site or within the same site.

    ``near_central`` counts uuids that match central only after normalizing case and padding. Rows are
    pre-aggregated by site and uuid, so a window partition has one row per site and uuid variant, regardless
    of how many rows share the uuid.
    """
    uuids_df = databases.without_repeats(
        databases.delivered_together(ENTITIES_WITH_UUID, "uuid")
    )
    uuid_counts_df = uuids_df.groupBy("uuid", "entity", "site").agg(
        F.count("*").alias("holders")
    )
    base_window = Window.partitionBy("tidy", "entity").orderBy("uuid")
    normalized_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exact_window = base_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_central = F.col("site") == CENTRAL
    flagged_df = uuid_counts_df.withColumn("tidy", tidy_identifier("uuid")).withColumns(
        {
            "central_has": F.bool_or(is_central).over(exact_window),
            "sites_having": F.count_if(~is_central).over(exact_window),
            "central_has_alike": F.bool_or(is_central).over(normalized_window),
        }
    )
    metrics = {
        "source_rows": "true",
        "null_uuid": "uuid IS NULL",
        "in_central": "uuid IS NOT NULL AND central_has",
        "in_other_site": "uuid IS NOT NULL AND sites_having > 1",
        "shared_in_site": "uuid IS NOT NULL AND holders > 1",
        "near_central": "uuid IS NOT NULL AND central_has_alike AND NOT central_has",
    }
    agg_exprs = (
        F.expr(f"sum(if({condition}, holders, 0)) AS {name}")
        for name, condition in metrics.items()
    )
    return flagged_df.filter(~is_central).groupBy("entity", "site").agg(*agg_exprs)


def find_drifted_rows(
    sites: Database,
    central: Database,
    content_columns: Mapping[str, Sequence[str]] = CONTENT_COLUMNS,
) -> DataFrame:
    """Return site rows that differ from the central row with the same uuid, listing the changed columns."""

    def diff_entity(entity: str, columns: Sequence[str]) -> DataFrame:
        central_df = central.delivered(
            entity, "uuid", f"struct({', '.join(columns)}) AS copy"
        ).filter("uuid IS NOT NULL")
        central_df = get_first_per_key(
            central_df.selectExpr("uuid", "id AS central_id", "copy"),
            ["uuid"],
            ["central_id"],
        )
        diff_sql = ", ".join(
            f"if({column} <=> copy.{column}, NULL, '{column}')"
            for column in sorted(columns)
        )
        joined_df = lookup_join(
            sites.delivered(entity, "uuid", *columns), central_df, ["uuid"], "inner"
        )
        return joined_df.selectExpr(
            f"'{entity}' AS entity",
            "site",
            "id AS source_id",
            "central_id",
            f"concat_ws(',', {diff_sql}) AS changed_columns",
        )

    # Deduplicate last so that only the few changed rows are shuffled.
    return (
        union_all(diff_entity(*item) for item in content_columns.items())
        .filter("changed_columns != ''")
        .distinct()
    )


def find_rows_missing_from_home_site(sites: Database, central: Database) -> DataFrame:
    """Return merged patients' central rows whose uuid is not (or no longer) present at the patient's origin site."""
    patient_rows_df = union_all(
        central.delivered(
            entity, f"'{entity}' AS entity", f"{owner_column} AS person_id", "uuid"
        )
        for entity, owner_column in OWNER_COLUMN_BY_ENTITY.items()
    )
    origins_df = central.rows(
        "person", "origin_site", where=f"origin_site != '{CENTRAL}'"
    ).select("id", "origin_site")
    patient_rows_df = lookup_join(
        patient_rows_df.filter("uuid IS NOT NULL").drop("site"),
        origins_df,
        {"person_id": "id"},
        "inner",
    )
    site_uuids_df = sites.delivered_together(OWNER_COLUMN_BY_ENTITY, "uuid")
    missing_df = anti_join(
        patient_rows_df,
        site_uuids_df,
        {"uuid": "uuid", "entity": "entity", "origin_site": "site"},
    ).distinct()
    missing_df = missing_df.selectExpr(
        "entity", "id AS central_id", "person_id", "origin_site", "uuid"
    )
    return flag_key_exists(
        missing_df, site_uuids_df, ["uuid", "entity"], "at_other_site"
    )
