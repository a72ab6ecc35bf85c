"""Verification counts for each section, with one row per site.

Entities mapped by uuid or origin are counted while their id maps are written, which avoids a second scan.
Other counts come from the site row ids and the output tables. ``source_`` columns count all site rows,
including voided ones. A child row counts as merged if it references a target in the site's id map, whether
or not this merge inserted it, and is counted once per map entry with that target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.conflicts import UUID_KEPT
from sitemerge.operators.counts import count_children_per_target, count_by_site
from sitemerge.plans.merge import Merge
from sitemerge.plans.rules import MAPPED_ENTITIES


def _count_children(
    merge: Merge, parent: str, child: str, foreign_key: str
) -> DataFrame:
    return count_children_per_target(
        merge[parent].id_map(), merge[child].table(), foreign_key
    )


def person_counts(merge: Merge) -> DataFrame:
    """Return address statistics for the sites that have persons."""
    uuid_conflicts = (
        merge["person_address"].table().filter(F.col("uuid_action") != UUID_KEPT)
    )
    address_counts = _count_children(merge, "person", "person_address", "person_id")
    counts = count_by_site(
        {
            "persons": merge["person"].source_counts(),
            "addresses_attempted": merge.sites.delivered(
                "person_address", where="voided = 0"
            ),
            "conflicts_resolved": uuid_conflicts.selectExpr("source_site AS site"),
            "merged_addresses": address_counts,
            "persons_with_addresses": address_counts.drop("weight"),
        }
    )
    return counts.filter("persons > 0").drop("persons")


def preferred_address_conflicts(
    person_map: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the mapped persons who have more than one preferred address."""
    preferred_by_person = addresses.filter("preferred = 1").groupBy(
        F.col("person_id").alias("new_person_id")
    )
    conflicts = preferred_by_person.agg(
        F.count("*").alias("preferred_addresses")
    ).filter("preferred_addresses > 1")
    return conflicts.join(
        person_map.selectExpr("target_id AS new_person_id"),
        "new_person_id",
        "left_semi",
    )


def address_conflicts(merge: Merge) -> DataFrame:
    return preferred_address_conflicts(
        merge.persons.id_map(), merge["person_address"].table()
    )


def user_counts(merge: Merge) -> DataFrame:
    accounts = merge.sites.delivered(
        "users", f"size({merge.users.granted_roles}) AS weight"
    )
    grants = merge.users.table().selectExpr(
        "row_id", f"explode({merge.users.granted_roles})"
    )
    targets = merge.users.id_map().select("site", "target_id").distinct()
    return count_by_site(
        {
            "source_users": accounts.drop("weight"),
            "merged_users": merge.users.id_map(),
            "source_roles": accounts,
            "merged_roles": merge.users.carried_grants(),
            "roles_in_target": count_children_per_target(targets, grants, "row_id"),
        }
    )


def provider_counts(merge: Merge) -> DataFrame:
    counts = count_by_site(
        {
            "source_providers": merge["provider"].source_counts(),
            "merged_providers": merge["provider"].mapped_counts(),
            "source_attributes": merge.sites.delivered("provider_attribute"),
            "merged_attributes": _count_children(
                merge, "provider", "provider_attribute", "provider_id"
            ),
        }
    )
    return _add_unmigrated_counts(counts, "merged_providers")


def patient_counts(merge: Merge) -> DataFrame:
    dfs_by_metric = {
        "source_patients": merge.sites.delivered("patient"),
        "merged_patients": merge["patient"].id_map(),
    }
    return _add_unmigrated_counts(count_by_site(dfs_by_metric), "merged_patients")


def program_counts(merge: Merge) -> DataFrame:
    return count_by_site(
        {
            "source_programs": merge["patient_program"].source_counts(),
            "merged_programs": merge["patient_program"].mapped_counts(),
            "source_identifiers": merge["patient_identifier"].source_counts(),
            "merged_identifiers": merge["patient_identifier"].mapped_counts(),
        }
    )


def appointment_counts(merge: Merge) -> DataFrame:
    counts = count_by_site(
        {
            "source_appointments": merge["patient_appointment"].source_counts(),
            "migrated_appointments": merge["patient_appointment"].mapped_counts(),
            "source_providers": merge.sites.delivered("appointment_provider"),
            "migrated_providers": _count_children(
                merge, "patient_appointment", "appointment_provider", "appointment_id"
            ),
            "source_audits": merge.sites.delivered("appointment_audit"),
            "migrated_audits": _count_children(
                merge, "patient_appointment", "appointment_audit", "appointment_id"
            ),
        }
    )
    return _add_unmigrated_counts(counts, "migrated_appointments")


def visit_counts(merge: Merge) -> DataFrame:
    counts = count_by_site(
        {
            "source_visits": merge["visit"].source_counts(),
            "migrated_visits": merge["visit"].mapped_counts(),
            "source_attributes": merge.sites.delivered("visit_attribute"),
            "migrated_attributes": _count_children(
                merge, "visit", "visit_attribute", "visit_id"
            ),
        }
    )
    return _add_unmigrated_counts(counts, "migrated_visits")


def encounter_counts(merge: Merge) -> DataFrame:
    counts = count_by_site(
        {
            "source_encounters": merge["encounter"].source_counts(),
            "migrated_encounters": merge["encounter"].mapped_counts(),
            "source_providers": merge.sites.delivered("encounter_provider"),
            "migrated_providers": _count_children(
                merge, "encounter", "encounter_provider", "encounter_id"
            ),
        }
    )
    return _add_unmigrated_counts(counts, "migrated_encounters")


def order_and_obs_counts(merge: Merge) -> DataFrame:
    counts = count_by_site(
        {
            "source_orders": merge["clinical_order"].source_counts(),
            "migrated_orders": merge.orders.mapped_counts(),
            "source_obs": merge["obs"].source_counts(),
            "migrated_obs": merge["obs"].mapped_counts(),
        }
    )
    return _add_unmigrated_counts(
        _add_unmigrated_counts(counts, "migrated_orders"), "migrated_obs"
    )


def linked_record_counts(merge: Merge) -> DataFrame:
    """Count linked records per site. Lab manifests have no patient, so their migrated counts cover all of central."""
    entity_by_metric = {
        "relationships": "relationship",
        "contacts": "patient_contact",
        "traces": "client_trace",
        "risk_scores": "risk_score",
        "manifests": "lab_manifest",
        "manifest_orders": "lab_manifest_order",
    }

    def get_source_df(entity: str) -> DataFrame:
        return (
            merge[entity].source_counts()
            if entity in MAPPED_ENTITIES
            else merge.sites.delivered(entity)
        )

    counts = count_by_site(
        {
            **{
                f"source_{metric}": get_source_df(entity)
                for metric, entity in entity_by_metric.items()
            },
            "migrated_relationships": merge["relationship"].mapped_counts(),
            "migrated_contacts": merge["patient_contact"].mapped_counts(),
            "migrated_traces": _count_children(
                merge, "patient_contact", "client_trace", "client_id"
            ),
            "migrated_risk_scores": _count_children(
                merge, "patient", "risk_score", "patient_id"
            ),
        }
    )
    table_totals = {
        f"migrated_{metric}": merge[entity_by_metric[metric]]
        .table()
        .agg(F.count("*"))
        .scalar()
        for metric in ("manifests", "manifest_orders")
    }
    return (
        counts.filter(
            " + ".join(f"source_{metric}" for metric in entity_by_metric) + " > 0"
        )
        .withColumns(table_totals)
        .select(
            "site",
            *(
                f"{side}_{metric}"
                for metric in entity_by_metric
                for side in ("source", "migrated")
            ),
        )
    )


def _add_unmigrated_counts(counts: DataFrame, migrated_column: str) -> DataFrame:
    """Insert the source count minus the migrated count after ``migrated_column``, e.g. as ``unmigrated_visits``."""
    unmigrated_expr = f"source_{migrated_column.partition('_')[2]} - {migrated_column} AS un{migrated_column}"
    position = counts.columns.index(migrated_column) + 1
    return counts.selectExpr(
        *counts.columns[:position], unmigrated_expr, *counts.columns[position:]
    )
