"""Single-entity merge jobs: write the entity's central table and id map, and return the inserted rows.

Unless documented otherwise, each job returns the inserted rows as stored, with ``site``,
``source_id`` (the old id) and ``target_id`` (the new id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemerge.operators.conflicts import UUID_KEPT, SOURCE_KEY
from sitemerge.operators.frames import union_all
from sitemerge.operators.id_maps import summarize_copies_by_origin
from sitemerge.operators.lookup import lookup_join
from sitemerge.operators.self_links import get_self_link_changes
from sitemerge.operators.unique_keys import UniqueKeys
from sitemerge.plans.entity_merge import EntityMerge
from sitemerge.plans.keyed import skipped_report_name
from sitemerge.plans.merge import Merge
from sitemerge.plans.rules import MAPPED_ENTITIES, RULES
from sitemerge.queries.workspace import create_merge
from sitemerge.runtime.threads import parallel_map
from sitemerge.schema import GRANTED_ROLES_EXPR
from sitemerge.sources.published import PublishedCentral
from sitemerge.sources.store import Dataset

_UUID_REPLACED_SQL = f"coalesce(uuid_action != '{UUID_KEPT}', false) AS uuid_replaced"

# In addition to the uuid, an identifier is unique within its type, and a patient has one identifier per type.
IDENTIFIER_KEYS = {
    "uuid": ("uuid",),
    "number": ("identifier_type", "identifier"),
    "patient_type": ("patient_id", "identifier_type"),
}

# A patient cannot start two visits at the same time, so the second is a duplicate entry.
VISIT_KEYS = {"start": ("patient_id", "date_started")}


def _merge_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    entity: str,
    reimport_persons: bool = False,
) -> Merge:
    merge = create_merge(
        spark, data_dir, entity, output_dir, reimport_persons=reimport_persons
    )
    merge.staging.publish(merge.stage(entity))
    return merge


def _added(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    entity: str,
    *columns: str,
) -> DataFrame:
    entity_merge = _merge_and_publish(spark, data_dir, output_dir, entity)[entity]
    inserted_df = entity_merge.table().filter("source_id IS NOT NULL")
    return inserted_df.selectExpr(
        "source_site AS site",
        "source_id",
        f"{entity_merge.layout.id_column} AS target_id",
        *columns,
    )


def _mapped(entity_merge: EntityMerge, *columns: str) -> DataFrame:
    """Return each id map entry with ``columns`` from its target row and whether its site row was inserted."""
    targets = entity_merge.table().selectExpr(
        f"{entity_merge.layout.id_column} AS target_id",
        "struct(source_site, source_id) AS added_from",
        *columns,
    )
    mappings = lookup_join(
        entity_merge.id_map().select("site", "source_id", "target_id"),
        targets,
        ["target_id"],
        "inner",
    )
    added_expr = "added_from.source_site <=> site AND added_from.source_id <=> source_id AS added"
    return mappings.selectExpr(
        "site", "source_id", "target_id", added_expr, *targets.columns[2:]
    )


def merge_persons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert non-voided site persons that have no copy in central. Return one row per person map entry."""
    person_merge = _merge_and_publish(spark, data_dir, output_dir, "person").persons
    return _mapped(
        person_merge, _UUID_REPLACED_SQL, "uuid", "gender", "birthdate", "creator"
    )


def reimport_persons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reinsert all non-voided site persons and upsert the person map to point to the latest copies.

    Return one row per map entry, including its previous target.
    """
    person_merge = _merge_and_publish(
        spark, data_dir, output_dir, "person", reimport_persons=True
    ).persons
    existing_copies = summarize_copies_by_origin(
        person_merge.table()
        .filter("source_id IS NULL")
        .withColumnRenamed("person_id", "id")
    )
    return (
        _mapped(person_merge, _UUID_REPLACED_SQL)
        .join(existing_copies, ["source_id", "site"], "left")
        .selectExpr(
            "site",
            "source_id",
            "target_id",
            "last_id AS previous_target_id",
            "coalesce(copies, 0) + int(added) AS copies",
            "uuid_replaced",
        )
    )


def merge_person_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate non-voided names for merged persons, replacing conflicting uuids."""
    columns = (
        "person_id",
        "uuid",
        _UUID_REPLACED_SQL,
        "preferred",
        "given_name",
        "family_name",
        "creator",
    )
    return _added(spark, data_dir, output_dir, "person_name", *columns)


def merge_person_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate non-voided addresses for merged persons. ``uuid_action`` records whether and why a uuid was replaced."""
    columns = (
        "person_id",
        "uuid",
        "uuid_action",
        "preferred",
        "address1",
        "city_village",
        "postal_code",
    )
    return _added(spark, data_dir, output_dir, "person_address", *columns)


def merge_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate active accounts, excluding built-in ones. Return one row per user map entry."""
    user_merge = _merge_and_publish(spark, data_dir, output_dir, "users").users
    return _mapped(user_merge, "person_id", "system_id", "username", "creator")


def merge_user_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate role grants for merged accounts. Return one row per grant in central after the merge."""
    merge = _merge_and_publish(spark, data_dir, output_dir, "users")
    grant_exprs = ("row_id AS user_id", f"explode({GRANTED_ROLES_EXPR}) AS role")
    merged_grants = merge.users.table().selectExpr(*grant_exprs, "true AS added")
    existing_grants = merge.central.stored("users").selectExpr(
        *grant_exprs, "false AS added"
    )
    return (
        merged_grants.union(existing_grants)
        .groupBy("user_id", "role")
        .agg(F.bool_and("added").alias("added"))
    )


def merge_providers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate active providers, with or without a person. Deduplicate by uuid, keeping the first row."""
    return _added(
        spark,
        data_dir,
        output_dir,
        "provider",
        "person_id",
        "name",
        "identifier",
        "creator",
        "uuid",
    )


def merge_provider_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate non-voided attributes for merged providers."""
    columns = ("provider_id", "attribute_type_id", "value_reference", "creator", "uuid")
    return _added(spark, data_dir, output_dir, "provider_attribute", *columns)


def merge_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate non-voided site patients using their merged person ids. Return one row per patient map entry."""
    return _mapped(
        _merge_and_publish(spark, data_dir, output_dir, "patient")["patient"],
        "creator",
        "allergy_status",
    )


def merge_patient_programs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate program enrolments for merged patients."""
    columns = (
        "patient_id",
        "program_id",
        "date_enrolled",
        "location_id",
        "creator",
        "uuid",
    )
    return _added(spark, data_dir, output_dir, "patient_program", *columns)


def merge_patient_identifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate identifiers for merged patients, remapping references to enrolments that were merged."""
    columns = (
        "patient_id",
        "patient_program_id",
        "identifier",
        "identifier_type",
        "creator",
        "uuid",
    )
    return _added(spark, data_dir, output_dir, "patient_identifier", *columns)


def merge_appointments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate appointments, remapping patient, provider and related appointment references."""
    foreign_keys = ("patient_id", "provider_id", "related_appointment_id")
    columns = ("start_date_time", "status", "date_honored", "creator", "uuid")
    return _added(
        spark, data_dir, output_dir, "patient_appointment", *foreign_keys, *columns
    )


def merge_appointment_providers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate appointment-provider associations, setting references to unmerged providers to null."""
    columns = ("appointment_id", "provider_id", "response", "creator", "uuid")
    return _added(spark, data_dir, output_dir, "appointment_provider", *columns)


def merge_appointment_audits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the audit trail for merged appointments."""
    columns = ("appointment_id", "status", "notes", "creator", "uuid")
    return _added(spark, data_dir, output_dir, "appointment_audit", *columns)


def merge_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate visits for merged patients, skipping uuids that already exist in central."""
    columns = (
        "patient_id",
        "date_started",
        "date_stopped",
        "location_id",
        "voided",
        "creator",
        "uuid",
    )
    return _added(spark, data_dir, output_dir, "visit", *columns)


def merge_visit_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate attributes for merged visits."""
    columns = ("visit_id", "attribute_type_id", "value_reference", "creator", "uuid")
    return _added(spark, data_dir, output_dir, "visit_attribute", *columns)


def merge_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate encounters for merged patients, setting references to unmerged visits to null."""
    columns = (
        "patient_id",
        "visit_id",
        "encounter_type",
        "encounter_datetime",
        "location_id",
        "creator",
        "uuid",
    )
    return _added(spark, data_dir, output_dir, "encounter", *columns)


def merge_encounter_providers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate encounter-provider associations, setting references to unmerged providers to null."""
    columns = ("encounter_id", "provider_id", "encounter_role_id", "creator", "uuid")
    return _added(spark, data_dir, output_dir, "encounter_provider", *columns)


def merge_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate orders, remapping patient, encounter and orderer references and preserving revision chains."""
    foreign_keys = (
        "patient_id",
        "encounter_id",
        "orderer",
        "previous_order_id",
        "order_group_id",
    )
    columns = ("concept_id", "order_number", "creator", "uuid")
    return _added(
        spark, data_dir, output_dir, "clinical_order", *foreign_keys, *columns
    )


def merge_drug_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill in missing prescription details on merged orders. Return one row per order that receives details."""
    merge = create_merge(spark, data_dir, "drug_order", output_dir)
    drug_orders = merge.orders.merged("drug_order").filter("drug_order IS NOT NULL")
    drug_orders = drug_orders.selectExpr("id AS order_id", "drug_order.*")
    merge.staging.publish(
        [merge.staging.write("drug_order", drug_orders, key=["order_id"])]
    )
    fields = (
        "drug_inventory_id",
        "dose",
        "quantity",
        "duration",
        "dosing_instructions",
    )
    return merge.orders.attached_details().selectExpr(
        "id AS order_id",
        "site",
        "source_id",
        *(f"drug_order.{field}" for field in fields),
    )


def merge_order_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate order groups, remapping patient, encounter, parent group and previous group references."""
    foreign_keys = (
        "patient_id",
        "encounter_id",
        "parent_order_group",
        "previous_order_group",
    )
    return _added(
        spark,
        data_dir,
        output_dir,
        "order_group",
        *foreign_keys,
        "order_set_id",
        "creator",
        "uuid",
    )


def merge_obs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate observations for merged patients, remapping their five foreign keys."""
    foreign_keys = (
        "person_id",
        "encounter_id",
        "order_id",
        "obs_group_id",
        "previous_version",
    )
    columns = (
        "concept_id",
        "obs_datetime",
        "value_numeric",
        "value_text",
        "creator",
        "uuid",
    )
    return _added(spark, data_dir, output_dir, "obs", *foreign_keys, *columns)


def merge_relationships(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate relationships in which both persons are merged patients."""
    columns = ("person_a", "person_b", "relationship_type", "creator", "uuid")
    return _added(spark, data_dir, output_dir, "relationship", *columns)


def merge_patient_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate contacts listed by merged patients, remapping each contact's own patient id and observation group."""
    columns = (
        "patient_related_to",
        "patient_id",
        "obs_group_id",
        "first_name",
        "last_name",
        "uuid",
    )
    return _added(spark, data_dir, output_dir, "patient_contact", *columns)


def merge_client_traces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate tracing attempts for merged contacts."""
    columns = ("client_id", "contact_type", "status", "encounter_date", "uuid")
    return _added(spark, data_dir, output_dir, "client_trace", *columns)


def merge_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate risk scores for merged patients, skipping scoring runs that already exist in central for the patient."""
    columns = (
        "patient_id",
        "source_system_uuid",
        "risk_score",
        "evaluation_date",
        "payload",
        "creator",
    )
    return _added(spark, data_dir, output_dir, "risk_score", *columns)


def merge_lab_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate lab manifests, skipping uuids that already exist in central."""
    columns = ("identifier", "status", "dispatch_date", "creator", "uuid")
    return _added(spark, data_dir, output_dir, "lab_manifest", *columns)


def merge_lab_manifest_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate samples for merged lab manifests, setting references to unmerged orders to null."""
    columns = ("manifest_id", "order_id", "sample_type", "payload", "result", "uuid")
    return _added(spark, data_dir, output_dir, "lab_manifest_order", *columns)


def merge_with_unique_keys(
    spark: SparkSession,
    data_dir: str,
    entity: str = "patient_identifier",
    unique_keys: UniqueKeys = IDENTIFIER_KEYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge into a table with multiple unique keys, skipping exactly the rows that sequential inserts would skip.

    Return one row per candidate. Skipped rows have a null ``target_id``; ``clash_key`` is the first unique key
    the row violated at insert time, and ``holder_id`` is the lowest id it conflicted with on that key.
    """
    merge = create_merge(
        spark, data_dir, entity, output_dir, unique_keys={entity: unique_keys}
    )
    skipped_df = (
        merge.staging.publish(merge.stage(entity))
        .read(skipped_report_name(entity))
        .drop("site_row")
    )
    inserted_df = merge[entity].table().filter("source_id IS NOT NULL")
    inserted_df = inserted_df.selectExpr(
        "source_site AS site",
        "source_id",
        f"{merge[entity].layout.id_column} AS target_id",
    )
    return union_all([inserted_df, skipped_df])


def merge_onto_key_holders(
    spark: SparkSession,
    data_dir: str,
    entity: str = "visit",
    unique_keys: UniqueKeys = VISIT_KEYS,
    child: str = "encounter",
    output_dir: str | None = None,
) -> DataFrame:
    """Merge rows that share a unique key into one record, so that children of skipped rows are not orphaned.

    Return one row per entry in the entity's id map. ``clash_key`` is the key that caused the row to be skipped,
    if any, and ``children`` is the number of merged ``child`` rows that reference its target.
    """
    foreign_keys = [link.column for link in RULES[child].links if link.parent == entity]
    if not foreign_keys:
        raise ValueError(f"{child} has no link to {entity}")
    merge = create_merge(
        spark,
        data_dir,
        entity,
        output_dir,
        unique_keys={entity: unique_keys},
        map_skipped=[entity],
    )
    parent_datasets, child_datasets = parallel_map(spark, merge.stage, [entity, child])
    skipped_df = merge.staging.publish([*parent_datasets, *child_datasets]).read(
        skipped_report_name(entity)
    )
    mappings = merge[entity].id_map().join(skipped_df, list(SOURCE_KEY), "left")
    child_counts = (
        merge[child]
        .table()
        .groupBy(foreign_keys[0])
        .agg(F.count("*").alias("children"))
    )
    mappings_with_counts = lookup_join(
        mappings.select(*SOURCE_KEY, "target_id", "clash_key"),
        child_counts,
        {"target_id": foreign_keys[0]},
    )
    return mappings_with_counts.fillna({"children": 0})


def relink_self_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap self-references to merged ids on existing and inserted rows. Return one row per link decision."""
    merge = create_merge(spark, data_dir, "self-links", output_dir)
    entity_merges = [merge[entity] for entity, rule in RULES.items() if rule.self_links]

    def write_links(entity_merge: EntityMerge) -> Dataset:
        links_df = entity_merge.merged(
            *entity_merge.rule.self_link_columns
        ).withColumnRenamed("id", entity_merge.layout.id_column)
        return merge.staging.write(
            f"self_links/{entity_merge.entity}",
            links_df,
            key=[entity_merge.layout.id_column],
        )

    def get_link_changes(entity_merge: EntityMerge) -> DataFrame:
        link_columns = entity_merge.rule.self_link_columns
        changes_df = get_self_link_changes(
            merge.central.rows(entity_merge.entity, *link_columns),
            entity_merge.link_decisions(),
            link_columns,
        )
        return changes_df.select(F.lit(entity_merge.entity).alias("entity"), "*")

    merge.staging.publish(parallel_map(spark, write_links, entity_merges))
    return union_all(map(get_link_changes, entity_merges))


def save_id_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all id maps for a merge with the same run timestamp, then read them back and return them."""
    merge = create_merge(spark, data_dir, "id-maps", output_dir)
    version = merge.staging.publish(
        parallel_map(spark, lambda entity: merge[entity].saved_map(), MAPPED_ENTITIES)
    )
    return PublishedCentral(version).id_maps().drop("merged_at")
