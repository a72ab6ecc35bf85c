"""Validation job: reconcile row counts between each site and central, in total and per patient."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.grading import grade_discrepancy, format_percent
from sitemerge.operators.frames import build_stack_expr, union_all
from sitemerge.operators.id_maps import build_latest_copy_map
from sitemerge.operators.id_sets import compute_partial_distinct_counts
from sitemerge.operators.lookup import semi_join
from sitemerge.operators.redirects import apply_redirects
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import run_parallel
from sitemerge.schema import OWNER_COLUMN_BY_ENTITY
from sitemerge.sources.database import Database
from sitemerge.sources.published import get_report_dataset_name
from sitemerge.sources.store import Store

LISTING_REPORT = get_report_dataset_name("validation_listing")
SUMMARY_REPORT = get_report_dataset_name("validation_summary")

# Entities compared by total count per site. Each row uses its own id as its owner.
TOTAL_COUNT_ENTITIES = ("person", "patient")

# Entities compared per patient, mapped to their table names in the reports.
TABLE_NAMES = {
    **{entity: entity for entity in OWNER_COLUMN_BY_ENTITY},
    "clinical_order": "orders",
}


@dataclass(frozen=True)
class ValidationReports:
    """The listing and summary reports written by a validation run."""

    listing: DataFrame
    summary: DataFrame


def run_validation(
    sites: Database,
    central: Database,
    store: Store,
    person_map: DataFrame | None = None,
) -> ValidationReports:
    """Compare the sites with central and publish the graded listing and its summary to ``store``.

    If ``person_map`` is not provided, it is built from the origin columns of central's persons. A person
    that was merged into another is compared with the surviving person's chart.
    """
    if person_map is None:
        person_map = build_person_map_from_origins(sites, central)
    person_map = apply_redirects(person_map, "target_id", central.folded_persons())
    findings = compare_counts(
        materialize(
            count_chart_rows(
                sites,
                central,
                person_map,
                [*TOTAL_COUNT_ENTITIES, *OWNER_COLUMN_BY_ENTITY],
            ),
            "chart-counts",
        )
    )
    staging = store.staging()
    datasets = run_parallel(
        store.spark,
        lambda: staging.write(
            LISTING_REPORT, findings.orderBy("table_name", "site", "notes")
        ),
        lambda: staging.write(
            SUMMARY_REPORT, summarize_findings(findings).orderBy("table_name", "site")
        ),
    )
    version = staging.publish(datasets)
    return ValidationReports(version.read(LISTING_REPORT), version.read(SUMMARY_REPORT))


def build_person_map_from_origins(sites: Database, central: Database) -> DataFrame:
    """Map each site person to the latest central person whose origin columns reference it."""
    return build_latest_copy_map(
        sites.rows("person"), central.delivered("person", "origin_site", "person_id2")
    )


def count_chart_rows(
    sites: Database, central: Database, person_map: DataFrame, entities: Iterable[str]
) -> DataFrame:
    """Return site and central row counts per ``site`` and ``owner``, including null owners.

    The result has a ``source_<entity>`` and a ``dest_<entity>`` column for each entity. Both sides are
    aggregated to one row per owner before joining, so one pair of joins covers all entities and
    large charts do not skew the joins.
    """
    entities = list(entities)

    def build_count_exprs(side: str) -> list[Column]:
        sum_template = "sum(if(entity = '{}' AND counted, distinct_rows, 0))"
        return [
            F.expr(sum_template.format(entity)).alias(f"{side}_{entity}")
            for entity in entities
        ]

    source_counts = _count_partial_by_owner(
        sites, entities, totals_count="voided = 0"
    ).groupBy("owner", "site")
    source_counts = source_counts.agg(
        *build_count_exprs("source"),
        F.bool_or(F.col("entity") == "person").alias("is_person"),
    )
    dest_counts = _count_partial_by_owner(
        central, entities, totals_count="true"
    ).groupBy(F.col("owner").alias("target_id"))
    dest_counts = dest_counts.agg(*build_count_exprs("dest"))
    mapped_counts = person_map.selectExpr(
        "source_id AS owner", "site", "target_id"
    ).join(dest_counts, "target_id")
    return source_counts.join(mapped_counts, ["owner", "site"], "left").fillna(
        {f"dest_{entity}": 0 for entity in entities}
    )


def _count_partial_by_owner(
    database: Database, entities: Iterable[str], totals_count: str
) -> DataFrame:
    """Return partial counts by owner. If duplicates are impossible, each row counts as 1 and only sums are shuffled."""
    entity_dfs = [
        database.delivered(
            entity,
            f"'{entity}' AS entity",
            f"{OWNER_COLUMN_BY_ENTITY.get(entity, f'{entity}_id')} AS owner",
            f"{totals_count if entity in TOTAL_COUNT_ENTITIES else 'true'} AS counted",
        )
        for entity in entities
    ]
    df = union_all(entity_dfs)
    return (
        compute_partial_distinct_counts(df)
        if database.has_repeats
        else df.withColumn("distinct_rows", F.lit(1))
    )


def compare_counts(counts: DataFrame) -> DataFrame:
    """Return graded findings: totals for each site that has persons, plus all per-patient count mismatches."""
    sum_exprs = [
        F.sum(f"{side}_{entity}").alias(f"{side}_{entity}")
        for entity in TOTAL_COUNT_ENTITIES
        for side in ("source", "dest")
    ]
    totals = (
        counts.groupBy("site")
        .agg(F.bool_or("is_person").alias("has_persons"), *sum_exprs)
        .filter("has_persons")
    )
    totals = _unpivot_counts(totals, TOTAL_COUNT_ENTITIES).withColumn(
        "notes", F.format_string("Total %s records", "table_name")
    )
    mismatches = _unpivot_counts(counts, OWNER_COLUMN_BY_ENTITY, "owner").filter(
        "source_count > 0 AND source_count != dest_count"
    )
    mismatches = mismatches.withColumn(
        "notes", F.expr("'For ' || grouping_column || ': ' || string(owner)")
    ).drop("owner")
    discrepancy = F.col("dest_count") - F.col("source_count")
    return totals.unionByName(mismatches).select(
        "site",
        "table_name",
        "grouping_column",
        "source_count",
        "dest_count",
        discrepancy.alias("discrepancy"),
        "notes",
        grade_discrepancy(discrepancy).alias("status"),
    )


def _unpivot_counts(
    counts: DataFrame, entities: Iterable[str], *id_columns: str
) -> DataFrame:
    stack_rows = []
    for entity in entities:
        grouping_expr = (
            f"'{OWNER_COLUMN_BY_ENTITY[entity]}'"
            if entity in OWNER_COLUMN_BY_ENTITY
            else "string(NULL)"
        )
        stack_rows.append(
            (
                f"'{TABLE_NAMES.get(entity, entity)}'",
                grouping_expr,
                f"source_{entity}",
                f"dest_{entity}",
            )
        )
    output_columns = ("table_name", "grouping_column", "source_count", "dest_count")
    return counts.selectExpr(
        "site", *id_columns, build_stack_expr(output_columns, stack_rows)
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Aggregate the findings by site and table.

    Findings exclude patients with matching counts, so the rate for a per-patient table covers only
    patients with discrepancies. Use ``compute_migration_rates`` to cover all patients.
    """
    totals = findings.groupBy("site", "table_name").agg(
        F.sum("source_count").alias("total_source"),
        F.sum("dest_count").alias("total_dest"),
        F.sum("discrepancy").alias("total_discrepancy"),
        F.count("*").alias("discrepancy_cases"),
    )
    return totals.withColumn(
        "migration_rate", format_percent(F.col("total_dest"), F.col("total_source"))
    )


def compute_migration_rates(sites: Database, central: Database) -> DataFrame:
    """Measure migration completeness per site and table, by counts over all patients and by row-level uuid matches."""
    counts = count_chart_rows(
        sites,
        central,
        build_person_map_from_origins(sites, central),
        OWNER_COLUMN_BY_ENTITY,
    )
    chart_counts = _unpivot_counts(counts, OWNER_COLUMN_BY_ENTITY).filter(
        "source_count > 0"
    )
    site_uuids, central_uuids = (
        database.delivered_together(OWNER_COLUMN_BY_ENTITY, "uuid")
        for database in (sites, central)
    )
    match_counts = compute_partial_distinct_counts(
        semi_join(site_uuids, central_uuids, ["uuid", "entity"]).drop("uuid")
    )
    match_counts = match_counts.withColumnRenamed("entity", "table_name").replace(
        TABLE_NAMES, subset="table_name"
    )
    totals = (
        union_all([chart_counts, match_counts])
        .groupBy("site", "table_name")
        .agg(
            F.count("source_count").alias("patients"),
            F.count_if(F.col("source_count") == F.col("dest_count")).alias(
                "matching_patients"
            ),
            F.sum("source_count").alias("total_source"),
            F.sum("dest_count").alias("total_dest"),
            F.zeroifnull(F.sum("distinct_rows")).alias("found_by_uuid"),
        )
    )
    return totals.withColumn(
        "migration_rate", 100.0 * F.col("total_dest") / F.col("total_source")
    )
