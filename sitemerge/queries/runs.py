"""End-to-end merge and validation jobs."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemerge.audits.backlog import summarize_chart_backlog
from sitemerge.audits.origins import identity_clusters
from sitemerge.audits.orphans import orphan_counts
from sitemerge.functions.collation import Collation
from sitemerge.operators.conflicts import UUID_KEPT
from sitemerge.operators.frames import build_stack_expr, union_all
from sitemerge.plans.census import NESTED, census, growth
from sitemerge.plans.changes import publish_changes
from sitemerge.plans.contents import validate_contents
from sitemerge.plans.monthly import MergeStopped, run_merge
from sitemerge.plans.sections import SECTIONS
from sitemerge.plans.unification import (
    MOVED_REFERENCES,
    person_references,
    unify_merged,
    unify_persons,
)
from sitemerge.plans.validation import (
    ValidationReports,
    compute_migration_rates,
    run_validation,
)
from sitemerge.queries.workspace import get_output_store
from sitemerge.runtime.threads import run_parallel
from sitemerge.schema import ENTITIES, TABLE_BY_ENTITY, get_entity_columns
from sitemerge.sources.extracts import Extract
from sitemerge.sources.published import read_table, table_name
from sitemerge.sources.store import Store


def monthly_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge every site into central and publish it. Return before and after row counts per entity."""
    result = run_merge(
        spark, data_dir, get_output_store(spark, "monthly", output_dir).root
    )
    return growth(result.sites, result.before, result.after)


def merge_sites_in_turn(
    spark: SparkSession,
    data_dir: str,
    first_site: str = "site_01",
    output_dir: str | None = None,
) -> DataFrame:
    """Merge ``first_site``, then merge the other sites into the published result. Return one row per run and entity.

    The id maps of both runs are retained in the output; use ``read_all_id_maps`` to read them.
    """
    output_root = get_output_store(spark, "in-turn", output_dir).root
    first_run = run_merge(spark, data_dir, output_root, sites=[first_site])
    second_run = run_merge(spark, data_dir, output_root, skip_sites=[first_site])
    counts_df = census(
        {
            "given": first_run.before,
            "first": first_run.after,
            "second": second_run.after,
        },
        ENTITIES,
    )
    stack_rows = [
        (1, "entity", "first_rows - given_rows", "first_rows", "first_largest_id"),
        (2, "entity", "second_rows - first_rows", "second_rows", "second_largest_id"),
    ]
    return counts_df.selectExpr(
        build_stack_expr(
            ("run", "entity", "added", "central_rows", "largest_id"), stack_rows
        )
    )


def merge_rerun(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check idempotency by merging the same sites twice. The second run inserts only rows the merge cannot match."""
    output_root = get_output_store(spark, "rerun", output_dir).root
    first_run = run_merge(spark, data_dir, output_root)
    second_run = run_merge(spark, data_dir, output_root)
    return census(
        {
            "given": first_run.before,
            "first": first_run.after,
            "second": second_run.after,
        }
    ).selectExpr(
        "entity",
        "first_rows - given_rows AS added_first",
        "second_rows - first_rows AS added_second",
        "second_rows AS central_after",
    )


def merge_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_after: str = "encounter",
    output_dir: str | None = None,
) -> DataFrame:
    """Test failure recovery by stopping a merge mid-section and resuming it.

    Return one row per section, with the attempt that published it and the number of rows inserted.
    """
    output_root = get_output_store(spark, "restart", output_dir).root
    with suppress(MergeStopped):
        run_merge(spark, data_dir, output_root, stop_after=stop_after)
    result = run_merge(spark, data_dir, output_root)

    section_structs = []
    for position, section in enumerate(SECTIONS.values(), start=1):
        nested_entities = [
            entity
            for entity, (parent, _) in NESTED.items()
            if parent in section.entities
        ]
        rows_added = F.when(
            F.col("entity").isin([*section.entities, *nested_entities]),
            F.col("after_rows") - F.col("before_rows"),
        )
        section_structs.append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(section.name).alias("section"),
                F.lit(result.record.sections[section.name]).alias("published_by_run"),
                rows_added.otherwise(0).alias("added"),
            )
        )
    return (
        census({"before": result.before, "after": result.after})
        .select(F.inline(F.array(*section_structs)))
        .groupBy("position", "section", "published_by_run")
        .agg(F.sum("added").alias("rows_added"))
    )


def merge_backlog(
    spark: SparkSession,
    data_dir: str,
    cut_off: str = "2024-12-01 02:00",
    output_dir: str | None = None,
) -> DataFrame:
    """Merge rows created before ``cut_off``, then count the chart rows pending for the next merge, per site."""
    output_root = get_output_store(spark, "monthly", output_dir).root
    result = run_merge(
        spark, data_dir, output_root, created_before=datetime.fromisoformat(cut_off)
    )
    return summarize_chart_backlog(
        Extract(spark, data_dir).sites(), result.after.version
    )


def merge_under_collation(
    spark: SparkSession,
    data_dir: str,
    collation: str = "loose",
    output_dir: str | None = None,
) -> DataFrame:
    """Merge using ``collation`` (by default ignoring case and trailing spaces). Return the inserted rows as published.

    ``parent_id`` is the row's visit or encounter id, and ``role_count`` is the number of roles a user has.
    """
    store = get_output_store(spark, "monthly", output_dir)
    version = run_merge(
        spark, data_dir, store.root, collation=Collation[collation.upper()]
    ).after.version

    def get_inserted_rows(entity: str) -> DataFrame:
        df = read_table(store, version.dataset(table_name(entity)))
        entity_columns = get_entity_columns(entity)

        def resolve_column(*candidates: str) -> str:
            return next(
                (column for column in candidates if column in entity_columns),
                "bigint(NULL)",
            )

        return df.filter("source_id IS NOT NULL").selectExpr(
            f"'{entity}' AS entity",
            "source_site AS site",
            "source_id",
            f"{TABLE_BY_ENTITY[entity].id_column} AS target_id",
            (
                f"uuid_action != '{UUID_KEPT}'"
                if "uuid_action" in df.columns
                else "false"
            )
            + " AS uuid_replaced",
            f"{resolve_column('location_id')} AS location_id",
            f"{resolve_column('visit_id', 'encounter_id')} AS parent_id",
            f"bigint({'coalesce(array_size(array_compact(roles)), 0)' if 'roles' in entity_columns else 'NULL'}) AS role_count",
        )

    return union_all(map(get_inserted_rows, ENTITIES))


def _validate_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ValidationReports:
    extract = Extract(spark, data_dir)
    return run_validation(
        extract.sites(),
        extract.central(),
        get_output_store(spark, "validation", output_dir),
    )


def validate_central(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile sites with central without merging. Return two totals per site and patients with count mismatches."""
    return _validate_extract(spark, data_dir, output_dir).listing


def validation_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return validation results aggregated by site and table, with the migration rate."""
    return _validate_extract(spark, data_dir, output_dir).summary


def merge_then_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full monthly pipeline: merge, then validate the published tables using the saved person id map."""
    store = get_output_store(spark, "monthly", output_dir)
    result = run_merge(spark, data_dir, store.root)
    return run_validation(
        result.sites, result.after, store, result.after.id_map("person")
    ).listing


def validate_by_content(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge, then list every clinical record that is missing, extra or different in its patient's central chart.

    The differences are published by entity and site in the ``contents`` subfolder of the output.
    """
    output_root = get_output_store(spark, "monthly", output_dir).root
    result = run_merge(spark, data_dir, output_root)
    return validate_contents(
        result.sites, result.after, Store(spark, f"{output_root}/contents")
    )


def validate_unified_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge and deduplicate persons, then compare each individual's central chart with their combined site charts.

    The result has the same format as ``validate_by_content`` and identifies an individual by their first site and
    id. A transferred record is checked once, and is reported missing only if absent from the surviving chart.
    """
    output_root = get_output_store(spark, "monthly", output_dir).root
    result = run_merge(spark, data_dir, output_root)
    return validate_contents(
        result.sites, unify_merged(result), Store(spark, f"{output_root}/contents")
    )


def merge_then_check_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge, then count orphaned references in the published database per table and foreign key.

    The merge does not enforce foreign keys on write; this reports the resulting violations.
    """
    central = run_merge(
        spark, data_dir, get_output_store(spark, "monthly", output_dir).root
    ).after
    return orphan_counts(central, Extract(spark, data_dir).facilities()).drop("site")


def central_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge, then list every central row that the merge inserted or updated, with the columns that changed.

    The old and new values are published by entity in the ``changes`` subfolder of the output.
    """
    output_root = get_output_store(spark, "monthly", output_dir).root
    result = run_merge(spark, data_dir, output_root)
    return publish_changes(
        result.before, result.after, Store(spark, f"{output_root}/changes")
    )


def unify_duplicate_persons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge, then deduplicate persons. Return one row per reference remapped to a surviving person record."""
    result, clusters_df = run_parallel(
        spark,
        lambda: run_merge(
            spark, data_dir, get_output_store(spark, "monthly", output_dir).root
        ),
        lambda: identity_clusters(Extract(spark, data_dir).everything()),
    )
    remapped_df = unify_persons(result.after, clusters_df).read(MOVED_REFERENCES)
    return remapped_df.select("entity", "row_id", "column_name", "old_id", "new_id")


def merge_after_unify(
    spark: SparkSession,
    data_dir: str,
    cut_off: str = "2024-01-01 02:00",
    output_dir: str | None = None,
) -> DataFrame:
    """Merge and deduplicate persons twice: first for rows created before ``cut_off``, then for all rows.

    Earlier deduplication is preserved. Return one row per person reference in the rows inserted by the second
    merge, with its final value, and one row per duplicate person from any run, with its final survivor id.
    """
    output_root = get_output_store(spark, "monthly", output_dir).root
    unify_merged(
        run_merge(
            spark, data_dir, output_root, created_before=datetime.fromisoformat(cut_off)
        )
    )
    central = unify_merged(run_merge(spark, data_dir, output_root))
    survivors_df = central.folded_persons().selectExpr(
        "'person'", "old_id", "'survivor'", "new_id"
    )
    return person_references(central).filter("new").drop("new").union(survivors_df)


def true_migration_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's migration rate over all patients, not just those with mismatches."""
    extract = Extract(spark, data_dir)
    return compute_migration_rates(extract.sites(), extract.central())
