"""Build the change feed: a row-level diff between two snapshots of central."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.frames import union_all
from sitemerge.operators.layout import align_to_schema
from sitemerge.runtime.threads import parallel_map
from sitemerge.schema import ENTITIES, TABLE_BY_ENTITY, Table, get_entity_columns
from sitemerge.sources.database import Database
from sitemerge.sources.published import PublishedCentral, table_name
from sitemerge.sources.store import Dataset, Store, Version


def change_feed_name(entity: str) -> str:
    return f"changes/{entity}"


def get_changed_rows(old_db: Database, new_db: Database, entity: str) -> DataFrame:
    """Return an entity's changed rows: ``row_id``, ``change_type``, ``changed_columns``, ``old`` and ``new``.

    The change type is 'inserted', 'deleted' or 'updated'. Only updates have ``changed_columns``, a sorted,
    comma-separated list. Comparison is null-safe and NaN equals NaN. Roles are compared as a set. An extra
    column missing from one snapshot is treated as null there.

    Rows above the old snapshot's maximum id, such as those assigned ids by a merge, are inserts and skip the join.
    """
    base_table = TABLE_BY_ENTITY[entity]
    table = Table(
        base_table.name,
        {**old_db.table_of(entity).columns, **new_db.table_of(entity).columns},
    )
    columns = [
        *get_entity_columns(entity),
        *(name for name in table.columns if name not in base_table.columns),
    ]

    def read_snapshot(database: Database, name: str) -> DataFrame:
        rows = align_to_schema(database.full_rows(entity), table).select(
            F.struct("*").alias("row")
        )
        values = F.struct(*(rows["row"][column].alias(column) for column in columns))
        return rows.select(
            rows["row"][table.id_column].alias("row_id"), values.alias(name)
        )

    column_diffs = (
        F.when(
            ~_to_comparable_column("old", name, table).eqNullSafe(
                _to_comparable_column("new", name, table)
            ),
            name,
        )
        for name in sorted(columns)
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    changed_columns = F.when(change_type == "updated", F.concat_ws(",", *column_diffs))
    new_rows = read_snapshot(new_db, "new")
    max_old_id = old_db.taken_ids(entity).agg(F.max("id")).first()[0]
    is_above_max = F.coalesce(F.col("row_id") > F.lit(max_old_id), F.lit(False))
    joined = union_all(
        [
            read_snapshot(old_db, "old").join(
                new_rows.filter(~is_above_max), "row_id", "full"
            ),
            new_rows.filter(is_above_max),
        ]
    )
    changes = joined.select(
        "row_id",
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
        "old",
        "new",
    )
    return changes.filter("NOT changed_columns <=> ''")


def _to_comparable_column(side: str, name: str, table: Table) -> Column:
    value = F.col(side)[name]
    if name == "roles":
        return F.array_sort(
            F.array_distinct(F.array_compact(F.coalesce(value, F.array())))
        )
    return F.to_json(value) if "map<" in table.columns[name] else value


def publish_changes(old_db: Database, new_db: Database, output: Store) -> DataFrame:
    """Publish ``get_changed_rows`` for each entity as ``changes/<entity>``; return their union without row values."""
    staging = output.staging()

    def write_changes(entity: str) -> Dataset:
        return staging.write(
            change_feed_name(entity), get_changed_rows(old_db, new_db, entity)
        )

    feed = staging.publish(parallel_map(output.spark, write_changes, ENTITIES))
    return union_all(
        feed.read(change_feed_name(entity)).select(
            F.lit(entity).alias("entity"), "row_id", "change_type", "changed_columns"
        )
        for entity in ENTITIES
    )


def publish_changes_between(older: Version, newer: Version, output: Store) -> DataFrame:
    """Run ``publish_changes`` on any two published versions. A table missing from a version is treated as empty.

    Files shared by both versions are identical and not read, so cost scales with the data written between them.
    """
    return publish_changes(
        _exclude_shared_files(older, newer), _exclude_shared_files(newer, older), output
    )


def _exclude_shared_files(version: Version, other: Version) -> Database:
    def get_unshared_dataset(entity: str) -> Dataset:
        name = table_name(entity)
        table = version.datasets.get(
            name, Dataset(name, [], TABLE_BY_ENTITY[entity].ddl)
        )
        if other.store.root != version.store.root or name not in other.datasets:
            return table
        shared_files = other.store.files(other.datasets[name])
        return replace(table, superseded=[*table.superseded, *shared_files]).only(
            table.folders
        )

    return PublishedCentral(
        replace(
            version,
            datasets={
                table_name(entity): get_unshared_dataset(entity) for entity in ENTITIES
            },
        )
    )
