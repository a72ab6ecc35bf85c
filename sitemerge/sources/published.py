"""Read and write the central database published by a merge."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.uuids import unpack_uuids
from sitemerge.operators.crowds import SkewProfile, repartition_with_skew
from sitemerge.operators.frames import union_all
from sitemerge.operators.id_sets import split_by_hash_ranges
from sitemerge.operators.layout import align_to_schema
from sitemerge.schema import SOURCE_COLUMNS, TABLE_BY_ENTITY, Table
from sitemerge.sources.database import Database
from sitemerge.sources.store import Dataset, DataFrameTransform, Staging, Store, Version

ID_MAP_COLUMNS = (
    "site",
    "source_id",
    "target_id",
    "source_uuid",
    "merge_status",
    "merged_at",
)

DEDUPLICATED_PERSONS_DATASET = "tracking/folded_persons"

_ID_MAP_PREFIX = "id_maps/entity="
_CLUSTERED_BY_KEY = "clustered_by"


def table_name(entity: str) -> str:
    return f"tables/{entity}"


def id_map_name(entity: str) -> str:
    return f"{_ID_MAP_PREFIX}{entity}"


def get_report_dataset_name(report_name: str) -> str:
    return f"reports/{report_name}"


def stage_table(
    staging: Staging,
    entity: str,
    df: DataFrame,
    split_condition: str | None = None,
    clustering: SkewProfile | None = None,
) -> Dataset:
    """Stage an entity's central table. It can be published only if its ids are unique.

    Rows matching ``split_condition`` go to separate files, so updating them does not rewrite other rows.
    For the same reason, ``clustering`` co-locates rows with the same key in one file, even after updates.
    Packed UUIDs are accepted and stored as strings.
    """
    name = table_name(entity)
    id_column = TABLE_BY_ENTITY[entity].id_column
    sort_columns = ()
    metadata = {}
    if clustering:
        df = repartition_with_skew(df, clustering, id_column)
        sort_columns = (clustering.column, id_column)
        metadata = {_CLUSTERED_BY_KEY: clustering.column}
    if "uuid" in TABLE_BY_ENTITY[entity].columns:
        df = unpack_uuids(df)
    dataset = (
        staging.write_apart(name, df, split_condition, [id_column], sort_columns)
        if split_condition
        else staging.write(name, df, [id_column])
    )
    return replace(dataset, notes=metadata)


def rewrite_table(
    staging: Staging,
    dataset: Dataset,
    row_filter: DataFrameTransform,
    transform: DataFrameTransform,
) -> Dataset:
    """Apply ``Staging.rewrite`` to a merged table, keeping lineage only for rows from its latest merge."""

    def transform_and_clear_lineage(df: DataFrame) -> DataFrame:
        null_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in df.dtypes
            if name in SOURCE_COLUMNS
        }
        return transform(df).withColumns(null_columns)

    previous, latest = dataset.split_last()
    previous = previous and staging.rewrite(
        previous, row_filter, transform_and_clear_lineage
    )
    return staging.rewrite(latest, row_filter, transform).after(previous)


def update_table(staging: Staging, dataset: Dataset, updates_df: DataFrame) -> Dataset:
    """Update a merged table with the column values in ``updates_df``, matching rows by ``id``.

    Only matched rows are shuffled or, in a clustered table, their source and destination clusters. The remaining
    rows in the affected files are copied without a shuffle.
    """
    (id_column,), update_columns = dataset.key, [
        column for column in updates_df.columns if column != "id"
    ]
    new_values_df = updates_df.select(
        F.col("id").alias("_id"), F.struct(*update_columns).alias("_new")
    )
    join_condition = F.col(id_column) == F.col("_id")
    update_exprs = {
        column: F.expr(f"if(_new IS NULL, {column}, _new.{column})")
        for column in update_columns
    }
    cluster_column = dataset.notes.get(_CLUSTERED_BY_KEY)

    def filter_matched_rows(df: DataFrame) -> DataFrame:
        return df.join(new_values_df, join_condition, "left_semi")

    def get_affected_keys(df: DataFrame) -> DataFrame:
        if not cluster_column:
            return updates_df.select(F.col("id").alias(id_column))
        old_keys_df = filter_matched_rows(df).select(cluster_column)
        return (
            old_keys_df.union(updates_df.select(cluster_column))
            if cluster_column in update_columns
            else old_keys_df
        )

    def apply_updates(df: DataFrame) -> DataFrame:
        split_column = cluster_column or id_column
        affected_keys_df = get_affected_keys(df).select(
            F.col(split_column).cast(df.schema[split_column].dataType)
        )
        candidate_df, unaffected_df = split_by_hash_ranges(
            df, affected_keys_df, split_column
        )
        updated_df = (
            candidate_df.join(new_values_df, join_condition, "left")
            .withColumns(update_exprs)
            .drop(*new_values_df.columns)
        )
        if cluster_column:
            return repartition_with_skew(
                updated_df, SkewProfile.of(df, cluster_column), id_column
            ).union(unaffected_df)
        return updated_df.union(unaffected_df).coalesce(len(df.inputFiles()))

    return rewrite_table(staging, dataset, filter_matched_rows, apply_updates)


def read_table(store: Store, dataset: Dataset) -> DataFrame:
    """Read a merged table, with lineage columns populated only for rows inserted by its latest merge."""
    previous, latest = dataset.split_last()
    previous_dfs = [store.read(previous).drop(*SOURCE_COLUMNS)] if previous else []
    return union_all([store.read(latest), *previous_dfs])


class PublishedCentral(Database):
    """A snapshot of the central database at a published version.

    Until the first merge has published all its sections, some entities exist only in the
    extract. Pass the extract's database as ``given`` to use it as a fallback for those entities.
    """

    def __init__(self, version: Version, given: Database | None = None) -> None:
        self.version = version
        is_complete = all(
            table_name(entity) in version.datasets for entity in TABLE_BY_ENTITY
        )
        self._given = None if is_complete else given
        self._tables: dict[str, DataFrame] = {}

    def stored(self, entity: str) -> DataFrame:
        if self._given and table_name(entity) not in self.version.datasets:
            return self._given.stored(entity)
        if entity not in self._tables:
            df = self.version.read(table_name(entity)).drop(*SOURCE_COLUMNS)
            self._tables[entity] = align_to_schema(
                df, _with_stored_columns(TABLE_BY_ENTITY[entity], df)
            )
        return self._tables[entity]

    def table_of(self, entity: str) -> Table:
        return _with_stored_columns(TABLE_BY_ENTITY[entity], self.stored(entity))

    def delivered_together(self, entities: Iterable[str], *columns: str) -> DataFrame:
        """Union the entities' rows, scanning those with the same table and schema together to reduce task and metric overhead."""
        entity_groups: dict[tuple[str, str | None], list[str]] = {}
        for entity in entities:
            dataset = self.version.datasets.get(table_name(entity))
            schema = dataset and dataset.schema.replace(" NOT NULL", "")
            entity_groups.setdefault((TABLE_BY_ENTITY[entity].name, schema), []).append(
                entity
            )
        dfs = []
        for (_, schema), group in entity_groups.items():
            if schema is None or len(group) == 1:
                dfs.append(super().delivered_together(group, *columns))
                continue
            table = TABLE_BY_ENTITY[group[0]]
            datasets = (self.version.dataset(table_name(entity)) for entity in group)
            df = self.version.store.read(reduce(Dataset.after, datasets)).drop(
                *SOURCE_COLUMNS
            )
            df = align_to_schema(df, _with_stored_columns(table, df))
            dfs.append(
                df.selectExpr("site", f"{table.id_column} AS id", "entity", *columns)
            )
        return union_all(dfs)

    def taken_ids(self, entity: str) -> DataFrame:
        """Return the maximum id recorded at publish time, when available, to avoid a table scan."""
        dataset = self.version.datasets.get(table_name(entity))
        if dataset is None or dataset.unchecked:
            return super().taken_ids(entity)
        return self.version.store.spark.range(1, numPartitions=1).withColumn(
            "id", F.lit(dataset.largest_id).cast("long")
        )

    def folded_persons(self) -> DataFrame | None:
        return (
            self.version.read(DEDUPLICATED_PERSONS_DATASET)
            if DEDUPLICATED_PERSONS_DATASET in self.version.datasets
            else None
        )

    @property
    def has_repeats(self) -> bool:
        return self._given is not None

    def without_repeats(self, df: DataFrame) -> DataFrame:
        """Deduplicate only when a fallback is in use. Published tables have validated unique ids and need no shuffle."""
        return self._given.without_repeats(df) if self._given else df

    def merged(
        self, columns_by_entity: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Return the requested columns per entity, with the source site and id of rows inserted by the latest merge."""
        return {
            entity: read_table(
                self.version.store, self.version.dataset(table_name(entity))
            ).selectExpr(
                f"{TABLE_BY_ENTITY[entity].id_column} AS id",
                *columns,
                "source_site",
                "source_id",
            )
            for entity, columns in columns_by_entity.items()
        }

    def id_map(self, entity: str) -> DataFrame:
        """Return the id map from the latest run that merged the entity. Earlier maps remain in earlier versions."""
        return self.version.read(id_map_name(entity)).select(*ID_MAP_COLUMNS)

    def id_maps(self) -> DataFrame:
        """Union all saved id maps, tagged with an ``entity`` column."""
        entities = [
            name.removeprefix(_ID_MAP_PREFIX)
            for name in self.version.datasets
            if name.startswith(_ID_MAP_PREFIX)
        ]
        return union_all(
            self.id_map(entity).select(F.lit(entity).alias("entity"), "*")
            for entity in entities
        )

    def report(self, report_name: str) -> DataFrame:
        return self.version.read(get_report_dataset_name(report_name))


def _with_stored_columns(table: Table, df: DataFrame) -> Table:
    extra_columns = {
        name: dtype for name, dtype in df.dtypes if name not in table.columns
    }
    return Table(table.name, {**table.columns, **extra_columns})
