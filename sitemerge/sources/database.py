"""A storage-independent interface for reading clinic databases."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame

from sitemerge.operators.frames import drop_duplicates_by_key, union_all
from sitemerge.schema import TABLE_BY_ENTITY, Table


class Database(ABC):
    """One or more clinic databases, read by entity.

    Results contain ``site``, ``id`` and the requested columns, which may be SQL expressions.
    """

    @abstractmethod
    def stored(self, entity: str) -> DataFrame:
        """Return the entity's rows in their table's schema, including duplicates."""

    @abstractmethod
    def without_repeats(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows from this database that were delivered more than once."""

    @property
    def has_repeats(self) -> bool:
        """Whether the stored rows may contain duplicates."""
        return True

    def table_of(self, entity: str) -> Table:
        """Return the schema of ``stored``: the standard columns plus any extra columns."""
        return TABLE_BY_ENTITY[entity]

    def folded_persons(self) -> DataFrame | None:
        """Return the mapping from every previously deduplicated person to its surviving record, if any."""
        return None

    def delivered(
        self, entity: str, *columns: str, where: str | None = None
    ) -> DataFrame:
        """Return rows without deduplication, avoiding a shuffle when duplicates cannot affect the result.

        ``where`` may reference any stored column and is applied at the scan.
        """
        stored_df = self.stored(entity)
        filtered_df = stored_df.filter(where) if where else stored_df
        return filtered_df.selectExpr(
            "site", f"{TABLE_BY_ENTITY[entity].id_column} AS id", *columns
        )

    def rows(self, entity: str, *columns: str, where: str | None = None) -> DataFrame:
        """Return the deduplicated result of ``delivered``."""
        return self.without_repeats(self.delivered(entity, *columns, where=where))

    def taken_ids(self, entity: str) -> DataFrame:
        """Return a single-column DataFrame of the entity's ids. Only the maximum is guaranteed to be included."""
        return self.delivered(entity).select("id")

    def full_rows(self, entity: str) -> DataFrame:
        """Return the entity's deduplicated rows in their table's full schema."""
        stored_df = self.stored(entity)
        # The entity column is constant. Excluding it from the deduplication key lets a join on id reuse this shuffle.
        keyed_df = stored_df.withColumnsRenamed(
            {stored_df.columns[0]: "id", "entity": "_entity"}
        )
        return self.without_repeats(keyed_df).toDF(*stored_df.columns)

    def whole_table(self, table: Table) -> DataFrame:
        """Return the stored rows of all entities in a table."""
        return union_all(
            self.stored(entity)
            for entity in TABLE_BY_ENTITY
            if TABLE_BY_ENTITY[entity] is table
        )

    def delivered_together(self, entities: Iterable[str], *columns: str) -> DataFrame:
        """Union the ``delivered`` rows of multiple entities, tagged with an ``entity`` column."""
        return union_all(
            self.delivered(entity, f"'{entity}' AS entity", *columns)
            for entity in entities
        )


class CombinedDatabase(Database):
    """A union of databases with disjoint sites."""

    def __init__(self, *parts: Database) -> None:
        self._parts = parts

    def stored(self, entity: str) -> DataFrame:
        return union_all(database.stored(entity) for database in self._parts)

    def without_repeats(self, df: DataFrame) -> DataFrame:
        return drop_duplicates_by_key(
            df, [column for column in ("id", "site", "entity") if column in df.columns]
        )
