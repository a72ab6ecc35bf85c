"""Parquet extracts: a directory with one ``<table>.parquet`` per table, covering all databases."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemerge.operators.frames import drop_duplicates_by_key, union_all
from sitemerge.operators.layout import require_columns
from sitemerge.runtime import files
from sitemerge.runtime.threads import parallel_map, once
from sitemerge.schema import (
    CENTRAL,
    FACILITY,
    TABLE_BY_ENTITY,
    TABLES,
    ExtraColumns,
    Layout,
    Table,
    quoted,
)
from sitemerge.sources.database import Database
from sitemerge.sources.footers import (
    FileSchema,
    layouts_by_driver,
    read_schemas_on_executors,
)
from sitemerge.sources.store import Store

EXTRA_COLUMNS_FILE = "extra_columns.json"

# Up to this many files, reading a table's footers on the driver is faster than starting a Spark job.
DRIVER_SCHEMA_CHECK_MAX_FILES = 32


def load_schema_layout(spark: SparkSession, folder: str) -> Layout:
    """Return the standard schemas, extended by the directory's ``extra_columns.json`` if it exists."""
    if EXTRA_COLUMNS_FILE not in files.list_names(
        spark, f"{folder}/{EXTRA_COLUMNS_FILE}"
    ):
        return Layout()
    return Layout(json.loads(files.read_text(spark, f"{folder}/{EXTRA_COLUMNS_FILE}")))


class _ExtractTable:
    """An extract table whose files are listed and validated on first read."""

    def __init__(self, extract: Extract, table: Table, paths: Sequence[str]) -> None:
        self._extract = extract
        self._spark = extract.spark
        self._table = table
        self.paths = paths

    @once
    def _scan(self) -> DataFrame:
        return self._spark.read.schema(self._table.ddl).parquet(
            *map(files.literal, self.paths)
        )

    @once
    def uris(self) -> list[str]:
        return self._scan().inputFiles()

    def has_many_files(self) -> bool:
        return (
            all(files.exists(self._spark, path) for path in self.paths)
            and len(self.uris()) > DRIVER_SCHEMA_CHECK_MAX_FILES
        )

    @once
    def rows(self) -> DataFrame:
        spark, table = self._spark, self._table
        # Partition discovery can add columns. Loaded dumps are partitioned by site, even for facilities.
        require_columns(
            [name for name in self._scan().columns if name != "site"],
            table,
            optional=["site"],
        )
        is_large = len(self.uris()) > DRIVER_SCHEMA_CHECK_MAX_FILES
        for file_schema in (
            self._extract.large_layouts()[table.name]
            if is_large
            else layouts_by_driver(spark, self.uris())
        ):
            file_schema.require(spark, table)
        return self._scan().selectExpr(*map(quoted, table.columns))


class Extract:
    """An extract directory, or a store of published tables such as loaded dumps.

    Every file of a table must have exactly the declared columns, or reading the table raises LayoutMismatch.
    These are the standard columns plus ``extra_columns``, which defaults to the contents of the directory's
    ``extra_columns.json``. Only the person origin columns may be missing, in which case they are read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        extra_columns: ExtraColumns | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.layout = (
            load_schema_layout(spark, self.folder)
            if extra_columns is None
            else Layout(extra_columns)
        )
        published_datasets = Store(spark, self.folder).latest().datasets
        self._tables = {}
        for table in (*TABLES.values(), FACILITY):
            subpaths = (
                published_datasets[table.file_name].folders
                if table.file_name in published_datasets
                else [table.file_name]
            )
            paths = [f"{self.folder}/{subpath}" for subpath in subpaths]
            self._tables[table.name] = _ExtractTable(
                self, self.layout.widen(table), paths
            )

    def table(self, table: Table) -> DataFrame:
        """Return all rows of a table. The file listing is cached, so every step reads the same files."""
        return self._tables[table.name].rows()

    def check(self, table_names: Iterable[str] | None = None) -> None:
        """Eagerly validate the schemas of the given tables (all by default) in parallel."""
        parallel_map(
            self.spark,
            lambda name: self._tables[name].rows(),
            table_names or self._tables,
        )

    @once
    def large_layouts(self) -> dict[str, list[FileSchema]]:
        """Return the file schemas of all tables with many files, fetched in one batch when the first is read."""
        size_flags = parallel_map(
            self.spark, _ExtractTable.has_many_files, self._tables.values()
        )
        uris_by_table = {
            name: self._tables[name].uris()
            for name, is_large in zip(self._tables, size_flags)
            if is_large
        }
        return read_schemas_on_executors(self.spark, uris_by_table)

    def digest(self) -> str:
        """Return a fingerprint that changes whenever a table file is added, removed or rewritten."""
        paths = [
            files.literal(path)
            for table in self._tables.values()
            for path in table.paths
        ]
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        file_count, checksum = files_df.selectExpr(
            "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()
        return f"{file_count}-{checksum}"

    def facilities(self) -> DataFrame:
        return self.table(FACILITY)

    def central(self) -> Database:
        return _FilteredExtract(
            self, F.col("site") == CENTRAL, row_key=("id", "entity")
        )

    def sites(
        self,
        only: Sequence[str] | None = None,
        without: Sequence[str] = (),
        created_before: datetime | None = None,
    ) -> Database:
        """Return the site databases, optionally restricted to ``only`` and excluding those in ``without``.

        ``created_before`` is an exclusive UTC cutoff on ``date_created``. Rows with a null date are kept.
        """
        predicate = ~F.col("site").isin(CENTRAL, *without)
        if only is not None:
            predicate &= F.col("site").isin(list(only))
        if created_before:
            cutoff = F.lit(created_before.isoformat()).cast("timestamp_ntz")
            predicate &= F.isnull("date_created") | (F.col("date_created") < cutoff)
        return _FilteredExtract(self, predicate)

    def everything(self) -> Database:
        """Return all site databases together with the central database."""
        return _FilteredExtract(self, F.lit(True))


class _FilteredExtract(Database):
    """The databases of an extract whose ``site`` matches a predicate."""

    def __init__(
        self,
        extract: Extract,
        predicate: Column,
        row_key: Sequence[str] = ("id", "site", "entity"),
    ) -> None:
        self._extract = extract
        self._chosen = predicate
        self._row_key = row_key
        self._scans: dict[str, DataFrame] = {}

    def stored(self, entity: str) -> DataFrame:
        if entity not in self._scans:
            self._scans[entity] = self._scan(TABLE_BY_ENTITY[entity], [entity])
        return self._scans[entity]

    def table_of(self, entity: str) -> Table:
        return self._extract.layout.of(entity)

    def without_repeats(self, df: DataFrame) -> DataFrame:
        return drop_duplicates_by_key(
            df, [column for column in self._row_key if column in df.columns]
        )

    def whole_table(self, table: Table) -> DataFrame:
        return self._extract.table(table).filter(self._chosen)

    def delivered_together(self, entities: Iterable[str], *columns: str) -> DataFrame:
        """Union the rows of the requested entities, scanning each shared table only once."""
        entities_by_table: dict[str, list[str]] = {}
        for entity in entities:
            entities_by_table.setdefault(TABLE_BY_ENTITY[entity].name, []).append(
                entity
            )
        if len(entities_by_table) > 1:
            self._extract.check(entities_by_table)
        dfs = []
        for name, table_entities in entities_by_table.items():
            table = TABLES[name]
            entity = "entity" if table.is_shared else f"'{name}' AS entity"
            dfs.append(
                self._scan(table, table_entities).selectExpr(
                    "site", f"{table.id_column} AS id", entity, *columns
                )
            )
        return union_all(dfs)

    def _scan(self, table: Table, entities: list[str]) -> DataFrame:
        predicate = (
            self._chosen & F.col("entity").isin(entities)
            if table.is_shared
            else self._chosen
        )
        return self._extract.table(table).filter(predicate)
