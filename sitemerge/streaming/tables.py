"""Persisted tables maintained by streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitemerge.sources.store import Dataset, Staging, Store, Version
from sitemerge.streaming.keys import BatchKeys

# Compact this many folders of the same tier into one, so each row is rewritten only a logarithmic number of times.
FOLDERS_PER_TIER = 8


@dataclass(frozen=True)
class StagedUpsert:
    """The result of staging an upsert: the dataset to publish and the newly written rows."""

    dataset: Dataset
    new_rows: DataFrame


@dataclass(frozen=True)
class StreamTable:
    """A merge-on-read table. Each batch writes only its own rows, which replace older rows with the same ``key``."""

    name: str
    schema: str
    key: Sequence[str]

    def read(self, version: Version) -> DataFrame:
        """Read the table as of ``version``. The result is empty before the first batch."""
        return self.matching(version.store, version.datasets.get(self.name), None)

    def matching(
        self, store: Store, dataset: Dataset | None, keys: BatchKeys | None
    ) -> DataFrame:
        """Return the latest row per table key, optionally filtering by a batch's ``keys`` before the shuffle.

        All versions of a row must have the same values in the columns of ``keys``.
        """
        if dataset is None:
            return store.spark.createDataFrame([], self.schema).limit(0)
        rows = store.read(dataset)
        *columns, version_column = rows.columns
        if keys:
            rows = keys.narrow(rows)
        if len(dataset.folders) > 1:
            latest_values = [
                F.max_by(column, version_column).alias(column)
                for column in columns
                if column not in self.key
            ]
            rows = rows.groupBy(*self.key).agg(*latest_values)
        return rows.select(*columns)

    def add(self, rows: DataFrame, version: Version, staging: Staging) -> StagedUpsert:
        """Stage an upsert of ``rows`` into the table as of ``version``. The rows must be unique by key."""
        previous = (
            self._compacted(version, staging) if self.name in version.datasets else None
        )
        batch_dataset = self._write(rows, version.number + 1, staging)
        return StagedUpsert(
            batch_dataset.after(previous),
            self.matching(staging.store, batch_dataset, None),
        )

    def _compacted(self, version: Version, staging: Staging) -> Dataset:
        """Compact the latest folders, one tier per trailing zero of the version number in base ``FOLDERS_PER_TIER``."""
        dataset = version.datasets[self.name]
        number = version.number
        num_folders = 1
        while number % FOLDERS_PER_TIER == 0:
            number = number // FOLDERS_PER_TIER
            num_folders = num_folders + FOLDERS_PER_TIER - 1
        if num_folders == 1:
            return dataset
        older, to_compact = replace(dataset, appended=num_folders).split_last()
        rows = self.matching(staging.store, to_compact, None)
        return self._write(rows, version.number, staging.within("compacted")).after(
            older
        )

    def _write(self, rows: DataFrame, number: int, staging: Staging) -> Dataset:
        columns = StructType.fromDDL(self.schema).names
        return staging.write(
            self.name, rows.select(*columns, F.lit(number).alias("written_in"))
        )
