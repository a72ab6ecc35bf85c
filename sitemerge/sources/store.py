"""Atomic publishing of multiple Parquet tables.

A store is a directory with the following layout::

    data/<attempt>/<dataset>/*.parquet    immutable data files
    versions/00000007.json                manifest listing the folders in version 7

Writers stage datasets in a new attempt folder that is not visible to readers. Publishing commits a
small manifest, and readers use the latest one. Output from interrupted or failed attempts is
therefore never visible, and all previous versions remain readable.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from sitemerge.operators.keys import IdRange, require_unique_keys
from sitemerge.runtime import files
from sitemerge.runtime.scratch import COMPRESSION_OPTIONS
from sitemerge.runtime.threads import parallel_map

_DATA_DIR = "data"
_VERSION_FILE_PATTERN = re.compile(r"(\d+)\.json")

DataFrameTransform = Callable[[DataFrame], DataFrame]


class NotPublished(LookupError):
    """Raised when a version does not contain the requested dataset."""


@dataclass(frozen=True)
class Dataset:
    """Metadata for a stored dataset: its folders relative to the store root, schema and key columns.

    ``superseded`` lists the files in those folders whose rows were rewritten to a later folder.
    ``appended`` is the number of folders added by the last ``after`` call. ``notes`` holds writer-defined metadata.
    ``checked`` lists the folders across which keys were validated as unique, and ``largest_id`` is their maximum id.
    """

    name: str
    folders: Sequence[str]
    schema: str
    key: Sequence[str] = ()
    superseded: Sequence[str] = ()
    appended: int = 1
    notes: Mapping[str, Any] = field(default_factory=dict)
    checked: Sequence[str] = ()
    largest_id: int | None = None

    def after(self, previous: Dataset | None) -> Dataset:
        """Return this dataset appended to ``previous``, without rewriting any data."""
        folders, superseded = (
            (previous.folders, previous.superseded) if previous else ((), ())
        )
        return replace(
            self,
            folders=[*folders, *self.folders],
            superseded=[*superseded, *self.superseded],
            appended=len(self.folders),
            checked=(previous or self).checked,
            largest_id=(previous or self).largest_id,
        )

    def split_last(self) -> tuple[Dataset | None, Dataset]:
        """Undo the last ``after`` call, returning the previous dataset (or None) and the appended one."""
        previous = self.folders[: -self.appended]
        appended = self.folders[-self.appended :]
        return self.only(previous) if previous else None, self.only(appended)

    def only(self, folders: Sequence[str]) -> Dataset:
        superseded = [
            file for file in self.superseded if posixpath.dirname(file) in folders
        ]
        return replace(
            self, folders=list(folders), superseded=superseded, appended=len(folders)
        )

    @property
    def unchecked(self) -> list[str]:
        return [folder for folder in self.folders if folder not in self.checked]

    def reaches(self, row_id: int) -> bool:
        """Return whether the validated folders contain an id greater than or equal to ``row_id``."""
        return self.largest_id is not None and self.largest_id >= row_id

    def passed(self, new_id_range: IdRange | None) -> Dataset:
        """Return a copy with all folders marked as validated, given the id range of the newly validated ones."""
        max_id = (
            new_id_range.largest
            if new_id_range and not self.reaches(new_id_range.largest)
            else self.largest_id
        )
        return replace(self, checked=list(self.folders), largest_id=max_id)


@dataclass(frozen=True)
class Release:
    """Staged datasets that passed validation. Created only by ``Store.check``."""

    datasets: Sequence[Dataset]

    def __add__(self, other: Release) -> Release:
        return Release([*self.datasets, *other.datasets])


@dataclass(frozen=True)
class Version:
    """A published snapshot of all datasets. Version 0 is the empty store."""

    store: Store
    number: int = 0
    datasets: Mapping[str, Dataset] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def dataset(self, name: str) -> Dataset:
        if name not in self.datasets:
            raise NotPublished(
                f"version {self.number} of {self.store.root} has no {name}"
            )
        return self.datasets[name]

    def read(self, name: str) -> DataFrame:
        return self.store.read(self.dataset(name))


class Store:
    """A directory of published versions. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def version_numbers(self) -> list[int]:
        names = files.list_names(self.spark, f"{self.root}/versions")
        return sorted(
            int(match[1])
            for match in map(_VERSION_FILE_PATTERN.fullmatch, names)
            if match
        )

    def latest(self) -> Version:
        return self.version(max(self.version_numbers(), default=0))

    def version(self, number: int) -> Version:
        if number == 0:
            return Version(self)
        manifest = json.loads(files.read_text(self.spark, self._version_file(number)))
        datasets = {entry["name"]: Dataset(**entry) for entry in manifest["datasets"]}
        return Version(self, number, datasets, manifest["notes"])

    def read(self, dataset: Dataset) -> DataFrame:
        partial_folders = {posixpath.dirname(file) for file in dataset.superseded}
        full_folders = [
            folder for folder in dataset.folders if folder not in partial_folders
        ]
        paths = [
            f"{self.root}/{path}"
            for path in (
                *full_folders,
                *self.files(dataset.only(sorted(partial_folders))),
            )
        ]
        return self.spark.read.schema(dataset.schema).parquet(*paths)

    def files(self, dataset: Dataset) -> list[str]:
        """List a dataset's active data files. Assumes its folders have no subfolders."""
        names = {
            folder: files.list_names(self.spark, f"{self.root}/{folder}")
            for folder in dataset.folders
        }
        paths = (f"{folder}/{name}" for folder in names for name in names[folder])
        return sorted(
            {file for file in paths if file.endswith(".parquet")}
            - set(dataset.superseded)
        )

    def read_files(self, dataset: Dataset, paths: Iterable[str]) -> DataFrame:
        """Read a subset of a dataset's ``files``."""
        return self.read(replace(dataset, folders=list(paths), superseded=()))

    def staging(self) -> Staging:
        """Start a write attempt with a unique staging folder."""
        return Staging(self, f"{_DATA_DIR}/{uuid.uuid4().hex}")

    def check(self, datasets: Iterable[Dataset]) -> Release:
        """Read back staged datasets and raise DuplicateKeyError if any contains duplicate keys.

        Previously validated folders are rescanned only if a new folder has an id at or below their maximum id.
        """
        datasets = list(datasets)
        new_id_ranges = self._require_unique(
            ds.only(ds.unchecked) for ds in datasets if ds.key and ds.unchecked
        )
        updated_datasets = (ds for ds in datasets if ds.name in new_id_ranges)
        self._require_unique(
            ds for ds in updated_datasets if ds.reaches(new_id_ranges[ds.name].smallest)
        )
        return Release(
            [ds.passed(new_id_ranges.get(ds.name)) if ds.key else ds for ds in datasets]
        )

    def _require_unique(self, datasets: Iterable[Dataset]) -> dict[str, IdRange]:
        return require_unique_keys(
            {ds.name: self.read(ds).select(*ds.key) for ds in datasets}
        )

    def publish(
        self,
        release: Release,
        parent: Version,
        metadata: Mapping[str, Any] | None = None,
    ) -> Version:
        """Commit a new version on top of ``parent``, adding or replacing the datasets in ``release``.

        Raises FileExistsError if another writer has published since ``parent``.
        """
        datasets = {
            **parent.datasets,
            **{dataset.name: dataset for dataset in release.datasets},
        }
        version = Version(self, parent.number + 1, datasets, metadata or {})
        manifest = {
            "notes": version.notes,
            "datasets": [asdict(dataset) for dataset in datasets.values()],
        }
        files.create_text_file(
            self.spark,
            self._version_file(version.number),
            json.dumps(manifest, indent=1),
        )
        return version

    def _version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number:08d}.json"


@dataclass(frozen=True)
class Staging:
    """The staging folder for one write attempt. Its data is not visible to readers until published."""

    store: Store
    folder: str

    def within(self, subfolder: str) -> Staging:
        """Return a nested staging folder, so one attempt can write two datasets with the same name."""
        return replace(self, folder=f"{self.folder}/{subfolder}")

    def write(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Dataset:
        folder = f"{self.folder}/{name}"
        df.write.options(**COMPRESSION_OPTIONS).parquet(
            f"{self.store.root}/{folder}", partitionBy=list(partition_by) or None
        )
        return Dataset(name, [folder], df.schema.toDDL(), list(key))

    def write_apart(
        self,
        name: str,
        df: DataFrame,
        predicate: str,
        key: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Dataset:
        """Like ``write``, but write rows matching the SQL ``predicate`` to a separate folder."""
        flagged_df = df.selectExpr(
            "*", f"{predicate} AS `set-apart`"
        ).sortWithinPartitions("set-apart", *sort_by)
        dataset = self.write(name, flagged_df, key, partition_by=["set-apart"])
        (folder,) = dataset.folders
        names = sorted(
            files.list_names(self.store.spark, f"{self.store.root}/{folder}")
        )
        partition_folders = [
            f"{folder}/{entry}" for entry in names if entry.startswith("set-apart=")
        ]
        return replace(
            dataset.only(partition_folders or [folder]), schema=df.schema.toDDL()
        )

    def rewrite(
        self,
        dataset: Dataset,
        filter_fn: DataFrameTransform,
        update_fn: DataFrameTransform,
    ) -> Dataset:
        """Apply a copy-on-write update, rewriting only the files that contain affected rows.

        ``filter_fn`` selects the rows to update. ``update_fn`` receives all rows in the affected files
        and returns their new state. One row per affected file is collected to the driver.
        """
        df = self.store.read(dataset).selectExpr("*", "_metadata.file_path AS _file")
        matched_paths = {
            unquote(row[0])
            for row in filter_fn(df).select("_file").distinct().collect()
        }
        if not matched_paths:
            return dataset
        affected = {path[path.rindex(f"/{_DATA_DIR}/") + 1 :] for path in matched_paths}
        rewritten = self.within(uuid.uuid4().hex).write(
            dataset.name, update_fn(self.store.read_files(dataset, affected))
        )
        active_folders = {
            posixpath.dirname(file)
            for file in self.store.files(dataset)
            if file not in affected
        }
        retained = [folder for folder in dataset.folders if folder in active_folders]
        return replace(
            dataset, superseded=sorted({*dataset.superseded, *affected})
        ).only([*retained, *rewritten.folders])

    def write_each(
        self,
        name: str,
        column: str,
        values: Sequence[str],
        build_partition: Callable[[str], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> Dataset:
        """Write a dataset partitioned by a string ``column``, running a separate query for each value."""

        def write_partition(value: str) -> Dataset:
            return self.write(
                f"{name}/{column}={value}",
                build_partition(value),
                partition_by=partition_by,
            )

        schema = parallel_map(self.store.spark, write_partition, values)[0].schema
        return Dataset(name, [f"{self.folder}/{name}"], f"{schema}, `{column}` string")

    def publish(self, datasets: Iterable[Dataset]) -> Version:
        """Validate staged datasets and publish them on top of the latest version, preserving its metadata."""
        latest = self.store.latest()
        return self.store.publish(self.store.check(datasets), latest, latest.notes)
