"""Scratch storage for intermediate tables in the cluster's shared folder.

Results reused by several downstream steps are written as Parquet under ``spark.checkpoint.dir``. This
truncates their lineage, lets them survive executor loss, and gives the optimizer accurate size statistics.

A table is deleted by ``release_materialized``, on exit from the ``scratch_scope`` it was created in, or
otherwise when the application ends.
"""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sitemerge.runtime.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# UUIDs dominate the size of most tables. Zstandard compresses them by half, while Snappy gives no reduction.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    with _lock:
        context = spark.sparkContext
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
        )
        if not folder and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        return (folder or _create_local_temp_folder()).rstrip("/")


@functools.cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='sitemerge-')}"


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique default output path for a job. It is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/sitemerge-{label}-{uuid.uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = ManagedFolder(
                spark, parent, "sitemerge-scratch"
            )
            _application_folders[cache_key].remove_at_exit()
        return _application_folders[cache_key]


def _new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(
        spark, (_scope.get() or _get_application_folder(spark)).path, label
    )


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate data. It is deleted when the current scope or the application ends."""
    return _new_folder(spark, label).path


@contextmanager
def scratch_scope(spark: SparkSession, label: str) -> Iterator[None]:
    """On exit, delete all intermediate data created in the block. Publish anything that must persist first."""
    folder = _new_folder(spark, label)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, label: str, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet using ``write_options``, and read it back."""
    spark = df.sparkSession
    folder = _new_folder(spark, label)
    df.write.options(**(write_options or {})).parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    with _lock:
        _table_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        with _lock:
            folder = _table_folders.pop(df)
        folder.remove()
