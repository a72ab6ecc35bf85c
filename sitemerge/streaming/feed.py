"""Streaming file ingestion with exactly-once publishing of each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemerge.runtime.files import literal
from sitemerge.runtime.scratch import scratch_scope
from sitemerge.schema import CENTRAL, Table
from sitemerge.sources.extracts import Extract
from sitemerge.sources.store import Dataset, Staging, Store, Version

# Use RocksDB because state is never evicted and eventually outgrows the heap. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, Version, Staging], Sequence[Dataset]]


@dataclass(frozen=True)
class FileFeed:
    """A streaming file source laid out like an extract, with new files landing in ``<table>.parquet`` folders."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def rows(self, table: Table) -> DataFrame:
        """Read a table as a stream with its declared schema. As in an extract, existing files must conform to it."""
        reader = self.spark.readStream.schema(
            Extract(self.spark, self.folder).table(table).schema
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A streaming source path must be a directory or a glob; using a glob also supports single-file tables.
        return reader.parquet(f"{literal(str(self.folder))}/{{{table.file_name}}}")

    def site_rows(self, table: Table) -> DataFrame:
        return self.rows(table).filter(F.col("site") != CENTRAL)


def process_available_batches(
    stream_df: DataFrame, store: Store, handler: BatchHandler
) -> Version:
    """Process all available input and return the store's latest version.

    ``handler`` receives a micro-batch (the updated groups, for an aggregation), the current version
    and a staging folder, and returns the datasets it staged. These are published atomically with the
    batch id, which is used to detect batches that Spark replays after a restart. A batch that fails
    partway publishes nothing. Intermediate tables are cleaned up after each batch.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = store.latest()
        if batch_id <= latest.notes.get("batch", -1):
            # Already published, but the batch must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(store.spark, "batch"):
                store.publish(
                    store.check(handler(batch_df, latest, store.staging())),
                    latest,
                    {"batch": batch_id},
                )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(availableNow=True)
    )
    with _with_default_settings(store.spark, STATE_STORE_SETTINGS):
        query = writer.option("checkpointLocation", f"{store.root}/checkpoint").start()
    query.awaitTermination()
    return store.latest()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
