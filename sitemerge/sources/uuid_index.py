"""A hash-bucketed index of central's uuids, persisted across merges so lookups never shuffle them.

An index maps each ``uuid`` in a table to its ``holder_id``. The ids and uuids of published rows are
immutable, so a merge only appends a part containing its new uuids. Spark reads bucketing metadata only
from its catalog, so the parts are registered as an external table for the duration of a query.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemerge.functions.collation import Collation, restore_original_values
from sitemerge.functions.uuids import pack_uuids, unpack_uuids, unpack_uuid_sql
from sitemerge.operators.conflicts import SOURCE_KEY
from sitemerge.operators.crowds import SkewProfile
from sitemerge.runtime.files import qualify_path
from sitemerge.runtime.scratch import (
    COMPRESSION_OPTIONS,
    materialize,
    new_scratch_folder,
)
from sitemerge.sources.store import Dataset, Staging, Store

UUIDS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1 << 16

# Rebuild an index once it has MAX_PARTS parts, or a lookup needs over MAX_LOAD_FACTOR times its bucket count.
MAX_PARTS = 24
MAX_LOAD_FACTOR = 4

_METADATA_KEY = "uuid_index"
_INDEX_SCHEMA = "uuid string, holder_id bigint"


def compute_num_buckets(rows: int) -> int:
    return min(2 << (rows // UUIDS_PER_BUCKET).bit_length(), MAX_BUCKETS)


@dataclass(frozen=True)
class UuidIndex:
    """Metadata locating an index's folders in its store. Uuids are stored as keys of the named collation."""

    buckets: int
    collation: str
    parts: Sequence[str] = ()

    @classmethod
    def of(cls, table: Dataset | None) -> UuidIndex | None:
        """Load the index from a table's metadata, if present. A table overwritten by another job has no index."""
        return (
            cls(**table.notes[_METADATA_KEY])
            if table and _METADATA_KEY in table.notes
            else None
        )

    def noted_on(self, table: Dataset) -> Dataset:
        return replace(table, notes={**table.notes, _METADATA_KEY: asdict(self)})

    def serves(self, rows: int, collation: Collation) -> bool:
        has_capacity = (
            len(self.parts) < MAX_PARTS
            and compute_num_buckets(rows) <= MAX_LOAD_FACTOR * self.buckets
        )
        return has_capacity and self.collation == collation.name

    def extended(
        self, staging: Staging, entity: str, entries_df: DataFrame
    ) -> UuidIndex:
        """Append a part with one file per bucket. Its uuids, packed or unpacked, must not already be indexed."""
        spark = staging.store.spark
        part = f"{staging.folder}/uuid_index/{entity}"
        bucket = F.expr(f"pmod(hash({unpack_uuid_sql('uuid')}), {self.buckets})")
        bucketed_df = pack_uuids(entries_df).withColumn("bucket", bucket)
        repartitioned_df = unpack_uuids(
            bucketed_df.repartitionById(self.buckets, "bucket")
        ).drop("bucket")
        writer = (
            repartitioned_df.write.options(**COMPRESSION_OPTIONS)
            .bucketBy(self.buckets, "uuid")
            .sortBy("uuid")
        )
        with _temp_table_name(spark) as name:
            writer.saveAsTable(
                name,
                "parquet",
                path=qualify_path(spark, f"{staging.store.root}/{part}"),
            )
        return replace(self, parts=[*self.parts, part])

    def crowds_among(self, rows: DataFrame) -> SkewProfile:
        return SkewProfile.of(Collation[self.collation].keyed(rows, ["uuid"]), "uuid")

    def recognise(self, store: Store, rows: DataFrame, skew: SkewProfile) -> DataFrame:
        """Look up each site row's ``holder_id`` by uuid (null if unmatched) and materialize the result."""
        with self.bucketed(store) as index_df:
            joined_df = join_holder_ids(
                Collation[self.collation].keyed(rows, ["uuid"]), index_df, skew
            )
            return materialize(restore_original_values(joined_df), "recognised")

    def read(self, store: Store) -> DataFrame:
        """Read the index without bucketing metadata."""
        return store.read(Dataset(_METADATA_KEY, self.parts, _INDEX_SCHEMA))

    @contextmanager
    def bucketed(self, store: Store) -> Iterator[DataFrame]:
        """Yield the index with one partition per bucket. Run any actions on it before the context exits."""
        spark = store.spark
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({_INDEX_SCHEMA}, part int) USING parquet PARTITIONED BY (part)"
                f" CLUSTERED BY (uuid) SORTED BY (uuid) INTO {self.buckets} BUCKETS LOCATION :folder",
                {
                    "folder": qualify_path(
                        spark, new_scratch_folder(spark, "uuid-index")
                    )
                },
            )
            for part_number, part in enumerate(self.parts):
                sql_args = {"folder": qualify_path(spark, f"{store.root}/{part}")}
                spark.sql(
                    f"ALTER TABLE {name} ADD PARTITION (part = {part_number}) LOCATION :folder",
                    sql_args,
                )
            yield spark.table(name).drop("part")


def join_holder_ids(
    rows: DataFrame, index_df: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Left join site rows to a bucketed index on ``uuid`` to add ``holder_id``. Only the site rows are shuffled.

    Each bucket is processed by one task, so rows with hot keys are spread across buckets to avoid skew.
    They get their ``holder_id`` from a small lookup map collected beforehand.
    """
    hot_ids = (
        dict(index_df.filter(F.col("uuid").isin(list(skew.values))).collect())
        if skew.values
        else {}
    )
    hot_id_map = F.map_from_arrays(
        F.lit(list(hot_ids)).cast("array<string>"),
        F.lit(list(hot_ids.values())).cast("array<bigint>"),
    )
    join_key = F.when(skew.has_row(), F.concat_ws(" ", *SOURCE_KEY)).otherwise(
        F.col("uuid")
    )
    joined_df = rows.join(
        index_df.withColumnRenamed("uuid", "_held"), join_key == F.col("_held"), "left"
    )
    holder_id = F.when(skew.has_row(), hot_id_map[F.col("uuid")]).otherwise(
        F.col("holder_id")
    )
    return joined_df.withColumn("holder_id", holder_id).drop("_held")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
    name = f"sitemerge_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
