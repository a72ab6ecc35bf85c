"""Read per-file schemas from Parquet footers.

Spark reads a column that is missing from a file as null, and schema merging also hides the mismatch, so
each footer is inspected individually. For many files this runs on the executors, in one job for all tables,
and returns one example file per distinct schema. Only footers are fetched, a few kilobytes per file.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import PySparkTypeError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sitemerge.operators.layout import LayoutMismatch, require_columns, require_types
from sitemerge.runtime import files
from sitemerge.runtime.shipping import ship_library
from sitemerge.runtime.threads import parallel_map
from sitemerge.schema import ORIGIN_COLUMNS, Table

_FILES_PER_TASK = 64

# Metadata key under which Spark writes its own schema, whose types are more specific than Parquet's.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"

# A Parquet file ends with its footer, a 4-byte footer length and a 4-byte magic number.
_TRAILER_BYTES = 8


@dataclass(frozen=True)
class FileSchema:
    """The serialized Arrow schema and partition columns shared by a group of files."""

    fields: bytes
    path_columns: Sequence[str]
    first_file: str
    files: int

    def require(self, spark: SparkSession, table: Table) -> None:
        """Raise LayoutMismatch with an example file if this schema does not match the table's."""
        actual_schema, example_path = self._schema(spark), unquote(self.first_file)
        # Loaded dumps have a site column even for facilities.
        actual_schema = StructType(
            [
                field
                for field in actual_schema
                if field.name != "site" or "site" in table.columns
            ]
        )
        try:
            require_columns(
                actual_schema.names,
                table,
                optional=(*ORIGIN_COLUMNS, *self.path_columns),
            )
            require_types(actual_schema, table)
        except LayoutMismatch as exc:
            suffix = f" and {self.files - 1} more" if self.files > 1 else ""
            raise LayoutMismatch(f"{exc}, in {example_path}{suffix}") from None

    def _schema(self, spark: SparkSession) -> StructType:
        arrow_schema = pa.ipc.read_schema(pa.py_buffer(self.fields))
        if arrow_schema.metadata:
            return StructType.fromJson(
                json.loads(arrow_schema.metadata[_SPARK_SCHEMA_KEY])
            )
        try:
            return from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
        except PySparkTypeError:
            # Fall back to Spark's Parquet reader for types with no direct mapping, such as unsigned integers.
            return spark.read.parquet(files.literal(unquote(self.first_file))).schema


def layouts_by_driver(spark: SparkSession, uris: Sequence[str]) -> list[FileSchema]:
    """Read the distinct file schemas on the driver through Spark's file systems, without starting a job."""

    def read_file_schema(uri: str) -> tuple:
        path = unquote(uri)
        trailer = files.read_tail(spark, path, _TRAILER_BYTES)
        if trailer[4:] != b"PAR1":
            raise LayoutMismatch(f"{path} is cut off or no Parquet file")
        footer = files.read_tail(
            spark, path, int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES
        )
        return _fields(pa.BufferReader(footer)), _parse_partition_columns(uri)

    uris_by_schema = defaultdict(list)
    for uri, schema_key in zip(uris, parallel_map(spark, read_file_schema, uris)):
        uris_by_schema[schema_key].append(uri)
    return [
        FileSchema(*schema_key, min(file_uris), len(file_uris))
        for schema_key, file_uris in uris_by_schema.items()
    ]


def read_schemas_on_executors(
    spark: SparkSession, uris: Mapping[str, Sequence[str]]
) -> dict[str, list[FileSchema]]:
    """Read the distinct file schemas of multiple tables in a single query.

    Fall back to the driver for any table with a file that pyarrow cannot read, e.g. on a file system only Spark supports.
    """
    ship_library(spark.sparkContext)
    file_listing = pa.Table.from_pylist(
        [{"table": table, "uri": uri} for table in uris for uri in uris[table]]
    )
    grouped_files = (
        spark.createDataFrame(file_listing)
        .repartition(-(-len(file_listing) // _FILES_PER_TASK))
        .mapInArrow(
            _read_footer_batches,
            "table string, uri string, fields binary, path_columns array<string>",
        )
        .groupBy("table", "fields", "path_columns")
    )
    schemas_by_table = defaultdict(list)
    for table, *schema_args in grouped_files.agg(F.min("uri"), F.count("*")).collect():
        schemas_by_table[table].append(FileSchema(*schema_args))
    fallback_tables = [
        table
        for table, schemas in schemas_by_table.items()
        if not all(schema.fields for schema in schemas)
    ]
    return {
        **schemas_by_table,
        **{table: layouts_by_driver(spark, uris[table]) for table in fallback_tables},
    }


def _read_footer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uris = batch["uri"].to_pylist()
        schema_batch = batch.append_column(
            "fields", pa.array(map(_read_serialized_schema, uris), pa.binary())
        )
        yield schema_batch.append_column(
            "path_columns",
            pa.array(map(_parse_partition_columns, uris), pa.list_(pa.string())),
        )


def _read_serialized_schema(uri: str) -> bytes | None:
    try:
        file_system, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        with file_system.open_input_file(path) as file:
            return _fields(file)
    except (OSError, pa.ArrowException):
        return None


def _fields(file: pa.NativeFile) -> bytes:
    """Serialize a file's Arrow schema, keeping only the Spark schema metadata.

    Other metadata, such as pandas row counts, would make each file's schema distinct.
    """
    arrow_schema = pq.read_schema(file)
    spark_metadata = {
        key: value
        for key, value in (arrow_schema.metadata or {}).items()
        if key == _SPARK_SCHEMA_KEY
    }
    return arrow_schema.with_metadata(spark_metadata).serialize().to_pybytes()


def _parse_partition_columns(uri: str) -> tuple[str, ...]:
    """Parse partition column names from path segments such as ``site=north``, ignoring any above the table directory."""
    partition_dirs = takewhile(
        lambda segment: "=" in segment, reversed(unquote(uri).lower().split("/")[:-1])
    )
    return tuple(segment.partition("=")[0] for segment in partition_dirs)
