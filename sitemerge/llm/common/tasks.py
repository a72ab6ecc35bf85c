"""Helpers for running NumPy code in Spark tasks and materializing intermediate results.

A task function takes Arrow data and yields ``Columns``: one array or list per field of the
output schema, in schema order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.shipping import ship_library

Columns = Iterable[Any]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# For incompressible, multi-megabyte rows: check buffer sizes after every row and keep row groups small.
LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition."""
    arrow_schema = _prepare(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = _prepare(rows.sparkSession, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup both sides and apply ``func`` for each key in ``left``. The caller must bound the group size."""
    arrow_schema = _prepare(left.sparkSession, schema)
    # Re-alias the right side to avoid ambiguous columns when both sides derive from the same DataFrame.
    cogrouped = left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: _to_arrow_table(
            func(lhs, rhs) if len(lhs) else (), arrow_schema
        ),
        schema,
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to batches of its input column."""
    ship_library(spark.sparkContext)
    return F.arrow_udf(func, return_type)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as each action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def save(
    rows: DataFrame, label: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Materialize ``rows`` to shared storage so they survive executor loss, and clean up their shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, label, options)


def _prepare(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark.sparkContext)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _to_record_batches(
    results: Iterable[Columns], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in map(list, results):
        if columns:
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _to_arrow_table(results: Iterable[Columns], arrow_schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        _to_record_batches(results, arrow_schema), arrow_schema
    )
