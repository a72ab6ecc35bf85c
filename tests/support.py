"""Test helpers for building small extracts and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sitemerge.runtime.scratch import new_scratch_folder
from sitemerge.schema import DRUG_ORDER_FIELDS, FACILITY, TABLE_BY_ENTITY, TABLES, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
_DRUG_ORDER = pa.struct(
    [(name, _ARROW_TYPES[dtype]) for name, dtype in DRUG_ORDER_FIELDS.items()]
)


def write_parquet_file(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES.get(dtype, _DRUG_ORDER))
            for name, dtype in table.columns.items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extract(
    folder: Path,
    facility: Iterable[tuple[int, str]] = (),
    **entities: Iterable[Mapping],
) -> str:
    """Write an extract from rows grouped by entity. Each row needs ``site`` and ``id``; omitted columns are null."""
    for table in TABLES.values():
        rows = [
            {table.id_column: row["id"], "entity": entity, **row}
            for entity, entity_rows in entities.items()
            if TABLE_BY_ENTITY[entity] is table
            for row in entity_rows
        ]
        write_parquet_file(folder / f"{table.name}.parquet", table, rows)
    write_parquet_file(
        folder / "facility.parquet",
        FACILITY,
        [dict(zip(FACILITY.columns, row)) for row in facility],
    )
    return str(folder)


def make_row(site: str, row_id: int, **columns) -> dict:
    return {"site": site, "id": row_id, **columns}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per table in the extract."""
    connection = duckdb.connect()
    for name in (*TABLES, FACILITY.name):
        path = Path(folder) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _to_comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.13g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, (list, tuple)) else value
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(
        map(_to_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, query: str, folder: str) -> None:
    expected = connect_duckdb(folder).execute(query)
    assert actual.columns == [column[0] for column in expected.description]
    assert_rows_equal(actual, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def measure_shuffle_write(df: DataFrame, unit: str = "Records") -> int:
    """Execute the DataFrame and return its total shuffle write in 'Records' or 'Bytes'."""

    def sum_writes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_writes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_writes(node.plan())
        node_writes = (
            node.metrics().apply(f"shuffle{unit}Written").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_writes + sum(
            sum_writes(node.children().apply(i)) for i in range(node.children().size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_writes(execution.executedPlan())


def list_input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def get_scratch_root(spark: SparkSession) -> Path:
    """Return the root directory for the session's intermediate tables."""
    return Path(urlparse(new_scratch_folder(spark, "probe")).path).parent
