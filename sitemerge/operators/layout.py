"""Validate stored tables against their declared schema and align older tables to it."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sitemerge.schema import ORIGIN_COLUMNS, Table, quoted

# Maps each declared type to the stored types that the Parquet reader converts to it losslessly.
_COMPATIBLE_SOURCE_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
    "timestamp": ("timestamp_ntz",),
}


class LayoutMismatch(ValueError):
    """Raised when a stored table does not match its declared schema. The message names the table and columns."""


def get_missing_columns(df: DataFrame, table: Table) -> list[str]:
    """Return the declared columns that are missing from the schema of ``df``."""
    actual_columns = {column.lower() for column in df.columns}
    return [column for column in table.columns if column not in actual_columns]


def require_columns(
    column_names: Collection[str],
    table: Table,
    optional: Collection[str] = ORIGIN_COLUMNS,
) -> None:
    """Raise on missing required columns, which would read as null, or undeclared ones, which would be dropped."""
    missing = [
        column
        for column in table.columns
        if column not in {*map(str.lower, column_names), *optional}
    ]
    undeclared = [
        column for column in column_names if column.lower() not in table.columns
    ]
    errors = [f"lacks the column {name}" for name in missing]
    errors += [f"has the undeclared column {name}" for name in undeclared]
    if errors:
        raise LayoutMismatch(f"{table.name} {' and '.join(errors)}")


def require_types(stored_schema: StructType, table: Table) -> None:
    """Raise if a column of a Parquet table cannot be read as its declared type."""
    declared_types = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(table.ddl)
    }
    for name, actual_type in (
        (field.name, field.dataType.simpleString()) for field in stored_schema
    ):
        expected_type = declared_types.get(name.lower(), actual_type)
        if actual_type not in (
            expected_type,
            "void",
            *_COMPATIBLE_SOURCE_TYPES.get(expected_type, ()),
        ):
            raise LayoutMismatch(
                f"{table.name} has the column {name} as {actual_type}, not as the declared {expected_type}"
            )


def align_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns in schema order, filling missing ones with null. Idempotent."""
    source_exprs = {name: quoted(name) for name in table.columns} | dict.fromkeys(
        get_missing_columns(df, table), "NULL"
    )
    casts = (
        f"CAST({source_exprs[name]} AS {data_type}) AS {quoted(name)}"
        for name, data_type in table.columns.items()
    )
    return df.selectExpr(*casts)
