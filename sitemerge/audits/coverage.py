"""Detect columns that are present in a site's export but entirely null.

A file with a missing column is rejected based on its footer. An export with an all-null column passes
schema validation, and a merge would then skip every row that requires it, or insert them all with nulls.
This can only be detected from the data, so this module counts non-null values.

Each row is reduced to its null pattern. A site has few distinct patterns, and row ids are counted
with bitmaps, which keeps the shuffle small and tolerates any amount of skew across sites.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitemerge.operators.frames import union_all
from sitemerge.operators.id_sets import compute_partial_distinct_counts
from sitemerge.operators.layout import LayoutMismatch
from sitemerge.plans.rules import RULES
from sitemerge.schema import (
    ENTITIES,
    ORIGIN_COLUMNS,
    TABLE_BY_ENTITY,
    TABLES,
    Table,
    quoted,
)
from sitemerge.sources.database import Database

# With this many non-null values expected, the probability of seeing none by chance is about 1 in 22,000.
MIN_EXPECTED_FILLED_ROWS = 10

MAX_COLUMNS_IN_MESSAGE = 10


def profile_column_completeness(
    databases: Database, min_expected: int = MIN_EXPECTED_FILLED_ROWS
) -> DataFrame:
    """Return ``total_rows`` and ``filled_rows`` (non-null count) per ``entity``, ``site`` and ``column_name``.

    A column is ``needed`` if a merge skips rows where it is null. It is ``suspect`` if it is entirely null at a site
    although at least ``min_expected`` values are expected: one per row if required, otherwise based on the combined
    fill rate of all other databases. Duplicate rows count once, and extra columns are profiled like any other. Person
    origin columns are excluded, as are optional columns that are entirely null in every database.
    """
    patterns_df = compute_partial_distinct_counts(
        union_all(_build_null_patterns(databases, table) for table in TABLES.values())
    )
    counts_df = (
        patterns_df.groupBy("entity", "site", "pattern")
        .agg(F.sum("distinct_rows").alias("size"))
        .select("*", F.inline(_column_metadata_map(databases)[F.col("entity")]))
        .groupBy("entity", "site", "column_name", "needed")
        .agg(
            F.expr("sum(size) AS total_rows"),
            F.expr("sum(size * int(substr(pattern, place, 1))) AS filled_rows"),
        )
    )
    column_window = Window.partitionBy("entity", "column_name")
    all_filled = F.sum("filled_rows").over(column_window)
    other_rows = F.sum("total_rows").over(column_window) - F.col("total_rows")
    expected_expr = "if(needed, total_rows, try_divide(double(total_rows) * all_filled, other_rows))"
    suspect_expr = f"filled_rows = 0 AND {expected_expr} >= {min_expected:d} AS suspect"
    return (
        counts_df.withColumns({"all_filled": all_filled, "other_rows": other_rows})
        .filter("needed OR all_filled > 0")
        .selectExpr(
            "entity",
            "site",
            "column_name",
            "total_rows",
            "filled_rows",
            "needed",
            suspect_expr,
        )
    )


def validate_required_columns(sites: Database) -> None:
    """Raise LayoutMismatch if an all-null required column would make a merge skip a site's entire table."""
    null_columns_df = (
        profile_column_completeness(sites)
        .filter("needed AND suspect")
        .orderBy("site", "entity", "column_name")
    )
    if violations := null_columns_df.take(MAX_COLUMNS_IN_MESSAGE):
        messages = (
            f"{row.site} has no {row.column_name} in its {row.total_rows} rows of {row.entity}"
            for row in violations
        )
        raise LayoutMismatch("; ".join(messages))


def _columns(databases: Database, entity: str) -> list[str]:
    return [
        column
        for column in databases.table_of(entity).content
        if column not in ORIGIN_COLUMNS
    ]


def _build_null_patterns(databases: Database, table: Table) -> DataFrame:
    """Encode each row as a ``pattern`` with one digit per column: 1 if non-null, otherwise 0."""
    entities = [entity for entity in ENTITIES if TABLE_BY_ENTITY[entity] is table]
    digit_exprs = (
        f"if({quoted(column)} IS NULL, '0', '1')"
        for column in _columns(databases, entities[0])
    )
    return databases.delivered_together(
        entities, f"concat({', '.join(digit_exprs)}) AS pattern"
    )


def _column_metadata_map(databases: Database) -> Column:
    """Build a map from entity to column metadata, where ``place`` is the 1-based position in the null pattern."""
    metadata = {
        entity: [
            {
                "column_name": column,
                "place": position,
                "needed": column in RULES[entity].needed_columns,
            }
            for position, column in enumerate(_columns(databases, entity), start=1)
        ]
        for entity in ENTITIES
    }
    schema = (
        "map<string, array<struct<column_name: string, place: int, needed: boolean>>>"
    )
    return F.from_json(F.lit(json.dumps(metadata)), schema)
