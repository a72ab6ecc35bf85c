"""DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.uuids import with_packed_uuids


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    if not dfs:
        raise ValueError("nothing to append")
    # Union as a balanced tree to avoid quadratic plan analysis time.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def build_stack_expr(
    column_names: Sequence[str], row_exprs: Iterable[Sequence[object]]
) -> str:
    """Build a ``stack`` (unpivot) expression for ``selectExpr`` from the SQL expressions of each output row."""
    rows_sql = [", ".join(map(str, row)) for row in row_exprs]
    return (
        f"stack({len(rows_sql)}, {', '.join(rows_sql)}) AS ({', '.join(column_names)})"
    )


def any_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))


def drop_duplicates_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates.

    Spark applies the one-row limit within each task before the shuffle, so heavily duplicated keys
    do not cause skew. Unlike ``dropDuplicates``, this shuffles whole rows instead of aggregating
    each column, which halves the runtime on wide rows.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY {key_columns[0]}) AS _copy"
    return with_packed_uuids(
        lambda packed_df: packed_df.selectExpr("*", row_number_sql)
        .filter("_copy = 1")
        .drop("_copy"),
        df,
    )


def get_first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted ascending by ``order_by`` with nulls first.

    Uses an aggregate rather than a window: partial aggregation reduces each key to one row per task
    before the shuffle, so hot keys do not cause skew.
    """
    other_columns = [
        column for column in df.columns if column not in (*key_columns, *order_by)
    ]
    first_rows_df = df.groupBy(*key_columns).agg(
        F.expr(f"min(struct({', '.join([*order_by, *other_columns])})) AS _first")
    )
    return first_rows_df.select(*key_columns, "_first.*")
