"""Unique key validation, since Parquet does not enforce uniqueness constraints."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.frames import union_all
from sitemerge.operators.id_sets import compute_partial_distinct_counts

MAX_KEYS_IN_MESSAGE = 10


class DuplicateKeyError(ValueError):
    """Raised when a unique key has duplicates. The message lists some of the duplicate values."""


class IdRange(NamedTuple):
    smallest: int
    largest: int


def require_unique_keys(key_dfs: Mapping[str, DataFrame]) -> dict[str, IdRange]:
    """Raise if any of the named DataFrames of key columns has duplicates. All are checked in one Spark query.

    The last column of each key must be an integer id. Returns the id range of each DataFrame that has any ids.
    """
    if not key_dfs:
        return {}
    tagged_df = union_all(
        df.selectExpr(
            f"{index} AS frame",
            f"CAST(array({', '.join(df.columns[:-1])}) AS array<string>) AS scope",
            f"{df.columns[-1]} AS id",
        )
        for index, df in enumerate(key_dfs.values())
    )
    agg_exprs = map(
        F.expr,
        ("bool_or(all_rows > distinct_rows)", "min(smallest_id)", "max(largest_id)"),
    )
    names, id_ranges = list(key_dfs), {}
    for index, has_duplicates, min_id, max_id in sorted(
        compute_partial_distinct_counts(tagged_df)
        .groupBy("frame")
        .agg(*agg_exprs)
        .collect()
    ):
        name = names[index]
        if has_duplicates:
            raise DuplicateKeyError(
                f"{name} repeats its key: {_format_duplicate_keys(key_dfs[name])}"
            )
        if max_id is not None:
            id_ranges[name] = IdRange(min_id, max_id)
    return id_ranges


def _format_duplicate_keys(df: DataFrame) -> str:
    duplicates_df = df.groupBy(*df.columns).count().filter("count > 1")
    return "; ".join(
        str(row.asDict())
        for row in duplicates_df.orderBy(*df.columns).take(MAX_KEYS_IN_MESSAGE)
    )
