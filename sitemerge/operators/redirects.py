"""Redirects from retired ids to their replacements.

A redirect table has the columns ``old_id`` and ``new_id``. It is kept path-compressed: no new id is
also an old id, so one join resolves the final id even after many months of merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.lookup import lookup_join


def apply_redirects(
    df: DataFrame, column: str, redirects_df: DataFrame | None
) -> DataFrame:
    """Replace each retired id in ``column`` with its new id. Other ids and nulls are unchanged."""
    if redirects_df is None:
        return df
    joined_df = lookup_join(
        df,
        redirects_df.selectExpr("old_id", "new_id AS _redirected"),
        {column: "old_id"},
    )
    return joined_df.withColumn(column, F.coalesce("_redirected", column)).drop(
        "_redirected"
    )


def compose_redirects(earlier_df: DataFrame | None, later_df: DataFrame) -> DataFrame:
    """Combine two redirect tables into one. ``later_df`` must not reference ids retired by ``earlier_df``."""
    return (
        later_df
        if earlier_df is None
        else apply_redirects(earlier_df, "new_id", later_df).unionByName(later_df)
    )
