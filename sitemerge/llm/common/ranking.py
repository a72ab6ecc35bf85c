"""Compute running totals in pseudo-random order over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitemerge.operators.lookup import lookup_join


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_column: str,
    amount: Column,
    tiebreakers: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over preceding rows in the group. ``group_column`` must have no nulls.

    Rows are ordered by ``draw``, a 64-bit hash column, and then by ``tiebreakers``. The hashes are split
    into about sqrt(``row_count``) range buckets. One window runs within each bucket and another over
    each group's bucket totals, so no window partition has to hold an entire group.
    """
    bucket_bits = max(row_count.bit_length() // 2, 1)
    bucketed = df.withColumns(
        {
            "_range": F.shiftright("draw", 64 - bucket_bits),
            "_amount": amount.cast("long"),
        }
    )
    bucket_totals = bucketed.groupBy(group_column, "_range").agg(
        F.sum("_amount").alias("_amount")
    )
    bucket_offsets = bucket_totals.select(
        group_column,
        "_range",
        _exclusive_window_sum([group_column], ["_range"]).alias("_start"),
    )
    local_sums = bucketed.withColumn(
        "before",
        _exclusive_window_sum([group_column, "_range"], ["draw", *tiebreakers]),
    )
    joined = lookup_join(local_sums, bucket_offsets, [group_column, "_range"], "inner")
    return joined.select(
        *df.columns, (F.col("_start") + F.col("before")).alias("before")
    )


def _exclusive_window_sum(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_amount").over(window) - F.col("_amount")
