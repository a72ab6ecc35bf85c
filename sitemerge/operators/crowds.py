"""Hot key handling where adaptive query execution cannot split skew: clustered writes and bucketed joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.uuids import with_packed_uuids

SAMPLE_FRACTION = 0.01

# A key is hot once its estimated row count reaches the threshold. Any key beyond the limit has under 0.1% of the rows.
HOT_KEY_THRESHOLD = 1000
MAX_HOT_KEYS = 1000


@dataclass(frozen=True)
class SkewProfile:
    """A column's row count and hot keys, estimated from a sample. Affects only work distribution, never results."""

    column: str
    estimated_rows: int
    values: Sequence

    @classmethod
    def of(cls, df: DataFrame, column: str) -> SkewProfile:
        sample_df = df.select(column).sample(SAMPLE_FRACTION, seed=0)
        counts_df = sample_df.rollup(column).agg(
            (F.count("*") / SAMPLE_FRACTION).alias("size"),
            F.grouping_id().alias("total"),
        )
        hot_keys_df = counts_df.filter(F.col("size") >= HOT_KEY_THRESHOLD).orderBy(
            F.desc("total"), F.desc("size")
        )
        top_rows = hot_keys_df.take(MAX_HOT_KEYS + 1)
        return cls(
            column,
            int(top_rows[0].size) if top_rows else 0,
            [value for value, *_ in top_rows if value is not None],
        )

    def has_row(self) -> Column:
        """Return a predicate matching rows with a hot key. Null keys always count as hot."""
        return F.col(self.column).isNull() | F.col(self.column).isin(list(self.values))


def repartition_with_skew(
    df: DataFrame, skew_profile: SkewProfile, id_column: str
) -> DataFrame:
    """Repartition by the profiled column and sort within partitions. Only hot keys are salted across partitions.

    Uses hash partitioning because range partitioning would recompute the input to find the range boundaries.
    """
    salt = F.when(skew_profile.has_row(), F.col(id_column))
    partitioned_df = with_packed_uuids(
        lambda packed_df: packed_df.repartition(skew_profile.column, salt), df
    )
    return partitioned_df.sortWithinPartitions(skew_profile.column, id_column)
