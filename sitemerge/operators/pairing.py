"""A salted many-to-many join that spreads hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.lookup import lookup_join

MEMBERS_PER_TILE = 128


def join_in_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Inner join two DataFrames, optionally adding the number of right rows per key as ``count_as``.

    Each key's right rows are hashed into salt buckets (tiles), and its left rows are replicated to every bucket.
    Adaptive query execution misses this skew: it looks at the join's input size, which is tiny relative to the output.
    """
    counts_df = right_df.groupBy(*on).agg(F.count("*").alias("_members"))
    num_tiles = F.ceil(F.col("_members") / MEMBERS_PER_TILE)
    salted_df = lookup_join(right_df, counts_df, on, "inner").withColumn(
        "_tile", F.pmod(F.xxhash64(*right_df.columns), num_tiles)
    )
    replicated_df = lookup_join(left_df, counts_df, on, "inner").withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*on, "_tile"]
    joined_df = replicated_df.repartition(num_partitions, *join_keys).join(
        salted_df.drop("_members").repartition(num_partitions, *join_keys), join_keys
    )
    return joined_df.withColumnsRenamed(
        {"_members": count_as} if count_as else {}
    ).drop("_tile", "_members")
