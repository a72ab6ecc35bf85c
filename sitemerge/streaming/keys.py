"""Filtering of historical data by the keys in a micro-batch."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sitemerge.operators.lookup import semi_join

# Keys are broadcast as 64-bit hashes, so this limit amounts to tens of megabytes regardless of key length.
MAX_BROADCAST_KEYS = 1_000_000


class BatchKeys:
    """A batch's keys, given as the columns of a materialized DataFrame. Matching is null-safe."""

    def __init__(self, keys_df: DataFrame) -> None:
        self._keys = keys_df
        self._leading = F.col(keys_df.columns[0])

    @cached_property
    def _extent(self) -> Row:
        """The row count, followed by the first key column's non-null count, minimum and maximum.

        Bounds are cast to strings because collecting a timestamp to Python converts it to the local time zone.
        """
        bounds = (agg_fn(self._leading).cast("string") for agg_fn in (F.min, F.max))
        return self._keys.agg(F.count("*"), F.count(self._leading), *bounds).first()

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the batch's keys. A rare hash collision also includes all rows of the colliding key.

        A range filter on the first key column is pushed down to skip files with older ids. The remaining rows
        go through a broadcast semi join, or a shuffle semi join if there are too many keys to broadcast.
        """
        key_count, non_null_count, *bounds = self._extent
        lower, upper = (
            F.lit(bound).cast(self._keys.schema[0].dataType) for bound in bounds
        )
        pruned_df = rows.filter(
            self._leading.between(lower, upper)
            | (self._leading.isNull() & F.lit(non_null_count < key_count))
        )
        key_hash = F.xxhash64(*self._keys.columns).alias("_key")
        hashed_df = pruned_df.select("*", key_hash)
        key_hashes = self._keys.select(key_hash)
        if key_count <= MAX_BROADCAST_KEYS:
            return hashed_df.join(F.broadcast(key_hashes), "_key", "left_semi").drop(
                "_key"
            )
        return semi_join(hashed_df, key_hashes, ["_key"]).drop("_key")
