"""Range-partition rows by their ``content`` bytes, using sampled boundaries.

Texts can be megabytes long, so each boundary is a fixed-width key: a content prefix, a hash of the
full content, and a salt hashed from the ``doc_id`` and partition ID. The content hash distributes
texts with a common prefix, and the salt distributes duplicates of one text, even if they share an ID.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 32 << 20

# Together these cap the sample at about a million keys. Beyond that, ranges grow and their sorts spill to disk.
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 16

_PREFIX_BYTES = 24
_CONTENT_KEY_BYTES = _PREFIX_BYTES + 8
_KEY_BYTES = _CONTENT_KEY_BYTES + 8


@dataclass(frozen=True)
class RangeBoundaries:
    """Boundary keys, concatenated in ascending order. Range ``n`` starts at the n-th key (1-based)."""

    packed: bytes

    @classmethod
    def sample(cls, df: DataFrame, range_bytes: int = RANGE_BYTES) -> RangeBoundaries:
        """Sample boundaries for ranges of about ``range_bytes``, targeting at least one range per shuffle partition.

        Half of the sample is size-weighted and half is uniform, so both long and short texts are evenly distributed.
        """
        row_bytes = F.octet_length("content").cast("long") + 1
        row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
        if not row_count:
            return cls(b"")
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_ranges = min(
            max(math.ceil(total_bytes / range_bytes), num_partitions), MAX_RANGES
        )
        sample_probability = (row_bytes / total_bytes + 1 / row_count) * (
            num_ranges * SAMPLES_PER_RANGE / 2
        )
        keys = sorted(
            bytes(key)
            for (key,) in df.filter(F.rand(0) < sample_probability)
            .select(_range_key())
            .collect()
        )
        return cls(
            b"".join(
                sorted(
                    {
                        keys[len(keys) * i // num_ranges]
                        for i in range(1, num_ranges)
                        if keys
                    }
                )
            )
        )

    @property
    def ranges(self) -> int:
        return len(self.packed) // _KEY_BYTES + 1

    def place(self, df: DataFrame) -> DataFrame:
        """Assign each row's ``range`` by binary search. Only rows flagged ``at_edge`` can have duplicates in other ranges."""
        packed, key = F.lit(self.packed), F.col("key")

        def get_boundary(index: Column, width: int) -> Column:
            return F.substring(
                packed, (F.greatest(index, F.lit(1)) - 1) * _KEY_BYTES + 1, width
            )

        def advance_search(current: Column, step: Column) -> Column:
            candidate = current + step
            return F.when(
                (candidate < self.ranges)
                & (get_boundary(candidate, _KEY_BYTES) <= key),
                candidate,
            ).otherwise(current)

        search_steps = F.lit(
            [1 << power for power in reversed(range(self.ranges.bit_length()))]
        )
        assigned = df.withColumn("key", _range_key()).withColumn(
            "range", F.aggregate(search_steps, F.lit(0), advance_search)
        )
        bounds = (
            get_boundary(F.col("range") + offset, _CONTENT_KEY_BYTES)
            for offset in (0, 1)
        )
        return assigned.withColumn(
            "at_edge", F.substring(key, 1, _CONTENT_KEY_BYTES).isin(*bounds)
        ).drop("key")


def _range_key() -> Column:
    prefix = F.expr(
        f"rpad(substring(content, 1, {_PREFIX_BYTES}), {_PREFIX_BYTES}, x'00')"
    )
    hashes = F.xxhash64("content"), F.xxhash64("doc_id", F.spark_partition_id())
    return F.concat(
        prefix, *(F.unhex(F.lpad(F.hex(value), 16, "0")) for value in hashes)
    )
