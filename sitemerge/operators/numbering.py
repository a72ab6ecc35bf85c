"""Assign consecutive ids in sort order without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.runtime.scratch import COMPRESSION_OPTIONS, materialize

# monotonically_increasing_id() stores a row counter in this many low bits and the partition index above them.
_COUNTER_BITS = 33
_PARTITION_INDEX_SQL = f"int(shiftright(_position, {_COUNTER_BITS}))"
_ROW_NUMBER_IN_PARTITION_SQL = f"(_position & {2**_COUNTER_BITS - 1}) + 1"
_EXISTING_IDS_MARKER = -1


def allocate_ids(
    df: DataFrame,
    order_by: Sequence[str],
    existing_ids_df: DataFrame,
    into: str = "target_id",
    reserve: Callable[[int, int], int] | None = None,
) -> DataFrame:
    """Assign consecutive ids sorted by ``order_by``, starting after the maximum existing id (0 if none).

    ``order_by`` must uniquely identify a row; ``existing_ids_df`` has a single id column. If other writers also
    allocate ids, pass ``reserve``: it takes the row count and maximum existing id, and returns the id to start after.

    Spark range-partitions the rows about evenly, regardless of site skew or id sparsity, and each
    partition numbers its own rows. A retried task gets the same range and so produces the same
    numbers. They are materialized before use, since recomputation could choose different range
    boundaries. Only one count per partition is collected to the driver.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_position", F.monotonically_increasing_id()
    )
    materialized_df = materialize(sorted_df, "numbered", COMPRESSION_OPTIONS)
    numbers_df = materialized_df.selectExpr(
        f"{_PARTITION_INDEX_SQL} AS part", f"{_ROW_NUMBER_IN_PARTITION_SQL} AS number"
    )
    numbers_df = numbers_df.union(
        existing_ids_df.selectExpr(
            str(_EXISTING_IDS_MARKER), existing_ids_df.columns[0]
        )
    )
    max_by_partition = dict(numbers_df.groupBy("part").max("number").collect())
    base_id = max_by_partition.pop(_EXISTING_IDS_MARKER, None) or 0
    if reserve and max_by_partition:
        base_id = reserve(sum(max_by_partition.values()), base_id)
    offsets = accumulate(
        (
            max_by_partition.get(index, 0)
            for index in range(max(max_by_partition, default=0))
        ),
        initial=base_id,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_INDEX_SQL}]"
    return materialized_df.selectExpr(
        *df.columns, f"{offset_sql} + {_ROW_NUMBER_IN_PARTITION_SQL} AS {into}"
    )
