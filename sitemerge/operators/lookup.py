"""The skew-tolerant many-to-one join used for all id remapping and existence checks.

Clinic data is skewed in two ways: one hot key can cover a third of the rows (a shared walk-in chart,
a placeholder uuid), and optional foreign keys are mostly null. A plain shuffle join would send either
group to a single task. ``lookup_join`` handles both by adding a *salt* as an extra join key:

* A row with a null key never matches, so its salt is a hash of the whole row, excluding maps and
  variants, which Spark cannot hash. This spreads such rows evenly across all partitions.
* For other rows the salt is a hash of the key. No input is already partitioned by it, so each side
  is shuffled immediately before the join. That is the only plan shape in which adaptive query
  execution splits a skewed partition across tasks; it skips joins where one side comes directly
  from an aggregate, as most lookup tables here do. The first lookup join in a session enables
  skew join optimization, regardless of how the session was created.

No broadcast hints are used because id maps grow with the data. Spark broadcasts a side only when its
size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from sitemerge.runtime.session import enable_skew_join
from sitemerge.schema import quoted

JoinKeys = Sequence[str] | Mapping[str, str]


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {column: column for column in on}


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key, adding its non-key columns.

    ``on`` lists the join keys, or maps columns or SQL expressions of ``df`` to columns of
    ``lookup_df`` of the same type. Null keys never match. ``how`` is 'left', 'inner', 'left_semi' or
    'left_anti'.
    """
    enable_skew_join(df.sparkSession)
    join_keys = normalize_join_keys(on)
    key_aliases = {
        right_key: f"_key{index}" for index, right_key in enumerate(join_keys.values())
    }
    conditions = [
        f"{left_key} = {key_aliases[right_key]}"
        for left_key, right_key in join_keys.items()
    ]
    salt_sql = f"hash({', '.join(join_keys)})"
    if how in ("left", "left_anti"):
        has_null_key_sql = " OR ".join(f"{left_key} IS NULL" for left_key in join_keys)
        salt_sql = f"if({has_null_key_sql}, hash({', '.join(_get_hashable_field_paths(df.schema))}), {salt_sql})"
    conditions.append(f"{salt_sql} = hash({', '.join(key_aliases.values())})")
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def _get_hashable_field_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        if _is_hashable(field.dataType):
            yield prefix + quoted(field.name)
        elif isinstance(field.dataType, StructType):
            yield from _get_hashable_field_paths(
                field.dataType, f"{prefix}{quoted(field.name)}."
            )


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _select_distinct_keys(lookup_df: DataFrame, on: JoinKeys) -> DataFrame:
    return lookup_df.select(*normalize_join_keys(on).values()).distinct()


def flag_key_exists(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's join key exists in ``lookup_df``."""
    joined_df = lookup_join(
        df,
        _select_distinct_keys(lookup_df, on).withColumn(flag_column, F.lit(True)),
        on,
    )
    return joined_df.withColumn(flag_column, F.col(flag_column).isNotNull())


def semi_join(df: DataFrame, lookup_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key exists in ``lookup_df``."""
    return lookup_join(df, _select_distinct_keys(lookup_df, on), on, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key is not in ``lookup_df``, including all rows with a null in their key."""
    return lookup_join(df, _select_distinct_keys(lookup_df, on), on, "left_anti")
