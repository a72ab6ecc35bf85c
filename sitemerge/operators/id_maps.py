"""Id maps and foreign key remapping.

An id map has the columns ``site``, ``source_id`` and ``target_id``. The mapping is many-to-one:
several site rows may share a target, but each has at most one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.collation import Collation, restore_original_values
from sitemerge.functions.uuids import pack_uuids, unpack_uuids
from sitemerge.operators.id_sets import flag_parent_exists, prefilter_by_id_bitmap
from sitemerge.operators.lookup import lookup_join

# Merge status of an id map entry, based on whether its target exists.
MERGED = "merged"
PENDING = "pending"
UNMAPPED = "unmapped"


def remap_foreign_key(
    df: DataFrame,
    column: str,
    id_map: DataFrame,
    into: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Remap a foreign key using the id map for the row's site, either in place or into the column ``into``.

    A null, dangling or unmapped foreign key becomes null; with ``how='inner'`` its row is dropped instead.
    """
    targets_df = id_map.selectExpr("source_id", "site", "target_id AS _target")
    joined_df = lookup_join(df, targets_df, {column: "source_id", "site": "site"}, how)
    return joined_df.withColumn(into or column, F.col("_target")).drop("_target")


def prune_id_map(
    id_map: DataFrame, df: DataFrame, fk_columns: Sequence[str]
) -> DataFrame:
    """Prune the id map to a superset of the entries needed to remap ``fk_columns``. Pruned entries are not shuffled."""
    referenced_df = df.select(
        "site", F.explode(F.array(*fk_columns)).alias("source_id")
    ).filter("source_id IS NOT NULL")
    return prefilter_by_id_bitmap(id_map, referenced_df, "source_id")


def map_by_uuid(
    site_df: DataFrame,
    uuid_lookup_df: DataFrame,
    collation: Collation = Collation.EXACT,
    how: str = "inner",
) -> DataFrame:
    """Map each site row to the central row with the same uuid, regardless of where that row originated.

    Columns of ``site_df`` other than ``site``, ``source_id`` and ``uuid`` are passed through. With
    ``how='left'``, unmatched rows are kept.
    """
    keyed_df = collation.keyed(pack_uuids(site_df), ["uuid"])
    return to_id_map_entries(
        lookup_join(keyed_df, pack_uuids(uuid_lookup_df), ["uuid"], how)
    )


def to_id_map_entries(site_df: DataFrame) -> DataFrame:
    """Convert site rows joined to their uuid's ``holder_id`` to id map entries, undoing any collation or packing."""
    restored_df = unpack_uuids(restore_original_values(site_df))
    other_columns = [
        column
        for column in restored_df.columns
        if column not in ("site", "source_id", "uuid", "holder_id")
    ]
    return restored_df.selectExpr(
        "site",
        "source_id",
        "holder_id AS target_id",
        "uuid AS source_uuid",
        *other_columns,
    )


def summarize_copies_by_origin(persons_df: DataFrame) -> DataFrame:
    """Aggregate central persons by the site person they were copied from.

    Expects ``id``, ``origin_site`` and ``person_id2``. Returns ``site`` and ``source_id`` with the
    ``first_id`` and ``last_id`` of their copies and the number of ``copies``. Duplicate input rows
    affect only that count.
    """
    return (
        persons_df.filter("origin_site IS NOT NULL AND person_id2 IS NOT NULL")
        .selectExpr("person_id2 AS source_id", "origin_site AS site", "id")
        .groupBy("source_id", "site")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("copies"),
        )
    )


def build_oldest_copy_map(persons_df: DataFrame) -> DataFrame:
    """Map each originating site person to its oldest central copy."""
    return summarize_copies_by_origin(persons_df).selectExpr(
        "site", "source_id", "first_id AS target_id"
    )


def build_latest_copy_map(
    site_persons_df: DataFrame, persons_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Map each site person to its latest central copy, keeping its other columns. Site persons must be unique."""
    latest_df = summarize_copies_by_origin(persons_df).selectExpr(
        "site", "source_id", "last_id AS target_id"
    )
    return site_persons_df.withColumnRenamed("id", "source_id").join(
        latest_df, ["source_id", "site"], how
    )


def add_merge_status(id_map: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Set ``merge_status`` based on whether each entry's target exists as an ``id`` in ``targets_df``."""
    status = (
        F.when(F.col("_exists"), MERGED)
        .when(F.col("target_id").isNotNull(), PENDING)
        .otherwise(UNMAPPED)
    )
    flagged_df = flag_parent_exists(
        id_map, "target_id", targets_df, "_exists", within=()
    )
    return flagged_df.withColumn("merge_status", status).drop("_exists")
