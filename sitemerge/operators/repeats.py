"""Joins for site rows that may contain duplicates. The join and the deduplication share one shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.collation import Collation
from sitemerge.functions.uuids import pack_uuids
from sitemerge.operators.conflicts import SOURCE_KEY
from sitemerge.operators.crowds import SkewProfile
from sitemerge.operators.frames import drop_duplicates_by_key
from sitemerge.operators.id_maps import to_id_map_entries, map_by_uuid

# The join compares each row with every row in its bucket of 2^5 consecutive ids.
_ID_BUCKET_BITS = 5


def deduplicate_and_join_by_id(
    site_df: DataFrame, right_df: DataFrame, skew_profile: SkewProfile
) -> DataFrame:
    """Deduplicate site rows and join them to ``right_df`` on ``site`` and ``source_id``.

    Rows with adjacent ids were entered together and tend to be similar, so partitioning by id bucket helps this
    shuffle and the next compress well. If ``skew_profile`` has hot keys, duplicates are dropped beforehand.
    """
    id_bucket = F.shiftright("source_id", _ID_BUCKET_BITS)
    if skew_profile.values:
        site_df = drop_duplicates_by_key(site_df, SOURCE_KEY)
    partitioned_df = site_df.withColumn("_stretch", id_bucket).repartition(
        "_stretch", "site"
    )
    right_aliases = {
        "_stretch": "_their_stretch",
        "site": "_their_site",
        "source_id": "_their_id",
    }
    right_df = right_df.withColumn("_stretch", id_bucket).withColumnsRenamed(
        right_aliases
    )
    # Compare ids with XOR: plain equality would make them a join key, and Spark would repartition by them.
    join_condition = F.expr(
        "_stretch = _their_stretch AND site = _their_site AND (source_id ^ _their_id) = 0"
    )
    return (
        drop_duplicates_by_key(partitioned_df, ["_stretch", *SOURCE_KEY])
        .join(right_df, join_condition)
        .drop("_stretch", *right_aliases.values())
    )


def deduplicate_and_map_by_uuid(
    site_df: DataFrame,
    uuid_lookup_df: DataFrame,
    collation: Collation = Collation.EXACT,
) -> DataFrame:
    """Deduplicate site rows and map them as ``map_by_uuid`` does, keeping unmatched rows. Expects string uuids.

    Rows with a null or hot uuid would skew a shuffle by uuid, so they go through two shuffles that spread them out.
    """
    hot_uuids = list(SkewProfile.of(collation.keyed(site_df, ["uuid"]), "uuid").values)
    join_key = F.expr(collation.key("uuid"))
    is_skewed = join_key.isNull() | join_key.isin(hot_uuids)
    skewed_df = drop_duplicates_by_key(site_df.filter(is_skewed), SOURCE_KEY)
    skewed_id_map = map_by_uuid(
        skewed_df,
        uuid_lookup_df.filter(F.col("uuid").isin(hot_uuids)),
        collation,
        "left",
    )
    partitioned_df = collation.keyed(
        pack_uuids(site_df.filter(~is_skewed)), ["uuid"]
    ).repartition("uuid")
    joined_df = drop_duplicates_by_key(partitioned_df, ["uuid", *SOURCE_KEY]).join(
        pack_uuids(uuid_lookup_df), "uuid", "left"
    )
    return to_id_map_entries(joined_df).unionByName(skewed_id_map)
