"""Conflict resolution for site rows whose key already exists.

Site rows are identified and ordered by ``site`` and ``source_id``. Central rows are identified by ``id``.
Strings are compared under a collation (exact by default) and keep their original values.
Null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.collation import Collation, restore_original_values
from sitemerge.functions.uuids import derive_uuid, with_packed_uuids
from sitemerge.operators.frames import any_null, get_first_per_key, union_all
from sitemerge.operators.lookup import flag_key_exists, lookup_join

SOURCE_KEY = ("site", "source_id")

# Values of uuid_action, which records how an added row's uuid was handled.
UUID_KEPT = "kept"
UUID_CONFLICT = "uuid_clash"


def deduplicate_candidates(
    candidates: DataFrame,
    central: DataFrame | None,
    keys: Sequence[str],
    collation: Collation = Collation.EXACT,
) -> DataFrame:
    """Return the first candidate for each key, excluding keys that already exist in ``central``.

    Central keys are unioned in as rows with a null site, which sort first. A single aggregation then
    resolves conflicts with central, conflicts between candidates and duplicate rows.
    """
    has_null_key = any_null(keys)
    # A row with a null key is deduplicated only against copies of the same source row.
    keyed = collation.keyed(candidates, keys).withColumn(
        "_alone", F.when(has_null_key, F.struct(*SOURCE_KEY))
    )
    if central is not None:
        keyed = union_all(
            [keyed, collation.keyed(central, keys).select(*keys).filter(~has_null_key)]
        )
    deduplicated = with_packed_uuids(
        lambda packed: get_first_per_key(packed, [*keys, "_alone"], SOURCE_KEY), keyed
    )
    return restore_original_values(
        deduplicated.filter("site IS NOT NULL").drop("_alone")
    )


def resolve_uuid_owners(
    central: DataFrame,
    added: DataFrame,
    claimed: bool = False,
    collation: Collation = Collation.EXACT,
) -> DataFrame:
    """Map each uuid's collation key to ``holder_id``, its lowest id across central and added rows.

    Set ``claimed`` if ``deduplicate_candidates`` has already made the added rows' uuids unique, to avoid
    shuffling those rows. If both inputs have packed uuids, the output keys are packed too.
    """
    existing = collation.keyed(central.filter("uuid IS NOT NULL"), ["uuid"]).select(
        "uuid", "id"
    )
    incoming = collation.keyed(added.filter("uuid IS NOT NULL"), ["uuid"]).select(
        "uuid", "target_id"
    )

    def get_min_id_per_uuid(df: DataFrame) -> DataFrame:
        return with_packed_uuids(
            lambda packed: packed.groupBy("uuid").agg(F.min("id").alias("holder_id")),
            df,
        )

    return (
        get_min_id_per_uuid(existing).union(incoming)
        if claimed
        else get_min_id_per_uuid(existing.union(incoming))
    )


def replace_conflicting_uuids(
    added: DataFrame,
    central: DataFrame,
    entity: str,
    other_reason: Column | None = None,
    collation: Collation = Collation.EXACT,
) -> DataFrame:
    """Assign a new uuid to each added row whose uuid is already used by central or by an earlier row.

    ``other_reason`` is a string column that also forces a new uuid where it is not null. ``uuid_action``
    records the outcome. Replacements are derived from the row's new id, so they are unique across runs.
    """
    conflict_reason = F.when(F.col("holder_id") < F.col("target_id"), UUID_CONFLICT)
    reasons = (
        [conflict_reason] if other_reason is None else [conflict_reason, other_reason]
    )
    action = F.coalesce(*reasons, F.lit(UUID_KEPT))
    replacement = derive_uuid(F.lit(entity), "target_id", *SOURCE_KEY, "uuid")
    uuid = F.when(action == UUID_KEPT, F.col("uuid")).otherwise(replacement)
    joined = lookup_join(
        added,
        resolve_uuid_owners(central, added, collation=collation),
        {collation.key("uuid"): "uuid"},
    )
    return joined.withColumns({"uuid": uuid, "uuid_action": action}).drop("holder_id")


def flag_duplicate_content(
    df: DataFrame,
    central: DataFrame,
    owner_col: str,
    content_cols: Sequence[str],
    flag_col: str,
    collation: Collation = Collation.EXACT,
) -> DataFrame:
    """Flag rows matching a central row on ``owner_col`` and ``content_cols``. The content comparison is null-safe."""
    content = F.expr(f"struct({', '.join(map(collation.key, content_cols))})")
    flagged = flag_key_exists(
        df.withColumn("_content", content),
        central.withColumn("_content", content),
        [owner_col, "_content"],
        flag_col,
    )
    return flagged.drop("_content")
