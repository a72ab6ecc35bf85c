"""Deterministic UUID generation and binary UUID packing to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CANONICAL_UUID_PATTERN = (
    "^" + "-".join(f"[0-9a-f]{{{digits}}}" for digits in (8, 4, 4, 4, 12)) + r"\z"
)
_PACKED_BYTES = 16
_DASH_POSITIONS = (9, 14, 19, 24)


def derive_uuid(*parts: Column | str) -> Column:
    """Derive a well-formed name-based (version 3) UUID from ``parts``.

    Unlike a random UUID, it is stable across task retries and resumed runs.
    """
    digest = F.md5(F.concat_ws("|", *parts))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def packed(uuid_sql: str) -> str:
    """Return SQL that encodes a UUID string as binary, preserving equality, inequality and nulls.

    A canonical UUID shrinks to 16 bytes from 36, which compress poorly in a shuffle. Any other string is
    stored in full, prefixed with enough zero bytes to make it longer than a packed canonical UUID.
    """
    noncanonical_sql = f"concat(X'{'00' * (_PACKED_BYTES + 1)}', binary({uuid_sql}))"
    packed_sql = f"if({uuid_sql} RLIKE r'{_CANONICAL_UUID_PATTERN}', unhex(replace({uuid_sql}, '-', '')), {noncanonical_sql})"
    return _propagate_null_sql(uuid_sql, packed_sql, "X''")


def unpack_uuid_sql(packed_sql: str) -> str:
    """Return SQL that decodes the output of ``packed`` back to the original string."""
    canonical_sql = f"lower(hex({packed_sql}))"
    for position in _DASH_POSITIONS:
        canonical_sql = f"overlay({canonical_sql}, '-', {position}, 0)"
    return _propagate_null_sql(
        packed_sql,
        f"if({_is_canonical_sql(packed_sql)}, {canonical_sql}, {_noncanonical_text_sql(packed_sql)})",
        "''",
    )


def transform_noncanonical_sql(packed_sql: str, transform: Callable[[str], str]) -> str:
    """Return SQL that applies a string ``transform`` to a packed UUID. It must be a no-op on canonical UUIDs."""
    return f"if({_is_canonical_sql(packed_sql)}, {packed_sql}, {packed(transform(_noncanonical_text_sql(packed_sql)))})"


def _is_canonical_sql(packed_sql: str) -> str:
    return f"length({packed_sql}) = {_PACKED_BYTES}"


def _noncanonical_text_sql(packed_sql: str) -> str:
    return f"string(substr({packed_sql}, {_PACKED_BYTES + 2}))"


def _propagate_null_sql(source_sql: str, value_sql: str, default_sql: str) -> str:
    """Wrap ``value_sql`` so null checks push down to ``source_sql``, and to the scan, without evaluating it."""
    return f"if({source_sql} IS NULL, NULL, coalesce({value_sql}, {default_sql}))"


def has_packed_uuids(rows: DataFrame) -> bool:
    return ("uuid", "binary") in rows.dtypes


def pack_uuids(rows: DataFrame) -> DataFrame:
    """Pack the ``uuid`` column as binary. No-op if the column is missing or already packed."""
    return (
        rows.withColumn("uuid", F.expr(packed("uuid")))
        if ("uuid", "string") in rows.dtypes
        else rows
    )


def unpack_uuids(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("uuid", F.expr(unpack_uuid_sql("uuid")))
        if has_packed_uuids(rows)
        else rows
    )


def with_packed_uuids(
    transform: Callable[..., DataFrame], *dfs: DataFrame
) -> DataFrame:
    """Run ``transform(*dfs)`` with the string ``uuid`` column, if any, packed, then unpack the result.

    The transform must return that column. It may use it in equality and null checks, but not sort by it or parse it.
    """
    if {dtype for df in dfs for name, dtype in df.dtypes if name == "uuid"} != {
        "string"
    }:
        return transform(*dfs)
    return unpack_uuids(transform(*map(pack_uuids, dfs)))
