"""Collations that control how a merge compares strings.

Joins and aggregations use a *collation key*, a plain string shared by all values that compare equal. Spark's
collated string types are unsuitable here: ``hash`` ignores their collation, and they cannot be bucketed.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.uuids import has_packed_uuids, transform_noncanonical_sql

_ORIGINAL_VALUES_COLUMN = "_spellings"


class Collation(Enum):
    """String equality rules. Each value is the name of the equivalent Spark collation."""

    EXACT = "UTF8_BINARY"
    """Strings are equal only if their code points are identical."""
    LOOSE = "UTF8_LCASE_RTRIM"
    """Ignores case and trailing spaces, like most databases. Accents and other whitespace are significant."""

    def key(self, expr: str) -> str:
        """Return SQL for the collation key of a SQL expression."""
        return expr if self is Collation.EXACT else f"lower(rtrim({expr}))"

    def distinct(self, array_expr: str, besides: str = "array()") -> str:
        """Return SQL that deduplicates an array by collation key, keeping first occurrences not in ``besides``."""
        predicate = f"other -> {self.key('other')} <=> {self.key('text')}"
        return f"filter({array_expr}, (text, place) -> NOT exists(concat({besides}, slice({array_expr}, 1, place)), {predicate}))"

    def keyed(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace strings and packed uuids in ``columns`` with collation keys. Undo with ``restore_original_values``.

        An original value is retained only where it differs from its key.
        """
        if self is Collation.EXACT:
            return df
        dtypes = dict(df.dtypes)
        keys = {
            column: F.expr(self.key(column))
            for column in columns
            if dtypes[column] == "string"
        }
        if "uuid" in columns and has_packed_uuids(df):
            keys["uuid"] = F.expr(transform_noncanonical_sql("uuid", self.key))
        original_values = (
            F.when(F.col(column) != key, F.col(column)).alias(column)
            for column, key in keys.items()
        )
        return (
            df.withColumns(
                {**keys, _ORIGINAL_VALUES_COLUMN: F.struct(*original_values)}
            )
            if keys
            else df
        )


def restore_original_values(df: DataFrame) -> DataFrame:
    """Restore the values that ``Collation.keyed`` replaced with collation keys."""
    if _ORIGINAL_VALUES_COLUMN not in df.columns:
        return df
    original_values = {
        name: F.coalesce(F.col(_ORIGINAL_VALUES_COLUMN)[name], name)
        for name in df.schema[_ORIGINAL_VALUES_COLUMN].dataType.names
    }
    return df.withColumns(original_values).drop(_ORIGINAL_VALUES_COLUMN)
