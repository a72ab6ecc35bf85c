"""Id sets stored as bitmaps, with one 64-bit word per bucket of 64 consecutive ids.

Databases assign ids sequentially, so a table's ids occupy few buckets. Each task sets its bits before
the shuffle, which then moves one row per bucket instead of one per id. Results are exact for any
ids; sparse ids just compress less well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.lookup import JoinKeys, normalize_join_keys, lookup_join
from sitemerge.runtime.scratch import materialize
from sitemerge.schema import quoted


def _run(column: str) -> str:
    return f"shiftright({column}, 6)"


def _build_bit_mask_sql(column: str) -> str:
    return f"shiftleft(1L, int({column} & 63))"


# Aggregate expression that is false only if the group has no duplicate ``id``.
MAY_HAVE_DUPLICATES_SQL = f"count(*) > bit_count(bit_or({_build_bit_mask_sql('id')}))"

# The hash space is split into 2^26 ranges, so their bitmap has at most about a million words.
_HASH_RANGE_BITS = 26

# Broadcast id bitmaps are capped at the same number of words.
MAX_WORDS = 1 << 20

# A block has 2^9 consecutive ids. Larger blocks need fewer checksums, but select more unchanged rows per change.
_BLOCK_BITS = 9


def compute_partial_distinct_counts(rows: DataFrame) -> DataFrame:
    """Compute partial counts of distinct ``id`` values, grouped by all other columns. Sum them to get totals.

    Returns one row per id bucket, with its ``distinct_rows``, ``all_rows``, ``smallest_id`` and
    ``largest_id``. Rows with a null id count as distinct.
    """
    group_columns = [column for column in rows.columns if column != "id"]
    return rows.groupBy(F.expr(f"{_run('id')} AS id_run"), *group_columns).agg(
        F.expr(
            f"coalesce(bit_count(bit_or({_build_bit_mask_sql('id')})), 0) + count_if(id IS NULL) AS distinct_rows"
        ),
        F.expr("count(*) AS all_rows"),
        F.expr("min(id) AS smallest_id"),
        F.expr("max(id) AS largest_id"),
    )


def may_have_duplicate_ids(rows: DataFrame) -> bool:
    """Return False if and only if every ``id`` is unique and non-null."""
    buckets_df = rows.groupBy(F.expr(_run("id"))).agg(
        F.expr(f"coalesce({MAY_HAVE_DUPLICATES_SQL}, true) AS repeats")
    )
    return not buckets_df.filter("repeats").isEmpty()


def id_set(rows: DataFrame) -> DataFrame:
    """Build a bitmap of the ``id`` values for each combination of the other columns."""
    group_columns = [column for column in rows.columns if column != "id"]
    return rows.groupBy(F.expr(f"{_run('id')} AS id_run"), *group_columns).agg(
        F.expr(f"bit_or({_build_bit_mask_sql('id')}) AS id_bits")
    )


def broadcast_id_set(rows: DataFrame) -> DataFrame | None:
    """Materialize the ``id_set`` and return it with a broadcast hint, or None if it exceeds ``MAX_WORDS``."""
    bitmap_df = materialize(id_set(rows), "id-set")
    return F.broadcast(bitmap_df) if bitmap_df.count() <= MAX_WORDS else None


def flag_in_id_set(
    rows: DataFrame, link: str, ids: DataFrame, flag_column: str, within: JoinKeys
) -> DataFrame:
    """Add a boolean column indicating whether ``link`` is in the bitmap ``ids``, matching on the ``within`` keys."""
    joined_df = lookup_join(
        rows, ids, {_run(link): "id_run", **normalize_join_keys(within)}
    )
    is_set_sql = f"id_bits IS NOT NULL AND (id_bits & {_build_bit_mask_sql(link)}) != 0"
    return joined_df.selectExpr(
        *map(quoted, rows.columns), f"{is_set_sql} AS {flag_column}"
    )


def flag_parent_exists(
    rows: DataFrame,
    link: str,
    parents: DataFrame,
    flag_column: str,
    within: JoinKeys = ("site",),
) -> DataFrame:
    """Add a boolean column indicating whether ``link`` references a parent ``id``, matching on the ``within`` keys."""
    return flag_in_id_set(
        rows,
        link,
        id_set(parents.select("id", *normalize_join_keys(within).values())),
        flag_column,
        within,
    )


def filter_with_parent(
    rows: DataFrame, link: str, parents: DataFrame, within: JoinKeys = ("site",)
) -> DataFrame:
    """Return the rows whose foreign key ``link`` is neither null nor dangling."""
    return (
        flag_parent_exists(rows, link, parents, "_exists", within)
        .filter("_exists")
        .drop("_exists")
    )


def prefilter_by_id_bitmap(
    rows: DataFrame, keys_df: DataFrame, column: str
) -> DataFrame:
    """Keep the rows whose ``site`` and id ``column`` are in ``keys_df``, plus some false positives.

    Broadcasts a bitmap of at most ``MAX_WORDS`` words, so ``rows`` is not shuffled. Id buckets are hashed into
    those words, so the false positive rate grows with the number of buckets in ``keys_df``.
    """
    word_sql = f"pmod(xxhash64(site, {_run(column)}), {MAX_WORDS})"
    bitmap_df = keys_df.groupBy(F.expr(f"{word_sql} AS _word")).agg(
        F.expr(f"bit_or({_build_bit_mask_sql(column)}) AS _bits")
    )
    return rows.join(
        F.broadcast(bitmap_df),
        F.expr(f"{word_sql} = _word AND (_bits & {_build_bit_mask_sql(column)}) != 0"),
        "left_semi",
    )


def prefilter_by_hash_ranges(
    rows: DataFrame, keys_df: DataFrame, column: str
) -> DataFrame:
    """Keep the rows whose ``column`` value, null included, is in ``keys_df``, plus a few in the same hash ranges.

    Broadcasts a bitmap whose size is bounded regardless of the number of keys, so ``rows`` is not shuffled.
    """
    return split_by_hash_ranges(rows, keys_df, column)[0]


def split_by_hash_ranges(
    rows: DataFrame, keys_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass ``prefilter_by_hash_ranges`` and the rest. Equal values stay together."""
    hash_range_sql = f"shiftrightunsigned(xxhash64({column}), {64 - _HASH_RANGE_BITS})"
    bitmap_df = F.broadcast(id_set(keys_df.selectExpr(f"{hash_range_sql} AS id")))
    flagged_df = flag_in_id_set(rows, hash_range_sql, bitmap_df, "_wanted", ())
    return flagged_df.filter("_wanted").drop("_wanted"), flagged_df.filter(
        "NOT _wanted"
    ).drop("_wanted")


def in_unsettled_blocks(
    rows: DataFrame, current_df: DataFrame, desired_df: DataFrame
) -> DataFrame:
    """Prefilter ``rows`` to the id blocks that appear in ``desired_df`` and whose cells differ from ``current_df``.

    A cell is an (``id``, ``column_name``, ``value``) row and must be unique on each side; a missing current cell
    counts as null. Each task XORs its cell hashes into per-block checksums, so excluded rows are never shuffled.
    A checksum collision hides a difference in about one in 2^64 blocks.
    """
    block_sql = f"shiftright(id, {_BLOCK_BITS}) AS _block"
    hash_sql = "if(value IS NULL, 0L, xxhash64(id, column_name, value)) AS digest"
    cells_df = desired_df.selectExpr(block_sql, hash_sql, "true AS wanted")
    cells_df = cells_df.union(
        current_df.filter("value IS NOT NULL").selectExpr(block_sql, hash_sql, "false")
    )
    blocks_df = cells_df.groupBy("_block").agg(
        F.expr("bool_or(wanted) AND bit_xor(digest) != 0 AS unsettled")
    )
    return prefilter_by_hash_ranges(
        rows.selectExpr("*", block_sql), blocks_df.filter("unsettled"), "_block"
    ).drop("_block")
