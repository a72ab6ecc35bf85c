"""Insert into a table with multiple unique keys, matching the result of sequential row-by-row inserts.

Deduplicating one key at a time would be wrong: a row rejected on one key must not block other rows on the
next. A row's outcome can therefore depend on an arbitrarily long chain of earlier rows. Conflicts are resolved
iteratively, as in the parallel greedy matching of Blelloch, Fineman and Shun (2012):

* Key values that occur in only one row cannot conflict. Every other value is assigned a numeric *lock* id.
* Pending rows are range-partitioned into blocks by insertion order (``turn``), and one task replays each block.
  A row stays pending only if its outcome depends on a pending row in an earlier block.
* The inserted rows then eliminate all other rows that need one of their locks, across all blocks.

Each pass resolves at least the entire first block, plus every row that is first on all its locks. A chain
therefore takes one pass per block it spans rather than one per row. A skewed value, such as one shared by a
third of all rows, is handled by a partial aggregate and a join that is split like any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.conflicts import SOURCE_KEY
from sitemerge.operators.frames import any_null, union_all
from sitemerge.operators.lookup import anti_join, semi_join, lookup_join
from sitemerge.operators.numbering import allocate_ids
from sitemerge.runtime.scratch import materialize, release_materialized
from sitemerge.runtime.shipping import ship_library

UniqueKeys = Mapping[str, Sequence[str]]

# Target rows per block. Each task keeps the locks of one block in memory.
BLOCK_ROWS = 250_000


@dataclass(frozen=True)
class InsertResult:
    """The outcome for each candidate row: inserted or skipped."""

    key_names: Sequence[str]
    turns: DataFrame
    """The candidates, with their insertion order in ``turn``."""
    claims: DataFrame
    """One row per ``turn`` and conflicting ``key``, with its ``lock`` and the ``central_id`` that holds it, if any."""
    skipped_turns: DataFrame

    def added(self) -> DataFrame:
        return self.turns.join(self.skipped_turns, "turn", "left_anti").drop("turn")

    def skipped(self, inserted: DataFrame) -> DataFrame:
        """Return each skipped row's first key violated at insert time (``clash_key``) and its lowest ``holder_id``.

        ``inserted`` contains the inserted rows with their assigned ``target_id``.
        """
        violations = self._held_claims(inserted)
        conflicts = violations.groupBy("turn").agg(
            F.min("key").alias("key"), F.min_by("holder_id", "key").alias("holder_id")
        )
        key_name = F.lit(list(self.key_names))[F.col("key")].alias("clash_key")
        return (
            self.turns.select(*SOURCE_KEY, "turn")
            .join(conflicts, "turn")
            .select(*SOURCE_KEY, key_name, "holder_id")
        )

    def stand_ins(self, inserted: DataFrame) -> DataFrame:
        """Return each skipped row's ``stand_in``: the lowest id it conflicts with on any key, ignoring later rows."""
        min_holder_ids = (
            self._held_claims(inserted)
            .groupBy("turn")
            .agg(F.min("holder_id").alias("stand_in"))
        )
        return (
            self.turns.select(*SOURCE_KEY, "turn")
            .join(min_holder_ids, "turn")
            .drop("turn")
        )

    def _held_claims(self, inserted: DataFrame) -> DataFrame:
        ids = self.turns.select(*SOURCE_KEY, "turn").join(
            inserted.select(*SOURCE_KEY, "target_id"), list(SOURCE_KEY)
        )
        holders = self.claims.join(ids, "turn").selectExpr(
            "lock", "turn AS held_since", "target_id"
        )
        holder_id = F.expr(
            "coalesce(central_id, if(held_since < turn, target_id, NULL))"
        )
        return (
            lookup_join(self.claims, holders, ["lock"])
            .withColumn("holder_id", holder_id)
            .filter("holder_id IS NOT NULL")
        )


def insert_with_unique_keys(
    candidates: DataFrame,
    central: DataFrame,
    keys: UniqueKeys,
    block_rows: int = BLOCK_ROWS,
) -> InsertResult:
    """Insert candidates in site and source id order, skipping any that share a key with central or an inserted row.

    ``keys`` is an ordered mapping of unique key names to columns. Candidates must be deduplicated; central
    rows have an ``id`` and may contain duplicates or key conflicts. A key with a null column never matches.
    ``block_rows`` affects only partitioning, not the result.
    """
    if not keys or not all(keys.values()):
        raise ValueError("there must be a unique key, and each must have a column")
    ordered = allocate_ids(
        candidates, SOURCE_KEY, candidates.sparkSession.range(0), "turn"
    )
    claims = materialize(
        _find_conflicting_values(
            _explode_key_values(ordered, keys, "turn"),
            _explode_key_values(central, keys, "id"),
        ),
        "claims",
    )
    row_locks = claims.groupBy("turn").agg(
        F.collect_list("lock").alias("locks"), F.count("central_id").alias("held")
    )
    accepted = _resolve_lock_winners(
        row_locks.filter("held = 0").drop("held"), block_rows
    )
    return InsertResult(
        list(keys),
        ordered,
        claims,
        anti_join(row_locks.select("turn"), accepted, ["turn"]),
    )


def _explode_key_values(rows: DataFrame, keys: UniqueKeys, row_id: str) -> DataFrame:
    """Return one row per key without nulls. ``value`` has one field per key, so all key values compare exactly."""
    key_structs = [
        F.when(~any_null(columns), F.struct(*columns)) for columns in keys.values()
    ]
    fields = [
        F.when(F.col("key") == index, value).alias(f"key{index}")
        for index, value in enumerate(key_structs)
    ]
    exploded = rows.withColumn("key", F.explode(F.lit(list(range(len(keys))))))
    is_complete = " OR ".join(
        f"value.key{index} IS NOT NULL" for index in range(len(keys))
    )
    return exploded.select(row_id, "key", F.struct(*fields).alias("value")).filter(
        is_complete
    )


def _find_conflicting_values(
    candidate_keys: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Return candidate key values shared with another row. Lock ids derive from the first claim, avoiding a counter."""
    by_value = union_all([candidate_keys, existing_keys]).groupBy("value")
    by_value = by_value.agg(
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        F.min("id").alias("central_id"),
    )
    conflicts = by_value.filter(
        "first < last OR first IS NOT NULL AND central_id IS NOT NULL"
    )
    lock_expr = f"first * {len(candidate_keys.schema['value'].dataType)} + key AS lock"
    return lookup_join(candidate_keys, conflicts, ["value"], "inner").selectExpr(
        "turn", "key", lock_expr, "central_id"
    )


def _resolve_lock_winners(row_locks: DataFrame, block_rows: int) -> DataFrame:
    """Return the ``turn`` of each input row (``turn``, ``locks``) that acquires all its locks."""
    ship_library(row_locks.sparkSession.sparkContext)
    accepted = [row_locks.sparkSession.range(0).toDF("turn")]
    pending = materialize(row_locks, "undecided")
    while count := pending.count():
        claims = pending.select("turn", F.explode("locks").alias("lock"))
        claims = lookup_join(
            claims,
            claims.groupBy("lock").agg(F.min("turn").alias("first")),
            ["lock"],
            "inner",
        )
        rows = claims.groupBy("turn").agg(
            F.collect_list("lock").alias("locks"), F.min("first").alias("first_rival")
        )
        blocks = rows.repartitionByRange(
            -(-count // block_rows), "turn"
        ).sortWithinPartitions("turn")
        replayed = materialize(
            blocks.mapInArrow(
                _replay_block_inserts, "turn long, locks array<long>, won boolean"
            ),
            "replayed",
        )
        release_materialized(pending)
        accepted.append(replayed.filter("won").select("turn"))
        claims = replayed.select("turn", "won", F.explode("locks").alias("lock"))
        rejected = semi_join(claims.filter("NOT won"), claims.filter("won"), ["lock"])
        pending = materialize(
            anti_join(replayed.filter("NOT won").drop("won"), rejected, ["turn"]),
            "undecided",
        )
    release_materialized(pending)
    return union_all(accepted)


def _replay_block_inserts(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay a block's inserts in order, dropping rejected rows. ``won`` is true if accepted, false if pending."""
    held_locks = set()
    pending_locks = set()
    block_start = None
    for batch in block:
        outcomes = []
        for turn, locks, first_conflict in zip(*batch.to_pydict().values()):
            block_start = block_start or turn
            if not held_locks.isdisjoint(locks):
                outcomes.append(None)
                continue
            outcomes.append(
                first_conflict >= block_start and pending_locks.isdisjoint(locks)
            )
            (held_locks if outcomes[-1] else pending_locks).update(locks)
        yield batch.select(["turn", "locks"]).append_column(
            "won", pa.array(outcomes, pa.bool_())
        ).drop_null()
