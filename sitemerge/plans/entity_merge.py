"""Merge one entity across all sites at once.

    screened -> candidates -> newcomers -> admitted -> id_map -> merged -> table

All merge decisions use only key columns: ids, foreign keys and the uuid. The remaining columns, including
free text and payloads, are shuffled only once, when the decisions are joined back.
Uuids are packed at the scan and stay packed until they are written or returned to callers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.collation import restore_original_values
from sitemerge.functions.uuids import has_packed_uuids, pack_uuids, unpack_uuids
from sitemerge.operators.conflicts import (
    SOURCE_KEY,
    deduplicate_candidates,
    resolve_uuid_owners,
)
from sitemerge.operators.counts import SiteCounts
from sitemerge.operators.crowds import SkewProfile
from sitemerge.operators.frames import build_stack_expr, union_all
from sitemerge.operators.id_maps import prune_id_map, map_by_uuid, remap_foreign_key
from sitemerge.operators.id_sets import (
    broadcast_id_set,
    flag_parent_exists,
    may_have_duplicate_ids,
)
from sitemerge.operators.lookup import anti_join
from sitemerge.operators.numbering import allocate_ids
from sitemerge.operators.self_links import apply_self_links, resolve_self_links
from sitemerge.plans.keyed import UniqueKeyAdmission
from sitemerge.plans.locations import BACKFILLED_ENTITIES, MISSING_LOCATION_SQL
from sitemerge.plans.rules import DEFAULT_USER_ID, RULES, ForeignKey, LinkRequirement
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import once, run_parallel
from sitemerge.schema import CENTRAL, TABLE_BY_ENTITY, quoted
from sitemerge.sources.published import (
    id_map_name,
    read_table,
    stage_table,
    table_name,
    update_table,
)
from sitemerge.sources.store import Dataset

if TYPE_CHECKING:
    from sitemerge.plans.merge import Merge

_ANY_ROW = "true"
_MAPPED = "target_id IS NOT NULL"


class RowChecks(NamedTuple):
    """Site rows and their ordered validation checks, as (failure reason, pass flag column) pairs."""

    rows: DataFrame
    checks: Sequence[tuple[str, str]]

    def passing(self) -> DataFrame:
        """Return the candidates: the rows that pass every check."""
        flags = [flag for _, flag in self.checks]
        return (
            self.rows.filter(" AND ".join(flags)).drop(*flags) if flags else self.rows
        )


class EntityMerge:
    """Merge an entity according to its rule. Steps are evaluated lazily and at most once."""

    def __init__(self, merge: Merge, entity: str) -> None:
        self.merge = merge
        self.entity = entity
        self.rule = RULES[entity]
        self.layout = TABLE_BY_ENTITY[entity]
        # Alias extra columns so that their names cannot collide with internal columns.
        extra_columns = (
            name
            for name in merge.sites.table_of(entity).columns
            if name not in self.layout.columns
        )
        self._extra = {
            f"_extra{index}": name for index, name in enumerate(extra_columns)
        }
        self._content = (*self.layout.content, *self._extra)
        self._counts = SiteCounts(_ANY_ROW, _MAPPED)
        self.unique_keys = (
            UniqueKeyAdmission(self, merge.unique_keys[entity])
            if merge.unique_keys.get(entity)
            else None
        )

    @property
    def possible_key_columns(self) -> Mapping[str, str]:
        """The columns allowed in a unique key, mapped to their internal names."""
        return {self._extra.get(column, column): column for column in self._content}

    # Row selection and id allocation

    @once
    def screened(self) -> RowChecks:
        """Return the key columns of the delivered site rows, with required foreign keys remapped."""
        rows, checks = self._packed_screening()
        return RowChecks(unpack_uuids(rows), checks)

    @once
    def _packed_screening(self) -> RowChecks:
        rows = self.merge.sites.delivered(self.entity, *self._screened_columns())
        return self._screen(rows.withColumnRenamed("id", "source_id"))

    def _screened_columns(self) -> list[str]:
        columns = dict.fromkeys(
            [*self._key_columns(), *(fk.column for fk in self.rule.links)]
        )
        check_exprs = (
            f"{condition} AS not_{reason}" for reason, condition in self.rule.demands
        )
        return [
            *columns,
            *(
                expr.format(collation=self.merge.collation.value)
                for expr in check_exprs
            ),
        ]

    def _screen(self, rows: DataFrame) -> RowChecks:
        self._prepare(
            *(
                self._map_for(fk)
                for fk in self.rule.links
                if fk.need is LinkRequirement.MAPPED
            )
        )
        checks = [(reason, f"not_{reason}") for reason, _ in self.rule.demands]
        required_fks = {
            f"has_{fk.column}": fk
            for fk in self.rule.links
            if fk.need is not LinkRequirement.NOTHING
        }
        rows = self._flag_parents(required_fks, pack_uuids(rows))
        return RowChecks(
            rows, [*checks, *(("parent_missing", flag) for flag in required_fks)]
        )

    def _flag_parents(
        self, fk_by_flag: Mapping[str, ForeignKey], rows: DataFrame
    ) -> DataFrame:
        for flag, fk in fk_by_flag.items():
            if fk.need is LinkRequirement.MAPPED:
                rows = remap_foreign_key(rows, fk.column, self._map_for(fk)())
                rows = rows.selectExpr("*", f"{fk.column} IS NOT NULL AS {flag}")
            else:
                rows = flag_parent_exists(
                    rows, fk.column, self.merge.sites.delivered(fk.parent), flag
                )
        return rows

    def _key_columns(self) -> Sequence[str]:
        return self.rule.known_by

    def candidates(self) -> DataFrame:
        return self.screened().passing()

    def newcomers(self) -> DataFrame:
        """Return the deduplicated rows to insert. Their uuids may be packed."""
        if self.unique_keys:
            return self.unique_keys.newcomers()
        return self.newcomers_among(self._packed_screening().passing())

    def newcomers_among(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate the candidates and exclude those that already exist in central."""
        key = self.rule.known_by
        collation = self.merge.collation
        existing = self.merge.central.delivered(self.entity, *key)
        if has_packed_uuids(candidates):
            existing = pack_uuids(existing)
        if self.rule.first_wins:
            return deduplicate_candidates(candidates, existing, key, collation)
        return restore_original_values(
            anti_join(
                collation.keyed(candidates, key), collation.keyed(existing, key), key
            )
        ).distinct()

    @once
    def admitted(self) -> DataFrame:
        """Return the rows to insert with their allocated ``target_id`` in central."""
        return unpack_uuids(self._numbered())

    @once
    def _numbered(self) -> DataFrame:
        used_ids = self.merge.central.taken_ids(self.entity)
        reserve = self.merge.reserve_ids and partial(
            self.merge.reserve_ids, self.entity
        )
        return allocate_ids(
            pack_uuids(self.newcomers()), SOURCE_KEY, used_ids, reserve=reserve
        )

    # Id mapping

    def site_targets(self) -> DataFrame:
        """Return every site row, inserted or not, with its self-references and its uuid's post-merge owner, if any."""
        site_rows = self._site_rows("uuid", *self.rule.self_link_columns)
        return map_by_uuid(
            site_rows, self._uuid_holders(), self.merge.collation, "left"
        )

    def map_entries(self) -> DataFrame:
        """Return the site rows that have a target. All site rows are counted while the map is written."""
        targets = self.site_targets()
        if self.entity in self.merge.map_skipped:
            targets = self.unique_keys.with_stand_ins(targets)
        return self._counts.over(targets).filter(_MAPPED)

    def _site_rows(self, *columns: str) -> DataFrame:
        rows = pack_uuids(self.merge.sites.delivered(self.entity, *columns))
        return self.merge.sites.without_repeats(rows).withColumnRenamed(
            "id", "source_id"
        )

    def _uuid_holders(self) -> DataFrame:
        deduplicated_by_uuid = self.rule.first_wins and self.rule.known_by == ("uuid",)
        central = self.merge.central.delivered(self.entity, "uuid")
        return resolve_uuid_owners(
            pack_uuids(central),
            self._numbered(),
            deduplicated_by_uuid,
            self.merge.collation,
        )

    def _with_status(self) -> DataFrame:
        return self.map_entries().withColumn(
            "merge_status", F.lit(self.rule.map_status).cast("string")
        )

    @once
    def saved_map(self) -> Dataset:
        name = id_map_name(self.entity)
        if name in self.merge.published:
            return self.merge.published[name]
        merged_at = F.lit(self.merge.run_time.isoformat()).cast("timestamp")
        return self.merge.staging.write(
            name, self._with_status().withColumn("merged_at", merged_at), key=SOURCE_KEY
        )

    @once
    def id_map(self) -> DataFrame:
        return self.merge.read(self.saved_map())

    @once
    def mapped_ids(self) -> DataFrame | None:
        """Return the ``broadcast_id_set`` of the site rows that have a target."""
        return broadcast_id_set(
            self.id_map().filter(_MAPPED).selectExpr("site", "source_id AS id")
        )

    def source_counts(self) -> DataFrame:
        """Return the site rows for ``count_by_site``, reusing the counts from writing the map if available."""
        self.saved_map()
        return self._counts.instead_of(
            self.merge.sites.delivered(self.entity), _ANY_ROW
        )

    def mapped_counts(self) -> DataFrame:
        """Like ``source_counts``, but for the id map entries."""
        return self._counts.instead_of(self.id_map(), _MAPPED)

    # Merged rows

    @once
    def link_decisions(self) -> DataFrame:
        return materialize(
            resolve_self_links(self.id_map(), self.rule.self_links),
            f"{self.entity}-links",
        )

    def merged(self, *columns: str) -> DataFrame:
        """Return central after the merge: ``id`` and the given columns, or all columns by default.

        ``source_site`` and ``source_id`` identify the site row that an inserted row came from; they are
        null for existing rows. Only the id maps required by the requested columns are built.
        """
        return unpack_uuids(self._merged(columns or self._content))

    def _merged(self, columns: Sequence[str]) -> DataFrame:
        inserted = self._added(columns)
        return union_all([self._revised_old(columns), inserted])

    def _revised_old(self, columns: Sequence[str]) -> DataFrame:
        return self.revise(self._old(columns), columns)

    def old(self, *columns: str) -> DataFrame:
        """Return the given columns of central's pre-merge rows."""
        return unpack_uuids(self._old(columns))

    def _old(self, columns: Sequence[str]) -> DataFrame:
        central = self.merge.central
        rows = pack_uuids(central.delivered(self.entity, *map(self._stored, columns)))
        return (
            central.without_repeats(rows) if self._central_may_repeat() else rows
        ).drop("site")

    @once
    def _central_may_repeat(self) -> bool:
        """Check the ids for possible duplicates, which is far cheaper than shuffling full rows to deduplicate."""
        central = self.merge.central
        return central.has_repeats and may_have_duplicate_ids(
            central.delivered(self.entity)
        )

    def _stored(self, column: str) -> str:
        return (
            f"{quoted(self._extra[column])} AS {column}"
            if column in self._extra
            else column
        )

    def _inputs_for(self, columns: Sequence[str]) -> list[Callable[[], object]]:
        inputs = [self._map_for(fk) for fk in self._late_links(columns)]
        return [*inputs, self.link_decisions] if self._self_links(columns) else inputs

    def _undecided(self) -> DataFrame:
        return self._numbered()

    def _added(self, columns: Sequence[str]) -> DataFrame:
        self._prepare(self.admitted, *self._inputs_for(columns))
        rows = self.revise(
            self.decide(self._undecided(), columns).withColumnRenamed(
                "target_id", "id"
            ),
            columns,
        )
        rows = self.with_copied(rows, columns, self._picked_out())
        audit_columns = ["uuid_action"] if "uuid_action" in rows.columns else []
        return rows.selectExpr(
            "id", *columns, "site AS source_site", "source_id", *audit_columns
        )

    def _picked_out(self) -> DataFrame | None:
        return self.admitted() if table_name(self.entity) in self.merge.base else None

    def with_copied(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        filter_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join any missing ``columns`` from the source site rows. Uuids are returned packed.

        An incremental merge inserts few rows. Passing them as ``filter_keys`` filters the site rows before
        deduplication, which avoids shuffling the rest.
        """
        rows = pack_uuids(rows)
        if missing_columns := [
            column for column in columns if column not in rows.columns
        ]:
            site_rows = pack_uuids(
                self.merge.sites.delivered(
                    self.entity, *map(self._stored, missing_columns)
                )
            )
            rows = self._joined(site_rows, rows, filter_keys)
        if self.rule.default_creator and "creator" in columns:
            rows = rows.withColumn(
                "creator", F.coalesce("creator", F.lit(DEFAULT_USER_ID))
            )
        return rows

    def _joined(
        self, site_rows: DataFrame, rows: DataFrame, filter_keys: DataFrame | None
    ) -> DataFrame:
        if filter_keys is not None:
            site_rows = site_rows.join(
                filter_keys.selectExpr("source_id AS id", "site"),
                ["id", "site"],
                "left_semi",
            )
        site_rows = self.merge.sites.without_repeats(site_rows)
        return site_rows.withColumnRenamed("id", "source_id").join(
            rows, ["source_id", "site"]
        )

    def decide(self, new_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Populate the ``columns`` of new rows that are derived rather than copied from the site row."""
        for fk in self._late_links(columns):
            id_map = self._map_for(fk)()
            if fk.sparse:
                id_map = prune_id_map(
                    id_map,
                    self.merge.sites.delivered(self.entity, fk.column),
                    [fk.column],
                )
            new_rows = remap_foreign_key(new_rows, fk.column, id_map)
        null_columns = [
            column
            for column in (*self.rule.cleared, *self.rule.self_link_columns)
            if column in columns
        ]
        return new_rows.selectExpr(
            "*",
            *(
                f"CAST(NULL AS {self.layout.columns[name]}) AS {name}"
                for name in null_columns
            ),
        )

    def revise(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Apply the updates that affect both existing and inserted rows, matching on ``id``."""
        link_columns = self._self_links(columns)
        return (
            apply_self_links(rows, self.link_decisions(), link_columns)
            if link_columns
            else rows
        )

    @property
    def revised_columns(self) -> tuple[str, ...]:
        """The columns that ``revise`` can update."""
        return self.rule.self_link_columns

    def revised_cells(self) -> tuple[DataFrame, DataFrame]:
        """Return central's current cell values and those ``revise`` would set, as input to ``in_unsettled_blocks``."""
        stack_expr = build_stack_expr(
            ("column_name", "value"),
            [(f"'{column}'", column) for column in self.rule.self_link_columns],
        )
        current_values = self.merge.central.delivered(self.entity, stack_expr).drop(
            "site"
        )
        return current_values, self.link_decisions().selectExpr(
            "id", "column_name", "new_value AS value"
        )

    # Table storage

    def as_table(self, merged: DataFrame) -> DataFrame:
        """Project merged rows onto the table schema, followed by the lineage columns."""
        overrides = {
            self.layout.id_column: "id",
            "site": f"'{CENTRAL}'",
            "entity": f"'{self.entity}'",
        }
        schema_exprs = [
            f"{overrides.get(column, column)} AS {column}"
            for column in self.layout.columns
        ]
        schema_exprs += [
            f"{alias} AS {quoted(name)}" for alias, name in self._extra.items()
        ]
        lineage_columns = [
            column
            for column in merged.columns
            if column not in ("id", *self.layout.columns, *self._extra)
        ]
        return merged.selectExpr(*schema_exprs, *lineage_columns)

    @once
    def saved_table(self) -> Dataset:
        return self.merge.published.get(table_name(self.entity)) or self._write_table()

    def _write_table(self) -> Dataset:
        """Write the full merged table, or append the inserted rows to a table published by an earlier merge."""
        base_table = self.merge.base.get(table_name(self.entity))
        rows = self.as_table(
            self._added(self._content) if base_table else self._merged(self._content)
        )
        split_condition = (
            MISSING_LOCATION_SQL if self.entity in BACKFILLED_ENTITIES else None
        )
        staged = stage_table(
            self.merge.staging,
            self.entity,
            rows,
            split_condition,
            self._clustering(appending=bool(base_table)),
        )
        return staged.after(self._with_revisions(base_table)) if base_table else staged

    def _clustering(self, appending: bool) -> SkewProfile | None:
        return None

    def _with_revisions(self, base_table: Dataset) -> Dataset:
        """Return the existing table with the updates from ``revise`` applied."""
        if not self.revised_columns:
            return base_table
        changes = self._changes_among(
            self._open_to_revision(self.old(*self.revised_columns))
        )
        return (
            base_table
            if changes.isEmpty()
            else update_table(self.merge.staging, base_table, changes)
        )

    def _changes_among(self, old: DataFrame) -> DataFrame:
        """Return the ``id`` and new values of the rows that ``revise`` changes, comparing only ``revised_columns``."""
        values_expr = f"struct({', '.join(self.revised_columns)})"
        updated = self.revise(
            old.selectExpr("*", f"{values_expr} AS old"), self.revised_columns
        )
        return materialize(
            updated.filter(f"{values_expr} != old").select("id", *self.revised_columns),
            "changes",
        )

    def _open_to_revision(self, old: DataFrame) -> DataFrame:
        return old

    @once
    def table(self) -> DataFrame:
        """Read the merged table from storage."""
        return read_table(self.merge.staging.store, self.saved_table())

    def _map_for(self, fk: ForeignKey) -> Callable[[], DataFrame]:
        return (
            self.merge.persons.first_copies
            if fk.first_copy
            else self.merge[fk.parent].id_map
        )

    def _late_links(self, columns: Sequence[str]) -> list[ForeignKey]:
        """Return the foreign keys in ``columns`` whose remapping does not affect row selection and runs after it."""
        return [
            fk
            for fk in self.rule.links
            if fk.need is not LinkRequirement.MAPPED and fk.column in columns
        ]

    def _self_links(self, columns: Sequence[str]) -> list[str]:
        return [column for column in self.rule.self_link_columns if column in columns]

    def _prepare(self, *steps: Callable[[], object]) -> None:
        """Precompute upcoming steps in parallel rather than sequentially."""
        if len(steps) > 1:
            run_parallel(self.merge.spark, *steps)
