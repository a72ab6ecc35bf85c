"""Merge the patient chart entities, with a storage layout optimized for later monthly merges.

These entities account for most rows, and nearly all the rows that sites send are already in central. Their
tables are therefore laid out for incremental processing:

* Each has a bucketed uuid index (``uuid_index``). The next merge looks up all site rows in it once, without
  shuffling central's uuids, and only the few unmatched rows are validated and deduplicated.
* Changes to existing rows' foreign keys or prescription details are detected with one checksum per block of
  ids, so blocks where the sites and central agree are not shuffled.
* Rows are clustered by patient, so updating one chart rewrites one file per merge, plus one more if some
  of its rows had no location.

This layout costs one shuffle of full rows, so others are avoided: site rows that are not inserted are filtered
at the scan, and unchanged existing rows go directly to the clustering step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.uuids import pack_uuids, unpack_uuids
from sitemerge.operators.conflicts import SOURCE_KEY, deduplicate_candidates
from sitemerge.operators.crowds import SkewProfile
from sitemerge.operators.id_maps import map_by_uuid
from sitemerge.operators.id_sets import (
    flag_in_id_set,
    in_unsettled_blocks,
    prefilter_by_id_bitmap,
    split_by_hash_ranges,
)
from sitemerge.operators.repeats import (
    deduplicate_and_join_by_id,
    deduplicate_and_map_by_uuid,
)
from sitemerge.plans.entity_merge import EntityMerge
from sitemerge.plans.rules import LinkRequirement
from sitemerge.runtime.threads import once, run_parallel
from sitemerge.schema import OWNER_COLUMN_BY_ENTITY
from sitemerge.sources.published import table_name
from sitemerge.sources.store import Dataset
from sitemerge.sources.uuid_index import UuidIndex, compute_num_buckets


class IndexedMerge(EntityMerge):
    """An index-backed merge that produces the same rows and id map as a plain merge by uuid, for any entity."""

    @once
    def recognised(self) -> DataFrame | None:
        """Return each distinct site row's key columns and its uuid's ``holder_id``, or None without a usable index."""
        index = self._earlier_index()
        skew_profile = index and index.crowds_among(
            self.merge.sites.delivered(self.entity, "uuid")
        )
        if not index or not index.serves(
            skew_profile.estimated_rows, self.merge.collation
        ):
            return None
        rows = unpack_uuids(
            self._site_rows(*self._screened_columns(), *self.rule.self_link_columns)
        )
        return index.recognise(self.merge.staging.store, rows, skew_profile)

    def _unknown(self) -> DataFrame:
        return self.recognised().filter("holder_id IS NULL").drop("holder_id")

    def newcomers(self) -> DataFrame:
        if self.unique_keys:
            return super().newcomers()
        if self.recognised() is None:
            return self._newcomers_without_index()
        candidates = self._screen(
            self._unknown().drop(*self.rule.self_link_columns)
        ).passing()
        return deduplicate_candidates(candidates, None, ["uuid"], self.merge.collation)

    def _newcomers_without_index(self) -> DataFrame:
        """Deduplicate by uuid before joining the parent id maps, if bitmaps can filter the candidates at the scan."""
        required_fks = [
            fk for fk in self.rule.links if fk.need is not LinkRequirement.NOTHING
        ]
        if self.rule.demands or any(
            fk.need is not LinkRequirement.MAPPED or fk.first_copy
            for fk in required_fks
        ):
            return super().newcomers()
        parent_id_sets = run_parallel(
            self.merge.spark, *(self.merge[fk.parent].mapped_ids for fk in required_fks)
        )
        if any(ids is None for ids in parent_id_sets):
            return super().newcomers()
        rows = self.merge.sites.delivered(
            self.entity, *self._screened_columns()
        ).withColumnRenamed("id", "source_id")
        for fk, ids in zip(required_fks, parent_id_sets):
            rows = (
                flag_in_id_set(rows, fk.column, ids, "_mapped", ["site"])
                .filter("_mapped")
                .drop("_mapped")
            )
        return self._screen(self.newcomers_among(pack_uuids(rows))).passing()

    def site_targets(self) -> DataFrame:
        if self.recognised() is None:
            rows = self.merge.sites.delivered(
                self.entity, "uuid", *self.rule.self_link_columns
            )
            rows = rows.withColumnRenamed("id", "source_id")
            return deduplicate_and_map_by_uuid(
                rows, self._uuid_holders(), self.merge.collation
            )
        matched = self.recognised().filter("holder_id IS NOT NULL")
        matched = matched.selectExpr(
            *SOURCE_KEY, "holder_id", "uuid", *self.rule.self_link_columns
        )
        unmatched = self._unknown().select(
            *SOURCE_KEY, "uuid", *self.rule.self_link_columns
        )
        return map_by_uuid(
            unmatched, self._new_holders(), self.merge.collation, "left"
        ).union(matched)

    def _new_holders(self) -> DataFrame:
        inserted = self.admitted().filter("uuid IS NOT NULL")
        return inserted.selectExpr(
            f"{self.merge.collation.key('uuid')} AS uuid", "target_id AS holder_id"
        )

    def _uuid_holders(self) -> DataFrame:
        return self._index().read(self.merge.staging.store)

    def _earlier_index(self) -> UuidIndex | None:
        return UuidIndex.of(self.merge.base.get(table_name(self.entity)))

    @once
    def _index(self) -> UuidIndex:
        """Build the merged table's index, either by appending a part to the previous index or from scratch."""
        if self.recognised() is not None:
            return self._earlier_index().extended(
                self.merge.staging, self.entity, self._new_holders()
            )
        empty_index = UuidIndex(
            compute_num_buckets(self._sample_of_table().estimated_rows),
            self.merge.collation.name,
        )
        return empty_index.extended(
            self.merge.staging, self.entity, super()._uuid_holders()
        )

    @once
    def _sample_of_table(self) -> SkewProfile:
        column = OWNER_COLUMN_BY_ENTITY.get(self.entity, "uuid")
        old = self.merge.central.delivered(self.entity, column).select(column)
        return SkewProfile.of(old.union(self.admitted().select(column)), column)

    def _clustering(self, appending: bool) -> SkewProfile | None:
        if self.entity not in OWNER_COLUMN_BY_ENTITY:
            return None
        return (
            SkewProfile.of(self.admitted(), OWNER_COLUMN_BY_ENTITY[self.entity])
            if appending
            else self._sample_of_table()
        )

    def _undecided(self) -> DataFrame:
        """Drop the uuid, which would double the row size in foreign key joins. It is copied with the other columns."""
        return self._numbered().drop("uuid")

    def _picked_out(self) -> DataFrame:
        return self._numbered()

    def _joined(
        self, site_rows: DataFrame, rows: DataFrame, filter_keys: DataFrame | None
    ) -> DataFrame:
        site_rows = site_rows.withColumnRenamed("id", "source_id")
        filtered = (
            site_rows
            if filter_keys is None
            else prefilter_by_id_bitmap(site_rows, filter_keys, "source_id")
        )
        return deduplicate_and_join_by_id(
            filtered, rows, SkewProfile.of(site_rows, "source_id")
        )

    def _revised_old(self, columns: Sequence[str]) -> DataFrame:
        old = self._old(columns)
        update_columns = [
            column for column in self.revised_columns if column in columns
        ]
        if not update_columns:
            return old
        changes = self._changes_among(self.old(*self.revised_columns))
        maybe_changed, unchanged = split_by_hash_ranges(old, changes, "id")
        joined = maybe_changed.join(
            changes.select("id", F.struct(*update_columns).alias("_new")), "id", "left"
        )
        values = {
            column: F.expr(f"if(_new IS NULL, {column}, _new.{column})")
            for column in update_columns
        }
        return unchanged.unionByName(joined.withColumns(values).drop("_new"))

    def _open_to_revision(self, old: DataFrame) -> DataFrame:
        return in_unsettled_blocks(old, *self.revised_cells())

    def _write_table(self) -> Dataset:
        table, index = run_parallel(self.merge.spark, super()._write_table, self._index)
        return index.noted_on(table)
