"""Merges for persons, names, addresses and patients, which are not matched by uuid alone."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.uuids import unpack_uuids
from sitemerge.operators.conflicts import (
    SOURCE_KEY,
    deduplicate_candidates,
    flag_duplicate_content,
    replace_conflicting_uuids,
)
from sitemerge.operators.frames import get_first_per_key
from sitemerge.operators.id_maps import (
    build_oldest_copy_map,
    build_latest_copy_map,
    add_merge_status,
)
from sitemerge.operators.id_sets import flag_parent_exists
from sitemerge.operators.lookup import flag_key_exists
from sitemerge.operators.redirects import apply_redirects
from sitemerge.plans.entity_merge import EntityMerge
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import once
from sitemerge.sources.published import id_map_name, table_name

# Two addresses of a person are duplicates if they match on these columns.
ADDRESS_CONTENT_COLUMNS = ("address1", "city_village", "postal_code")
SAME_ADDRESS = "same_address"


class UuidReplacingMerge(EntityMerge):
    """Resolve uuid conflicts by assigning a new uuid instead of skipping the row."""

    @property
    def possible_key_columns(self) -> Mapping[str, str]:
        return {
            name: column
            for name, column in super().possible_key_columns.items()
            if name != "uuid"
        }

    def decide(self, new_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return (
            self._replace_uuids(unpack_uuids(new_rows))
            if "uuid" in columns
            else new_rows
        )

    def _replace_uuids(self, new_rows: DataFrame) -> DataFrame:
        central = self.merge.central.delivered(self.entity, "uuid")
        return replace_conflicting_uuids(
            new_rows, central, self.entity, collation=self.merge.collation
        )


class AddressMerge(UuidReplacingMerge):
    """Merge addresses. A duplicate of a person's central address is still inserted, with a new uuid."""

    def _key_columns(self) -> Sequence[str]:
        return (*self.rule.known_by, *ADDRESS_CONTENT_COLUMNS)

    def _replace_uuids(self, new_rows: DataFrame) -> DataFrame:
        central = self.merge.central.delivered(self.entity, *self._key_columns())
        collation = self.merge.collation
        flagged = flag_duplicate_content(
            new_rows,
            central,
            "person_id",
            ADDRESS_CONTENT_COLUMNS,
            "already_there",
            collation,
        )
        reason = F.when(F.col("already_there"), SAME_ADDRESS)
        return replace_conflicting_uuids(
            flagged, central, self.entity, reason, collation
        )


class PersonMerge(UuidReplacingMerge):
    """Merge persons, recording the origin (source site and source id) of each.

    Later merges match on the origin. It includes the site because ids are only unique within one
    database. If central lacks the two origin columns, they are read as null and written with the
    other columns.

    An origin that points to a merged duplicate is redirected to the surviving person, so several may share a target.
    """

    def _key_columns(self) -> Sequence[str]:
        return ("uuid", "site AS origin_site", "person_id AS person_id2")

    def newcomers_among(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates to insert. Site names are compared exactly, regardless of collation."""
        origin_columns = self.rule.known_by
        if self.merge.reimport_persons:
            return candidates.distinct()
        return deduplicate_candidates(
            candidates,
            self.merge.central.delivered(self.entity, *origin_columns),
            origin_columns,
        )

    def origins(self) -> DataFrame:
        """Return the ``id`` and origin of all central persons after the merge. May contain duplicates."""
        origin_columns = ("origin_site", "person_id2")
        if table_name(self.entity) in self.merge.published:
            return self.table().selectExpr("person_id AS id", *origin_columns)
        existing = self.merge.central.delivered(self.entity, *origin_columns).drop(
            "site"
        )
        return existing.union(self.admitted().select("target_id", *origin_columns))

    def site_targets(self) -> DataFrame:
        """Map every site person, voided or not, to its latest copy in central, if any."""
        entries = build_latest_copy_map(
            self.merge.sites.rows(self.entity, "uuid"), self.origins(), "left"
        )
        return self._surviving(entries).selectExpr(
            "site", "source_id", "target_id", "uuid AS source_uuid"
        )

    def first_copies(self) -> DataFrame:
        return self._surviving(build_oldest_copy_map(self.origins()))

    def _surviving(self, entries: DataFrame) -> DataFrame:
        return apply_redirects(
            entries, "target_id", self.merge.central.folded_persons()
        )


class PatientMerge(EntityMerge):
    """Merge patients. Each reuses its central person's id, so the map is built first and no ids are allocated."""

    possible_key_columns: Mapping[str, str] = {}

    def _key_columns(self) -> Sequence[str]:
        return ("creator",)

    @once
    def id_map(self) -> DataFrame:
        """Return the patient id map without waiting for the table write, which also needs the user map."""
        if id_map_name(self.entity) in self.merge.published:
            return super().id_map()
        return materialize(
            self.candidates().withColumnRenamed("patient_id", "target_id").distinct(),
            "patient-map",
        )

    def admitted(self) -> DataFrame:
        """Return the patients to insert, keeping only the first of those whose persons were merged into one."""
        central = self.merge.central.delivered(self.entity)
        new_patients = flag_parent_exists(
            self.id_map(), "target_id", central, "known", within=()
        ).filter("NOT known")
        if self.merge.central.folded_persons() is None:
            return new_patients
        return get_first_per_key(new_patients, ["target_id"], SOURCE_KEY)

    def _undecided(self) -> DataFrame:
        return self.admitted()

    def _with_status(self) -> DataFrame:
        entries = self.id_map().selectExpr(
            "site", "source_id", "target_id", "string(NULL) AS source_uuid"
        )
        return add_merge_status(entries, self.table().selectExpr("patient_id AS id"))

    def _inputs_for(self, columns: Sequence[str]) -> list[Callable[[], object]]:
        return [self.merge.users.id_map] if "creator" in columns else []

    def decide(self, new_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Set ``creator`` to null unless its raw value is the target id of a merged user from the patient's site."""
        if "creator" not in columns:
            return new_rows
        flagged = flag_key_exists(
            new_rows,
            self.merge.users.id_map(),
            {"creator": "target_id", "site": "site"},
            "is_user",
        )
        return flagged.withColumn("creator", F.when(F.col("is_user"), F.col("creator")))
