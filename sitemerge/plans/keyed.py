"""Select the rows to insert for an entity whose central table has its own unique constraints."""

from __future__ import annotations

from collections.abc import Mapping
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.uuids import unpack_uuids
from sitemerge.operators.conflicts import SOURCE_KEY
from sitemerge.operators.unique_keys import (
    InsertResult,
    UniqueKeys,
    insert_with_unique_keys,
)
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import once
from sitemerge.sources.published import get_report_dataset_name
from sitemerge.sources.store import Dataset

if TYPE_CHECKING:
    from sitemerge.plans.entity_merge import EntityMerge

UniqueKeysByEntity = Mapping[str, UniqueKeys]


def skipped_report_name(entity: str) -> str:
    return get_report_dataset_name(f"skipped/{entity}")


class UniqueKeyAdmission:
    """Enforce unique keys on values as they will be stored, comparing strings under the merge's collation.

    An entity matched by uuid gets it as an implicit first key, unless it is already listed. Other entities
    first exclude rows that exist in central, using their own rule. A self-referencing foreign key is
    still null at insert time, so a unique key that includes one never rejects a row.
    """

    def __init__(self, plan: EntityMerge, keys: UniqueKeys) -> None:
        self._part = plan
        self._by_uuid = plan.rule.known_by == ("uuid",)
        self._keys = {
            name: [column.lower() for column in columns]
            for name, columns in keys.items()
        }
        if self._by_uuid and ["uuid"] not in self._keys.values():
            if "uuid" in self._keys:
                raise ValueError(
                    f"the key named uuid of {plan.entity} must be just that column"
                )
            self._keys = {"uuid": ["uuid"], **self._keys}
        self._columns = list(
            dict.fromkeys(
                column for columns in self._keys.values() for column in columns
            )
        )
        if invalid_columns := [
            column
            for column in self._columns
            if column not in plan.possible_key_columns
        ]:
            raise ValueError(
                f"a unique key of {plan.entity} cannot have {', '.join(invalid_columns)}"
            )

    @once
    def _candidates(self) -> DataFrame:
        plan = self._part
        rows = (
            plan.candidates().distinct()
            if self._by_uuid
            else plan.newcomers_among(plan.candidates())
        )
        return materialize(rows, f"{plan.entity}-candidates")

    @once
    def _insertion(self) -> InsertResult:
        plan = self._part
        key_columns = [plan.possible_key_columns[column] for column in self._columns]
        aliases = {column: f"part{index}" for index, column in enumerate(self._columns)}

        def select_keys(rows: DataFrame, *row_key: str) -> DataFrame:
            renamed = rows.select(*row_key, *key_columns).toDF(
                *row_key, *aliases.values()
            )
            return plan.merge.collation.keyed(renamed, aliases.values()).select(
                *renamed.columns
            )

        candidates = unpack_uuids(
            plan.with_copied(plan.decide(self._candidates(), key_columns), key_columns)
        )
        keys = {
            name: [aliases[column] for column in columns]
            for name, columns in self._keys.items()
        }
        return insert_with_unique_keys(
            select_keys(candidates, *SOURCE_KEY),
            select_keys(plan.old(*key_columns), "id"),
            keys,
        )

    def newcomers(self) -> DataFrame:
        return self._candidates().join(
            self._insertion().added(), list(SOURCE_KEY), "left_semi"
        )

    def with_stand_ins(self, site_targets: DataFrame) -> DataFrame:
        """Map each candidate with no uuid match to its own new id if inserted, otherwise to its ``stand_in``.

        Its child rows follow this mapping, but it does not set the target's self-referencing foreign keys.
        """
        plan = self._part
        inserted = (
            plan.admitted()
            .filter("uuid IS NULL")
            .selectExpr(*SOURCE_KEY, "target_id AS stand_in")
        )
        fallback_targets = (
            self._insertion().stand_ins(plan.admitted()).unionByName(inserted)
        )
        self_links = {
            column: F.when(F.isnotnull("target_id"), F.col(column))
            for column in plan.rule.self_link_columns
        }
        joined = site_targets.join(
            fallback_targets, list(SOURCE_KEY), "left"
        ).withColumns(self_links)
        return joined.withColumn(
            "target_id", F.coalesce("target_id", "stand_in")
        ).select(*site_targets.columns)

    @once
    def saved_skips(self) -> Dataset:
        """Write each skipped candidate with its ``clash_key``, that key's ``holder_id``, and the full ``site_row``."""
        plan = self._part
        site_rows = plan.merge.sites.full_rows(plan.entity).select(
            "site",
            F.col(plan.layout.id_column).alias("source_id"),
            F.struct("*").alias("site_row"),
        )
        skipped = (
            self._insertion().skipped(plan.admitted()).join(site_rows, list(SOURCE_KEY))
        )
        return plan.merge.staging.write(
            skipped_report_name(plan.entity), skipped, key=SOURCE_KEY
        )
