"""Coordinate the per-entity merges of a set of sites into a snapshot of central."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from sitemerge.functions.collation import Collation
from sitemerge.plans.charts import IndexedMerge
from sitemerge.plans.entity_merge import EntityMerge
from sitemerge.plans.keyed import UniqueKeysByEntity
from sitemerge.plans.nested import OrderMerge, UserMerge
from sitemerge.plans.people import (
    AddressMerge,
    PatientMerge,
    PersonMerge,
    UuidReplacingMerge,
)
from sitemerge.plans.rules import MAPPED_ENTITIES, RULES
from sitemerge.runtime.threads import parallel_map, run_parallel
from sitemerge.schema import ENTITIES
from sitemerge.sources.database import Database
from sitemerge.sources.store import Dataset, Staging

# Takes an entity, an id count and the largest known id, and returns the id just before the reserved range.
IdReserver = Callable[[str, int, int], int]

# Users are also matched by uuid, but are excluded because only eligible accounts are mapped.
INDEXABLE_ENTITIES = tuple(
    entity
    for entity in ENTITIES
    if RULES[entity].known_by == ("uuid",) and entity != "users"
)


class _IndexedOrderMerge(OrderMerge, IndexedMerge):
    """Order merge that uses the same indexed layout as the other chart entities."""


class Merge:
    """Shared context through which the per-entity merges access each other's id maps.

    Evaluation is lazy: ``merge["visit"].table()`` builds only the patient map and the visit
    table. Results are staged, not published.

    Args:
        sites: The site databases.
        central: The central database before this merge.
        staging: The staging area for tables and id maps.
        run_time: The timestamp for all id map entries. Defaults to the current time.
        base: The datasets of ``central``, if it is a version in the staging area's store. New rows
            are then appended to them.
        published: Tables and maps published by an earlier attempt at this merge. They are read
            instead of recomputed.
        reimport_persons: Insert every non-voided site person, even if central already has a copy.
        collation: The collation used to compare uuids and other strings.
        unique_keys: Additional unique keys per entity, as an ordered mapping of key name to columns.
        map_skipped: Entities in which a row skipped by such a key is mapped to the row it conflicts with.
        reserve_ids: Callback that reserves new ids when other writers also insert into central.
        indexed: Entities whose tables are indexed for later merges and updates, at some upfront cost.
    """

    def __init__(
        self,
        sites: Database,
        central: Database,
        staging: Staging,
        *,
        run_time: datetime | None = None,
        base: Mapping[str, Dataset] | None = None,
        published: Mapping[str, Dataset] | None = None,
        reimport_persons: bool = False,
        collation: Collation = Collation.EXACT,
        unique_keys: UniqueKeysByEntity | None = None,
        map_skipped: Collection[str] = (),
        reserve_ids: IdReserver | None = None,
        indexed: Collection[str] = (),
    ) -> None:
        self.spark = staging.store.spark
        self.sites = sites
        self.central = central
        self.staging = staging
        self.run_time = run_time or datetime.now(UTC)
        self.base = base or {}
        self.published = published or {}
        self.reimport_persons = reimport_persons
        self.collation = collation
        self.unique_keys = unique_keys or {}
        self.map_skipped = frozenset(map_skipped)
        self.reserve_ids = reserve_ids
        if unknown := sorted(self.unique_keys.keys() - set(ENTITIES)):
            raise ValueError(
                f"unique keys are declared for {unknown}, which are no entities"
            )
        if unsupported := sorted(set(indexed) - set(INDEXABLE_ENTITIES)):
            raise ValueError(f"{unsupported} cannot have a uuid index")
        if unsupported := sorted(
            self.map_skipped - set(filter(self.unique_keys.get, INDEXABLE_ENTITIES))
        ):
            raise ValueError(
                f"{unsupported} cannot have skipped rows mapped; that takes unique keys and a map by uuid"
            )

        self.persons = PersonMerge(self, "person")
        self.users = UserMerge(self, "users")
        self.orders = (
            _IndexedOrderMerge if "clinical_order" in indexed else OrderMerge
        )(self, "clinical_order")
        specialized_merges = [
            self.persons,
            self.users,
            self.orders,
            UuidReplacingMerge(self, "person_name"),
            AddressMerge(self, "person_address"),
            PatientMerge(self, "patient"),
        ]
        self._merges = {merge.entity: merge for merge in specialized_merges}
        for entity in ENTITIES - self._merges.keys():
            self._merges[entity] = (IndexedMerge if entity in indexed else EntityMerge)(
                self, entity
            )

    def __getitem__(self, entity: str) -> EntityMerge:
        return self._merges[entity]

    def read(self, dataset: Dataset) -> DataFrame:
        return self.staging.store.read(dataset)

    def merged(self, columns: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
        """Return the requested columns of each merged entity without writing its table."""
        return dict(
            zip(
                columns,
                parallel_map(
                    self.spark,
                    lambda entity: self[entity].merged(*columns[entity]),
                    columns,
                ),
            )
        )

    def stage(self, entity: str) -> list[Dataset]:
        """Stage an entity's table and, where applicable, its id map, role grants and rows skipped by a unique key."""
        steps = [self[entity].saved_table]
        if entity in MAPPED_ENTITIES:
            steps.append(self[entity].saved_map)
        if entity == self.users.entity:
            steps.append(self.users.saved_grants)
        if self[entity].unique_keys:
            steps.append(self[entity].unique_keys.saved_skips)
        return run_parallel(self.spark, *steps)
