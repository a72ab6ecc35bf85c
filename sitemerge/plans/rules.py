"""Declarative merge rules for each entity.

By default, a site row is inserted whether voided or not, is skipped if its uuid exists in central or
in an earlier row, and is assigned the default user if its creator is null.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

# The administrator account, used when the creator is unknown.
DEFAULT_USER_ID = 1

# The accounts that every database is installed with. They are never merged.
BUILT_IN_ACCOUNTS = ("admin", "daemon")
IS_PERSONAL_ACCOUNT = f"system_id COLLATE {{collation}} NOT IN {BUILT_IN_ACCOUNTS}"

# The merge_status values in saved id maps.
MERGED_BY_UUID = "merged_by_uuid"
MIGRATED_BY_UUID = "migrated_by_uuid"
MIGRATED = "MIGRATED"


class LinkRequirement(Enum):
    """The constraint a foreign key must meet for its row to be merged. An unmapped key that passes becomes null."""

    MAPPED = auto()
    IN_SITE = auto()
    NOTHING = auto()


@dataclass(frozen=True)
class ForeignKey:
    """A column that references a row of ``parent`` and is remapped through the parent's id map.

    Central may hold several copies of a site person. The person map points to the latest; a key with
    ``first_copy`` resolves to the oldest instead. A ``sparse`` key is expected to reference few parent rows,
    so the map is filtered to those first. This does not affect results.
    """

    column: str
    parent: str
    need: LinkRequirement = LinkRequirement.MAPPED
    first_copy: bool = False
    sparse: bool = False


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging one entity's site rows into central.

    Attributes:
        links: Foreign keys to other entities.
        self_links: Groups of self-referencing foreign keys; each group takes its values from one site row.
        demands: Row checks, as (reject reason, SQL condition) pairs. Each condition starts with
            the column it tests, and ``{collation}`` is a placeholder for the merge's collation.
        known_by: The match key. A row is skipped if, after remapping, a central row has the same values.
        first_wins: Whether to also deduplicate site rows on the match key, keeping the first.
        default_creator: Whether a null creator is replaced with the default user.
        cleared: Columns set to null on inserted rows.
        map_status: The status saved with the id map entries.
    """

    links: tuple[ForeignKey, ...] = ()
    self_links: tuple[tuple[str, ...], ...] = ()
    demands: tuple[tuple[str, str], ...] = ()
    known_by: tuple[str, ...] = ("uuid",)
    first_wins: bool = True
    default_creator: bool = True
    cleared: tuple[str, ...] = ()
    map_status: str | None = None

    @property
    def self_link_columns(self) -> tuple[str, ...]:
        return tuple(link for group in self.self_links for link in group)

    @property
    def needed_columns(self) -> tuple[str, ...]:
        """The columns that must be non-null for a row to be merged."""
        checked_columns = (condition.split()[0] for _, condition in self.demands)
        return (
            *checked_columns,
            *(
                link.column
                for link in self.links
                if link.need is not LinkRequirement.NOTHING
            ),
        )


_NOT_VOIDED = ("inactive", "voided = 0")
_NOT_RETIRED = ("inactive", "retired = 0")
_PATIENT_FK = ForeignKey("patient_id", "patient")
_ENCOUNTER_FK = ForeignKey("encounter_id", "encounter")
_APPOINTMENT_FK = ForeignKey("appointment_id", "patient_appointment")
_SITE_PROVIDER_FK = ForeignKey("provider_id", "provider", LinkRequirement.IN_SITE)

_PERSON_DETAIL_RULE = MergeRule(
    links=(ForeignKey("person_id", "person"),),
    demands=(_NOT_VOIDED,),
    known_by=("uuid", "person_id"),
    first_wins=False,
    default_creator=False,
)

RULES: Mapping[str, MergeRule] = {
    "person": MergeRule(
        demands=(_NOT_VOIDED,),
        known_by=("person_id2", "origin_site"),
        default_creator=False,
    ),
    "person_name": _PERSON_DETAIL_RULE,
    "person_address": _PERSON_DETAIL_RULE,
    "users": MergeRule(
        links=(ForeignKey("person_id", "person"),),
        demands=(_NOT_RETIRED, ("system_account", IS_PERSONAL_ACCOUNT)),
        default_creator=False,
        cleared=("roles",),
    ),
    "provider": MergeRule(
        links=(
            ForeignKey("person_id", "person", LinkRequirement.NOTHING, first_copy=True),
        ),
        demands=(_NOT_RETIRED,),
        map_status=MERGED_BY_UUID,
    ),
    "provider_attribute": MergeRule(
        links=(ForeignKey("provider_id", "provider"),), demands=(_NOT_VOIDED,)
    ),
    "patient": MergeRule(
        links=(ForeignKey("patient_id", "person", first_copy=True),),
        demands=(_NOT_VOIDED,),
        known_by=("patient_id",),
        first_wins=False,
    ),
    "patient_program": MergeRule(links=(_PATIENT_FK,), map_status=MERGED_BY_UUID),
    "patient_identifier": MergeRule(
        links=(
            _PATIENT_FK,
            ForeignKey(
                "patient_program_id", "patient_program", LinkRequirement.NOTHING
            ),
        ),
        map_status=MERGED_BY_UUID,
    ),
    "patient_appointment": MergeRule(
        links=(
            _PATIENT_FK,
            ForeignKey("provider_id", "provider", LinkRequirement.NOTHING),
        ),
        self_links=(("related_appointment_id",),),
        cleared=("date_honored",),
        map_status=MIGRATED_BY_UUID,
    ),
    "appointment_provider": MergeRule(links=(_APPOINTMENT_FK, _SITE_PROVIDER_FK)),
    "appointment_audit": MergeRule(links=(_APPOINTMENT_FK,)),
    "visit": MergeRule(links=(_PATIENT_FK,), map_status=MIGRATED_BY_UUID),
    "visit_attribute": MergeRule(links=(ForeignKey("visit_id", "visit"),)),
    "encounter": MergeRule(
        links=(_PATIENT_FK, ForeignKey("visit_id", "visit", LinkRequirement.NOTHING)),
        map_status=MIGRATED_BY_UUID,
    ),
    "encounter_provider": MergeRule(links=(_ENCOUNTER_FK, _SITE_PROVIDER_FK)),
    "clinical_order": MergeRule(
        links=(
            _PATIENT_FK,
            _ENCOUNTER_FK,
            ForeignKey("orderer", "provider", LinkRequirement.NOTHING),
        ),
        self_links=(("previous_order_id",),),
        cleared=("order_group_id", "drug_order"),
        map_status=MIGRATED_BY_UUID,
    ),
    "order_group": MergeRule(
        links=(_PATIENT_FK, _ENCOUNTER_FK),
        self_links=(("parent_order_group", "previous_order_group"),),
        map_status=MIGRATED,
    ),
    "obs": MergeRule(
        links=(
            ForeignKey("person_id", "patient"),
            ForeignKey("encounter_id", "encounter", LinkRequirement.NOTHING),
            ForeignKey("order_id", "clinical_order", LinkRequirement.NOTHING),
        ),
        self_links=(("obs_group_id",), ("previous_version",)),
        map_status=MIGRATED_BY_UUID,
    ),
    "relationship": MergeRule(
        links=(ForeignKey("person_a", "patient"), ForeignKey("person_b", "patient")),
        map_status=MIGRATED_BY_UUID,
    ),
    "patient_contact": MergeRule(
        links=(
            ForeignKey("patient_related_to", "patient"),
            ForeignKey("patient_id", "patient", LinkRequirement.NOTHING),
            ForeignKey("obs_group_id", "obs", LinkRequirement.NOTHING, sparse=True),
        ),
        default_creator=False,
        map_status=MIGRATED_BY_UUID,
    ),
    "client_trace": MergeRule(
        links=(ForeignKey("client_id", "patient_contact"),), default_creator=False
    ),
    "risk_score": MergeRule(
        links=(_PATIENT_FK,),
        known_by=("patient_id", "source_system_uuid"),
        first_wins=False,
    ),
    "lab_manifest": MergeRule(map_status=MIGRATED_BY_UUID),
    "lab_manifest_order": MergeRule(
        links=(
            ForeignKey("manifest_id", "lab_manifest"),
            ForeignKey("order_id", "clinical_order", LinkRequirement.IN_SITE),
        ),
        default_creator=False,
    ),
}

# The entities whose id maps are persisted with the merged database.
MAPPED_ENTITIES = (
    "person",
    "users",
    "provider",
    "patient",
    "patient_program",
    "patient_identifier",
    "patient_appointment",
    "visit",
    "encounter",
    "clinical_order",
    "order_group",
    "obs",
    "relationship",
    "patient_contact",
)
