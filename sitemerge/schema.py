"""Schema definitions for a clinic database.

Every database, site or central, has the same 25 entities. An extract stores them in eleven
tables; four of these hold multiple entities and use ``entity`` as a discriminator column. Ids are
scoped to one database and entity, while ``uuid`` identifies a record across databases.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

CENTRAL = "central"

ID = CODE = "bigint"
FLAG = "int"
NUMBER = "double"
TEXT = "string"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Table:
    """A table schema: ordered columns with their Spark SQL types. The first column is the id."""

    name: str
    columns: Mapping[str, str]

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def is_shared(self) -> bool:
        """Whether the table holds multiple entities."""
        return "entity" in self.columns

    @property
    def content(self) -> tuple[str, ...]:
        """The names of all non-key columns."""
        return tuple(
            column
            for column in self.columns
            if column not in (self.id_column, "site", "entity")
        )

    @property
    def file_name(self) -> str:
        """The name of the table's file or directory within an extract."""
        return f"{self.name}.parquet"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(column)} {dtype}" for column, dtype in self.columns.items()
        )


def quoted(column: str) -> str:
    """Quote and escape a column name for use as a Spark SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def _table(name: str, /, **columns: str) -> Table:
    return Table(name, columns)


_CREATED = {"creator": ID, "date_created": TIME}
_CHANGED = {"changed_by": ID, "date_changed": TIME}
_VOIDED = {"voided": FLAG, "voided_by": ID, "date_voided": TIME, "void_reason": TEXT}
_RETIRED = {
    "retired": FLAG,
    "retired_by": ID,
    "date_retired": TIME,
    "retire_reason": TEXT,
}
_AUDIT = _CREATED | _CHANGED | _VOIDED

DRUG_ORDER_FIELDS = {
    "drug_inventory_id": CODE,
    "dose": NUMBER,
    "dose_units": CODE,
    "frequency": CODE,
    "quantity": NUMBER,
    "duration": "int",
    "route": CODE,
    "num_refills": "int",
    "as_needed": FLAG,
    "dosing_instructions": TEXT,
}
_DRUG_ORDER = (
    "struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in DRUG_ORDER_FIELDS.items())
    + ">"
)

PERSON = _table(
    "person",
    person_id=ID,
    site=TEXT,
    origin_site=TEXT,
    person_id2=ID,
    gender=TEXT,
    birthdate="date",
    birthdate_estimated=FLAG,
    dead=FLAG,
    death_date=TIME,
    cause_of_death=CODE,
    **_AUDIT,
    uuid=TEXT,
)
PATIENT = _table("patient", patient_id=ID, site=TEXT, allergy_status=TEXT, **_AUDIT)
PERSON_DETAIL = _table(
    "person_detail",
    row_id=ID,
    site=TEXT,
    entity=TEXT,
    person_id=ID,
    preferred=FLAG,
    prefix=TEXT,
    given_name=TEXT,
    middle_name=TEXT,
    family_name=TEXT,
    address1=TEXT,
    address2=TEXT,
    city_village=TEXT,
    county_district=TEXT,
    state_province=TEXT,
    postal_code=TEXT,
    country=TEXT,
    **_AUDIT,
    uuid=TEXT,
)
STAFF = _table(
    "staff",
    row_id=ID,
    site=TEXT,
    entity=TEXT,
    person_id=ID,
    system_id=TEXT,
    username=TEXT,
    email=TEXT,
    roles="array<string>",
    name=TEXT,
    identifier=TEXT,
    role_id=CODE,
    speciality_id=CODE,
    **_CREATED,
    **_CHANGED,
    **_RETIRED,
    uuid=TEXT,
)
VISIT = _table(
    "visit",
    visit_id=ID,
    site=TEXT,
    patient_id=ID,
    visit_type_id=CODE,
    date_started=TIME,
    date_stopped=TIME,
    indication_concept_id=CODE,
    location_id=ID,
    **_AUDIT,
    uuid=TEXT,
)
ENCOUNTER = _table(
    "encounter",
    encounter_id=ID,
    site=TEXT,
    encounter_type=CODE,
    patient_id=ID,
    location_id=ID,
    form_id=CODE,
    encounter_datetime=TIME,
    visit_id=ID,
    **_AUDIT,
    uuid=TEXT,
)
PATIENT_APPOINTMENT = _table(
    "patient_appointment",
    patient_appointment_id=ID,
    site=TEXT,
    provider_id=ID,
    appointment_number=TEXT,
    patient_id=ID,
    start_date_time=TIME,
    end_date_time=TIME,
    appointment_service_id=CODE,
    status=TEXT,
    location_id=ID,
    appointment_kind=TEXT,
    comments=TEXT,
    related_appointment_id=ID,
    date_honored=TIME,
    priority=TEXT,
    date_appointment_scheduled=TIME,
    **_AUDIT,
    uuid=TEXT,
)
CLINICAL_ORDER = _table(
    "clinical_order",
    order_id=ID,
    site=TEXT,
    order_type_id=CODE,
    concept_id=CODE,
    orderer=ID,
    encounter_id=ID,
    patient_id=ID,
    instructions=TEXT,
    date_activated=TIME,
    auto_expire_date=TIME,
    date_stopped=TIME,
    urgency=TEXT,
    order_number=TEXT,
    previous_order_id=ID,
    order_action=TEXT,
    care_setting=CODE,
    order_group_id=ID,
    fulfiller_status=TEXT,
    drug_order=_DRUG_ORDER,
    **_CREATED,
    **_VOIDED,
    uuid=TEXT,
)
OBS = _table(
    "obs",
    obs_id=ID,
    site=TEXT,
    person_id=ID,
    concept_id=CODE,
    encounter_id=ID,
    order_id=ID,
    obs_datetime=TIME,
    location_id=ID,
    obs_group_id=ID,
    value_coded=CODE,
    value_datetime=TIME,
    value_numeric=NUMBER,
    value_text=TEXT,
    comments=TEXT,
    previous_version=ID,
    status=TEXT,
    interpretation=TEXT,
    **_CREATED,
    **_VOIDED,
    uuid=TEXT,
)
PATIENT_RECORD = _table(
    "patient_record",
    row_id=ID,
    site=TEXT,
    entity=TEXT,
    patient_id=ID,
    location_id=ID,
    program_id=CODE,
    date_enrolled=TIME,
    date_completed=TIME,
    outcome_concept_id=CODE,
    identifier=TEXT,
    identifier_type=CODE,
    preferred=FLAG,
    patient_program_id=ID,
    encounter_id=ID,
    order_set_id=CODE,
    parent_order_group=ID,
    previous_order_group=ID,
    person_a=ID,
    person_b=ID,
    relationship_type=CODE,
    patient_related_to=ID,
    obs_group_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    sex=TEXT,
    source_system_uuid=TEXT,
    risk_score=NUMBER,
    evaluation_date=TIME,
    payload=TEXT,
    features="array<double>",
    **_AUDIT,
    uuid=TEXT,
)
CHILD_RECORD = _table(
    "child_record",
    row_id=ID,
    site=TEXT,
    entity=TEXT,
    provider_id=ID,
    attribute_type_id=CODE,
    value_reference=TEXT,
    visit_id=ID,
    encounter_id=ID,
    encounter_role_id=CODE,
    appointment_id=ID,
    notes=TEXT,
    response=TEXT,
    status=TEXT,
    client_id=ID,
    contact_type=TEXT,
    encounter_date=TIME,
    identifier=TEXT,
    courier=TEXT,
    dispatch_date=TIME,
    manifest_id=ID,
    order_id=ID,
    sample_type=TEXT,
    payload=TEXT,
    result=TEXT,
    result_date=TIME,
    **_AUDIT,
    uuid=TEXT,
)

# Locations shared by all databases. This is the only table without a site column.
FACILITY = _table("facility", location_id=ID, name=TEXT)

# Maps each entity to the table that stores it.
TABLE_BY_ENTITY: Mapping[str, Table] = {
    "person": PERSON,
    "person_name": PERSON_DETAIL,
    "person_address": PERSON_DETAIL,
    "users": STAFF,
    "provider": STAFF,
    "provider_attribute": CHILD_RECORD,
    "patient": PATIENT,
    "patient_program": PATIENT_RECORD,
    "patient_identifier": PATIENT_RECORD,
    "patient_appointment": PATIENT_APPOINTMENT,
    "appointment_provider": CHILD_RECORD,
    "appointment_audit": CHILD_RECORD,
    "visit": VISIT,
    "visit_attribute": CHILD_RECORD,
    "encounter": ENCOUNTER,
    "encounter_provider": CHILD_RECORD,
    "clinical_order": CLINICAL_ORDER,
    "order_group": PATIENT_RECORD,
    "obs": OBS,
    "relationship": PATIENT_RECORD,
    "patient_contact": PATIENT_RECORD,
    "client_trace": CHILD_RECORD,
    "risk_score": PATIENT_RECORD,
    "lab_manifest": CHILD_RECORD,
    "lab_manifest_order": CHILD_RECORD,
}
ENTITIES = tuple(TABLE_BY_ENTITY)
ENTITIES_WITH_UUID = tuple(
    entity for entity in ENTITIES if entity not in ("patient", "risk_score")
)
TABLES: Mapping[str, Table] = {table.name: table for table in TABLE_BY_ENTITY.values()}

# Shared-table columns that apply only to some entities, keyed by entity. They are null for other entities.
_ENTITY_SPECIFIC_COLUMNS: Mapping[str, str] = {
    "person_name": "prefix given_name middle_name family_name",
    "person_address": "address1 address2 city_village county_district state_province postal_code country",
    "users": "system_id username email roles",
    "provider": "name identifier role_id speciality_id",
    "patient_program": "patient_id location_id program_id date_enrolled date_completed outcome_concept_id creator uuid",
    "patient_identifier": "patient_id location_id identifier identifier_type preferred patient_program_id creator uuid",
    "order_group": "patient_id encounter_id order_set_id parent_order_group previous_order_group creator uuid",
    "relationship": "person_a person_b relationship_type creator uuid",
    "patient_contact": "patient_id patient_related_to obs_group_id relationship_type first_name last_name sex uuid",
    "risk_score": "patient_id source_system_uuid risk_score evaluation_date payload features creator",
    "provider_attribute": "provider_id attribute_type_id value_reference creator",
    "visit_attribute": "visit_id attribute_type_id value_reference creator",
    "encounter_provider": "encounter_id provider_id encounter_role_id creator",
    "appointment_provider": "appointment_id provider_id response notes creator",
    "appointment_audit": "appointment_id status notes creator",
    "client_trace": "client_id contact_type status notes encounter_date",
    "lab_manifest": "identifier courier status dispatch_date creator",
    "lab_manifest_order": "manifest_id order_id sample_type payload result status result_date",
}

# Lineage of a central person. These are the only optional columns: a database that was never a merge target lacks them.
ORIGIN_COLUMNS = ("origin_site", "person_id2")

# Lineage columns that a merged table records for inserted rows, in addition to its declared columns.
SOURCE_COLUMNS = ("source_site", "source_id", "uuid_action")


def get_entity_columns(entity: str) -> tuple[str, ...]:
    """Return the standard non-key columns that an entity uses in its table."""
    table = TABLE_BY_ENTITY[entity]
    columns_by_entity = {
        member: names.split()
        for member, names in _ENTITY_SPECIFIC_COLUMNS.items()
        if TABLE_BY_ENTITY[member] is table
    }
    unused_columns = {
        name for names in columns_by_entity.values() for name in names
    } - set(columns_by_entity.get(entity, ()))
    return tuple(column for column in table.content if column not in unused_columns)


ExtraColumns = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class Layout:
    """The standard table schemas plus installation-specific columns, given as ``{entity: {column: type}}``."""

    extra_columns: ExtraColumns = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_entities := sorted(
            self.extra_columns.keys() - TABLE_BY_ENTITY.keys()
        ):
            raise ValueError(
                f"extra columns are declared for {unknown_entities}, which are no entities"
            )
        for entity, columns in self.extra_columns.items():
            for name, dtype in columns.items():
                if (
                    name.lower() in ("id", *SOURCE_COLUMNS, "entity")
                    or self.of(entity).columns[name.lower()] != dtype
                ):
                    raise ValueError(
                        f"{entity}.{name} cannot be declared as {dtype}: the name is taken"
                    )

    def widen(self, table: Table) -> Table:
        """Return the table schema with the extra columns of all its entities appended, using lowercase names."""
        columns = dict(table.columns)
        for entity, extra_columns in self.extra_columns.items():
            if TABLE_BY_ENTITY[entity].name == table.name:
                columns |= {
                    name.lower(): dtype
                    for name, dtype in extra_columns.items()
                    if name.lower() not in columns
                }
        return Table(table.name, columns)

    def of(self, entity: str) -> Table:
        return self.widen(TABLE_BY_ENTITY[entity])


# Maps each entity in a patient's chart to its patient foreign key.
OWNER_COLUMN_BY_ENTITY: Mapping[str, str] = {
    "visit": "patient_id",
    "encounter": "patient_id",
    "clinical_order": "patient_id",
    "obs": "person_id",
    "patient_program": "patient_id",
}

# SQL expression for the distinct non-null roles of a users row. A null array is treated as empty.
GRANTED_ROLES_EXPR = "array_distinct(array_compact(coalesce(roles, array())))"
