"""The sections of a merge. A section's tables, id maps and reports are published together."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from sitemerge.plans import verification
from sitemerge.plans.locations import BACKFILLED_ENTITIES, count_fallback_locations
from sitemerge.plans.merge import Merge
from sitemerge.runtime.threads import parallel_map, run_parallel
from sitemerge.sources.published import get_report_dataset_name
from sitemerge.sources.store import Dataset, Release, Staging


@dataclass(frozen=True)
class Section:
    """A group of entities to merge, with its report builders keyed by report name."""

    name: str
    entities: tuple[str, ...]
    reports: Mapping[str, Callable[[Merge], DataFrame]] = field(default_factory=dict)


# The last section merges no entities; it backfills locations in the tables merged by the others.
LOCATIONS_SECTION = Section("locations", ())

# In publication order: each section follows all the sections that its foreign keys reference.
SECTIONS: Mapping[str, Section] = {
    section.name: section
    for section in (
        Section(
            "persons",
            ("person", "person_name", "person_address"),
            {
                "persons": verification.person_counts,
                "preferred_address_conflicts": verification.address_conflicts,
            },
        ),
        Section("users", ("users",), {"users": verification.user_counts}),
        Section(
            "providers",
            ("provider", "provider_attribute"),
            {"providers": verification.provider_counts},
        ),
        Section("patients", ("patient",), {"patients": verification.patient_counts}),
        Section(
            "programs",
            ("patient_program", "patient_identifier"),
            {"programs": verification.program_counts},
        ),
        Section(
            "appointments",
            ("patient_appointment", "appointment_provider", "appointment_audit"),
            {"appointments": verification.appointment_counts},
        ),
        Section(
            "visits",
            ("visit", "visit_attribute"),
            {"visits": verification.visit_counts},
        ),
        Section(
            "encounters",
            ("encounter", "encounter_provider"),
            {"encounters": verification.encounter_counts},
        ),
        Section(
            "orders_obs",
            ("clinical_order", "order_group", "obs"),
            {"orders_obs": verification.order_and_obs_counts},
        ),
        Section(
            "linked_records",
            (
                "relationship",
                "patient_contact",
                "client_trace",
                "risk_score",
                "lab_manifest",
                "lab_manifest_order",
            ),
            {"linked_records": verification.linked_record_counts},
        ),
        LOCATIONS_SECTION,
    )
}


def prepare_section(merge: Merge, section: Section) -> Release:
    """Merge a section's entities, write its reports and validate the output."""
    datasets = [
        dataset
        for staged in parallel_map(merge.spark, merge.stage, section.entities)
        for dataset in staged
    ]
    return _write_reports_and_validate(
        merge.staging,
        datasets,
        {name: build_report(merge) for name, build_report in section.reports.items()},
    )


def prepare_locations(
    staging: Staging, backfill: Callable[[str], Dataset], fallback_id: int | None
) -> Release:
    """Run ``backfill`` for each entity that needs a location, write the report and validate the staged output."""
    staged = dict(
        zip(
            BACKFILLED_ENTITIES,
            parallel_map(staging.store.spark, backfill, BACKFILLED_ENTITIES),
        )
    )
    counts = count_fallback_locations(
        {entity: staging.store.read(dataset) for entity, dataset in staged.items()},
        fallback_id,
    )
    return _write_reports_and_validate(
        staging, list(staged.values()), {LOCATIONS_SECTION.name: counts}
    )


def _write_reports_and_validate(
    staging: Staging, datasets: list[Dataset], reports: Mapping[str, DataFrame]
) -> Release:
    store = staging.store
    data_release, report_release = run_parallel(
        store.spark,
        lambda: store.check(datasets),
        lambda: store.check(
            staging.write(get_report_dataset_name(name), df)
            for name, df in reports.items()
        ),
    )
    return data_release + report_release
