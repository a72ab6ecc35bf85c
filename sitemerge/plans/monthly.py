"""The monthly job: merge the sites into central and publish it section by section."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemerge.audits.coverage import validate_required_columns
from sitemerge.functions.collation import Collation
from sitemerge.operators.frames import union_all
from sitemerge.operators.layout import require_columns, require_types
from sitemerge.plans.keyed import UniqueKeysByEntity
from sitemerge.plans.locations import (
    DEFAULT_FALLBACK_NAME,
    backfill_stored_table,
    find_location_id,
)
from sitemerge.plans.merge import IdReserver, Merge
from sitemerge.plans.sections import (
    LOCATIONS_SECTION,
    SECTIONS,
    Section,
    prepare_locations,
    prepare_section,
)
from sitemerge.plans.strict import require_no_violations
from sitemerge.runtime.scratch import scratch_scope
from sitemerge.runtime.threads import run_parallel, working_ahead
from sitemerge.schema import ENTITIES, OWNER_COLUMN_BY_ENTITY, ExtraColumns
from sitemerge.sources.database import Database
from sitemerge.sources.extracts import Extract
from sitemerge.sources.published import PublishedCentral, id_map_name, table_name
from sitemerge.sources.store import Dataset, Release, Store, Version

log = logging.getLogger(__name__)

MAX_CONCURRENT_SECTIONS = len(SECTIONS)


class MergeStopped(RuntimeError):
    """Raised when the merge reaches the requested stop point."""


class ConflictingMerge(RuntimeError):
    """Raised when an unfinished merge, or one with the same run id, used different input or options."""


@dataclass(frozen=True)
class RunRecord:
    """Run metadata stored with every published version. Holds all the state needed to resume.

    Attributes:
        run_id: The identifier of the merge, shared by all its attempts.
        started: The start time of the first attempt, in ISO format.
        request: The input folder and the options that affect the result.
        base_version: The version used as central for this merge; 0 means the extract's central.
        sections: The published sections, each with the attempt (1, 2, ...) that published it.
        input_digest: The digest of the input files at the start of the run; see ``Extract.digest``.
    """

    run_id: str
    started: str
    request: Mapping[str, object]
    base_version: int
    sections: Mapping[str, int] = field(default_factory=dict)
    input_digest: str | None = None

    @classmethod
    def of(cls, version: Version) -> RunRecord | None:
        return cls(**version.notes["merge"]) if "merge" in version.notes else None

    @property
    def pending(self) -> list[Section]:
        return [
            section
            for section in SECTIONS.values()
            if section.name not in self.sections
        ]


@dataclass(frozen=True)
class MergeOutcome:
    """The result of a completed merge: its run record, its sites, and central before and after."""

    record: RunRecord
    sites: Database
    before: Database
    after: PublishedCentral

    def after_each_section(self) -> dict[str, PublishedCentral]:
        """Return a snapshot of central after each section, in publication order."""
        final_version, snapshots = self.after.version, {}
        for number in range(self.record.base_version + 1, final_version.number + 1):
            version = final_version.store.version(number)
            if section := version.notes.get("section"):
                snapshots[section] = PublishedCentral(version, given=self.before)
        return snapshots


def run_merge(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    sites: Sequence[str] | None = None,
    skip_sites: Sequence[str] = (),
    created_before: datetime | None = None,
    fallback_location: str = DEFAULT_FALLBACK_NAME,
    extra_columns: ExtraColumns | None = None,
    collation: Collation = Collation.EXACT,
    unique_keys: UniqueKeysByEntity | None = None,
    map_skipped: Collection[str] = (),
    strict: bool = False,
    reimport_persons: bool = False,
    reserve_ids: IdReserver | None = None,
    also_indexed: Collection[str] = (),
    run_id: str | None = None,
    sections_at_once: int = MAX_CONCURRENT_SECTIONS,
    stop_after: str | None = None,
) -> MergeOutcome:
    """Merge the sites of an extract into central and publish the result under ``output_folder``.

    Central is the latest version in ``output_folder`` or, on the first run, the extract's own
    central rows. If the previous merge was interrupted, this call resumes it: published sections
    are reused and only the rest are recomputed. Sections run concurrently where their id map
    dependencies allow, and are published strictly in order.

    Before anything is written, LayoutMismatch is raised if a file's columns differ from the declared
    schema, and ConflictingMerge if the input or options differ from those of an interrupted merge.

    Args:
        sites: The sites to merge. Defaults to all sites.
        skip_sites: Sites to exclude.
        created_before: UTC cutoff. Site rows created at or after it are deferred to a later merge.
        fallback_location: The name of the facility assigned to rows without a location.
        extra_columns: Columns beyond the standard schema, as ``{entity: {column: type}}``. They are
            copied unchanged. Defaults to those in the extract's ``extra_columns.json``, if any.
        collation: The collation used to compare uuids, system ids, roles, addresses and the fallback name.
        unique_keys: Additional unique keys of central, as ``{entity: {name: [column, ...]}}``. A row is skipped
            exactly when row-by-row inserts would skip it, and is listed in ``reports/skipped/<entity>``.
        map_skipped: Entities in which rows sharing such a key are the same record. A skipped row is mapped to
            the oldest row that shares one of its keys, so its children are reparented instead of dropped.
        strict: Fail fast if accounts or order groups have duplicate keys, or if a site's table would be
            lost because a required column is blank.
        reimport_persons: Insert every non-voided site person, even if central already has a copy.
        reserve_ids: Callback that reserves new ids. By default they follow central's largest id.
        also_indexed: Large entities to index by uuid in addition to the chart entities. Does not affect results.
        run_id: An identifier such as the month. Rerunning with the id of the last completed merge
            is a no-op, so a scheduler can retry safely.
        sections_at_once: Section concurrency. Higher uses a large cluster better; lower loses less work if interrupted.
        stop_after: For restart testing: write this entity's table, then raise MergeStopped without
            publishing its section.
    """
    extract = Extract(spark, input_folder, extra_columns)
    store = Store(spark, output_folder)
    _, input_digest = run_parallel(spark, extract.check, extract.digest)
    request = {
        "input_folder": extract.folder,
        "sites": None if sites is None else sorted(sites),
        "skip_sites": sorted(skip_sites),
        "created_before": created_before and created_before.isoformat(),
        "fallback_location": fallback_location,
        "collation": collation.name,
        "unique_keys": {
            entity: [[name, *columns] for name, columns in keys.items()]
            for entity, keys in (unique_keys or {}).items()
        },
        "map_skipped": sorted(map_skipped),
        "reimport_persons": reimport_persons,
        "extra_columns": {
            entity: dict(columns)
            for entity, columns in extract.layout.extra_columns.items()
        },
    }
    version = store.latest()
    record = _start_or_resume_run(version, request, input_digest, run_id)
    site_db = extract.sites(sites, skip_sites, created_before)
    base = store.version(record.base_version)
    central = (
        _get_published_central(base, extract) if base.number else extract.central()
    )
    if strict:
        require_no_violations(site_db, central, collation)
        validate_required_columns(site_db)

    merge = Merge(
        site_db,
        central,
        store.staging(),
        run_time=datetime.fromisoformat(record.started),
        base=base.datasets,
        published=_get_published_datasets(version, record),
        reimport_persons=reimport_persons,
        collation=collation,
        unique_keys=unique_keys,
        map_skipped=map_skipped,
        reserve_ids=reserve_ids,
        indexed={*OWNER_COLUMN_BY_ENTITY, *also_indexed},
    )

    def prepare_release(section: Section) -> Release:
        log.info("merge %s: section %s started", record.run_id, section.name)
        if stop_after in section.entities:
            merge.stage(stop_after)
            raise MergeStopped(
                f"stopped in section {section.name} after writing {stop_after}"
            )
        if section is LOCATIONS_SECTION:
            return _backfill_locations(
                merge,
                find_location_id(extract.facilities(), fallback_location, collation),
            )
        return prepare_section(merge, section)

    attempt = max(record.sections.values(), default=0) + 1
    pending = _get_sections_through(record.pending, stop_after)
    with scratch_scope(spark, "merge"), working_ahead(
        spark, prepare_release, pending, sections_at_once
    ) as releases:
        for section, release in zip(pending, releases):
            record = replace(
                record, sections={**record.sections, section.name: attempt}
            )
            version = store.publish(
                release, version, {"merge": asdict(record), "section": section.name}
            )
            log.info(
                "merge %s: section %s published as version %d",
                record.run_id,
                section.name,
                version.number,
            )
    return MergeOutcome(record, site_db, central, PublishedCentral(version))


def resume_with_new_input(
    store: Store, extract: Extract, retained_sections: Collection[str]
) -> None:
    """Roll the last merge back to its leading ``retained_sections`` so the rest rerun on changed input.

    The caller must ensure that the entities in those sections are unchanged. No-op if the input has not changed.
    """
    latest, digest = store.latest(), extract.digest()
    record = RunRecord.of(latest)
    if not record or record.input_digest == digest:
        return
    run_versions = map(store.version, range(latest.number, record.base_version, -1))
    matching_versions = (
        version
        for version in run_versions
        if RunRecord.of(version).sections.keys() == set(retained_sections)
    )
    datasets = next(matching_versions, store.version(record.base_version)).datasets
    sections = {
        name: attempt
        for name, attempt in record.sections.items()
        if name in retained_sections
    }
    notes = {"merge": asdict(replace(record, sections=sections, input_digest=digest))}
    store.publish(store.check([]), replace(latest, datasets=datasets), notes)


def read_all_id_maps(version: Version) -> DataFrame:
    """Return the id maps of every merge up to a version, with ``run_id`` and ``entity`` columns.

    Each merge starts with empty maps and maps only its own sites, so use this union to get the
    mappings of sites that were merged in separate runs.
    """
    id_maps = []
    while record := RunRecord.of(version):
        run_version = replace(
            version, datasets=_get_published_datasets(version, record)
        )
        id_maps.append(
            PublishedCentral(run_version)
            .id_maps()
            .select(F.lit(record.run_id).alias("run_id"), "*")
        )
        version = version.store.version(record.base_version)
    return union_all(id_maps)


def _get_published_central(base: Version, extract: Extract) -> Database:
    central = PublishedCentral(base, given=extract.central())
    for entity in ENTITIES:
        expected_layout = replace(
            extract.layout.of(entity), name=f"the published {entity}"
        )
        require_columns(central.stored(entity).columns, expected_layout)
        require_types(central.stored(entity).schema, expected_layout)
    return central


def _backfill_locations(merge: Merge, fallback_id: int | None) -> Release:
    staging = merge.staging.within("placed")

    def backfill(entity: str) -> Dataset:
        return backfill_stored_table(
            staging, entity, merge[entity].saved_table(), fallback_id
        )

    return prepare_locations(staging, backfill, fallback_id)


def _start_or_resume_run(
    latest: Version, request: Mapping[str, object], digest: str, run_id: str | None
) -> RunRecord:
    last_run = RunRecord.of(latest)
    if last_run and (last_run.pending or last_run.run_id == run_id):
        if last_run.request != request or run_id not in (None, last_run.run_id):
            raise ConflictingMerge(
                f"merge {last_run.run_id} was started with {last_run.request}; run it with these"
            )
        if last_run.input_digest != digest:
            raise ConflictingMerge(
                f"the files in {request['input_folder']} changed after merge {last_run.run_id} began"
            )
        return last_run
    started = datetime.now(UTC).isoformat()
    return RunRecord(
        run_id or uuid.uuid4().hex, started, request, latest.number, input_digest=digest
    )


def _get_published_datasets(version: Version, record: RunRecord) -> dict[str, Dataset]:
    """Return the tables and id maps published by this merge, excluding those from earlier merges."""
    entities = [
        entity for section in record.sections for entity in SECTIONS[section].entities
    ]
    names = [
        name_fn(entity) for entity in entities for name_fn in (table_name, id_map_name)
    ]
    return {name: version.datasets[name] for name in names if name in version.datasets}


def _get_sections_through(sections: list[Section], entity: str | None) -> list[Section]:
    """Return the sections up to and including the one that merges ``entity``, or all if none does."""
    for position, section in enumerate(sections):
        if entity in section.entities:
            return sections[: position + 1]
    return sections
