"""Backfill null locations with the fallback location."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.collation import Collation
from sitemerge.operators.frames import union_all
from sitemerge.sources.published import rewrite_table, stage_table
from sitemerge.sources.store import Dataset, Staging

log = logging.getLogger(__name__)

DEFAULT_FALLBACK_NAME = "Velmora Road Dispensary"

BACKFILLED_ENTITIES = (
    "encounter",
    "visit",
    "obs",
    "patient_identifier",
    "patient_program",
)
COUNTED_ENTITIES = ("encounter", "visit", "obs")

MISSING_LOCATION_SQL = "location_id IS NULL"


def find_location_id(
    facilities: DataFrame, name: str, collation: Collation = Collation.EXACT
) -> int | None:
    """Return the lowest id among facilities with this name, or None if there is no match."""
    matches = facilities.withColumn("wanted", F.lit(name)).filter(
        f"{collation.key('name')} = {collation.key('wanted')}"
    )
    facility = matches.orderBy("location_id").first()
    if facility is None:
        log.warning(
            "no facility is named %r; rows without a location stay without one", name
        )
        return None
    log.info("the fallback location is %d (%s)", facility.location_id, name)
    return facility.location_id


def coalesce_location(fallback_id: int | None) -> Column:
    return F.coalesce("location_id", F.lit(fallback_id).cast("bigint"))


def stage_backfilled_table(
    staging: Staging, entity: str, table: DataFrame, fallback_id: int | None
) -> Dataset:
    """Write an entity's central table, replacing null locations with the fallback."""
    return stage_table(
        staging, entity, table.withColumn("location_id", coalesce_location(fallback_id))
    )


def backfill_stored_table(
    staging: Staging, entity: str, table: Dataset, fallback_id: int | None
) -> Dataset:
    """Backfill a stored table. A merge stores rows with a null location separately, so only those are rewritten."""
    if fallback_id is None:
        return table
    return rewrite_table(
        staging,
        table,
        lambda rows: rows.filter(MISSING_LOCATION_SQL),
        lambda rows: rows.withColumn("location_id", coalesce_location(fallback_id)),
    )


def count_fallback_locations(
    tables: Mapping[str, DataFrame], fallback_id: int | None
) -> DataFrame:
    """Count rows with the fallback location in each ``COUNTED_ENTITIES`` table, including rows that already had it."""
    location = F.lit(fallback_id).cast("bigint")
    return union_all(
        tables[entity]
        .filter(F.col("location_id") == location)
        .agg(
            F.lit(entity).alias("table_name"),
            location.alias("location_id"),
            F.count("*").alias("records_updated"),
        )
        for entity in COUNTED_ENTITIES
    )
