"""Compute the next merge's backlog from the uuid indexes of a published central version, without scanning its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.frames import union_all
from sitemerge.runtime.threads import parallel_map
from sitemerge.schema import OWNER_COLUMN_BY_ENTITY
from sitemerge.sources.database import Database
from sitemerge.sources.published import table_name
from sitemerge.sources.store import NotPublished, Version
from sitemerge.sources.uuid_index import UuidIndex


def summarize_chart_backlog(sites: Database, central: Version) -> DataFrame:
    """Count rows per chart entity and site by whether their uuid is already in central, new, or null.

    ``waiting_since`` is the creation time of the oldest new row. If it predates the last merge, that merge skipped the row.
    """

    def lookup_uuids(entity: str) -> DataFrame:
        index = UuidIndex.of(central.dataset(table_name(entity)))
        if not index:
            raise NotPublished(
                f"version {central.number} has no uuid index of {entity}; a monthly merge writes one"
            )
        source_df = sites.rows(
            entity, "uuid", "date_created", f"'{entity}' AS entity"
        ).withColumnRenamed("id", "source_id")
        return index.recognise(
            central.store,
            source_df,
            index.crowds_among(sites.delivered(entity, "uuid")),
        )

    is_new = "uuid IS NOT NULL AND holder_id IS NULL"
    by_site = union_all(
        parallel_map(central.store.spark, lookup_uuids, OWNER_COLUMN_BY_ENTITY)
    ).groupBy("entity", "site")
    return by_site.agg(
        F.expr("count(holder_id) AS known_rows"),
        F.expr(f"count_if({is_new}) AS new_rows"),
        F.expr("count_if(uuid IS NULL) AS rows_without_uuid"),
        F.expr(f"min(if({is_new}, date_created, NULL)) AS waiting_since"),
    )
