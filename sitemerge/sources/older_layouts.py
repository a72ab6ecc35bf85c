"""Schema migration for tables written by earlier releases of the clinic software."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.frames import union_all
from sitemerge.operators.layout import get_missing_columns, align_to_schema
from sitemerge.schema import TABLE_BY_ENTITY
from sitemerge.sources.published import stage_table
from sitemerge.sources.store import Store


def migrate_and_publish(
    paths: Mapping[str, str], entity: str, store: Store
) -> DataFrame:
    """Align the Parquet tables at ``paths`` to the entity's current schema and publish their union.

    Each row is tagged with ``layout``, its source schema version (the key in ``paths``), and
    ``columns_added``, the number of columns missing from that version.
    """
    table, aligned_dfs = TABLE_BY_ENTITY[entity], []
    for schema_version, path in paths.items():
        source_df = store.spark.read.parquet(path)
        lineage_columns = {
            "layout": F.lit(schema_version),
            "columns_added": F.lit(len(get_missing_columns(source_df, table))),
        }
        aligned_dfs.append(
            align_to_schema(source_df, table).withColumns(lineage_columns)
        )
    staging = store.staging()
    dataset = stage_table(staging, entity, union_all(aligned_dfs))
    return staging.publish([dataset]).read(dataset.name)
