"""Streaming jobs that process all files currently available in an extract folder.

When rerun with the same ``state_dir``, a job processes only the files that arrived since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitemerge.queries.workspace import get_output_store, create_dry_run_merge
from sitemerge.sources.extracts import Extract
from sitemerge.streaming import counts, observations, orders
from sitemerge.streaming.feed import FileFeed


def stream_merge_obs(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Merge observations as they arrive. Return one row per uuid that was not already in central."""
    merge = create_dry_run_merge(spark, data_dir)
    store = get_output_store(spark, "obs-stream", state_dir)
    inserted_df = observations.merge_new_observations(
        FileFeed(spark, data_dir), merge.central, merge["patient"].id_map(), store
    )
    return inserted_df.select(
        "uuid",
        "target_id",
        "site",
        "source_id",
        "person_id",
        "concept_id",
        "obs_datetime",
    )


def stream_validation_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Validate each patient's running encounter count against central as site encounters arrive."""
    extract = Extract(spark, data_dir)
    store = get_output_store(spark, "validation-stream", state_dir)
    return counts.update_encounter_counts(
        FileFeed(spark, data_dir), extract.sites(), extract.central(), store
    )


def stream_person_map(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update the old-to-new person id map from a stream of central persons, keeping the latest record for each."""
    return counts.update_person_map(
        FileFeed(spark, data_dir), get_output_store(spark, "person-stream", state_dir)
    )


def stream_orders_await_encounters(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Release an order for merging only after its encounter arrives. Return one row per order, with its state."""
    return orders.release_orders(
        FileFeed(spark, data_dir), get_output_store(spark, "order-stream", state_dir)
    )


def stream_monthly_intake(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count incoming observations per site and merge cycle, and the late entries that missed their cycle."""
    return counts.update_intake(
        FileFeed(spark, data_dir), get_output_store(spark, "intake-stream", state_dir)
    )
