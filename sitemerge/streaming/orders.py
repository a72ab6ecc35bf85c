"""Buffering of orders until their matching encounters arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.frames import drop_duplicates_by_key, union_all
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import run_parallel
from sitemerge.schema import CLINICAL_ORDER, ENCOUNTER
from sitemerge.sources.store import Dataset, Staging, Store, Version
from sitemerge.streaming.feed import FileFeed, process_available_batches
from sitemerge.streaming.keys import BatchKeys
from sitemerge.streaming.tables import StreamTable

# An order matches its encounter only if their creation times differ by at most this many hours.
MAX_HOURS_APART = 720

_ORDER_KEY = ("order_id", "site")
_ENCOUNTER_KEY = ("encounter_id", "site")

ARRIVED_ENCOUNTERS = StreamTable(
    "arrived_encounters",
    "site string, encounter_id bigint, encounter_created timestamp_ntz, encounter_uuid string",
    _ENCOUNTER_KEY,
)
RELEASED_ORDERS = StreamTable(
    "released_orders", "site string, order_id bigint, encounter_uuid string", _ORDER_KEY
)
# Held orders remain in this table after release, with waiting set to false.
HELD_ORDERS = StreamTable(
    "held_orders",
    "site string, order_id bigint, encounter_id bigint, date_created timestamp_ntz, waiting boolean",
    _ORDER_KEY,
)


def release_orders(feed: FileFeed, store: Store) -> DataFrame:
    """Release orders with a matching encounter and hold the rest. Return one row per order received so far.

    The two streams are joined with a batch join inside each micro-batch. A stream-stream join would
    put all orders for an encounter in a single state partition, which cannot be split to handle skew.
    """
    orders = feed.site_rows(CLINICAL_ORDER).select(
        "site", "order_id", "encounter_id", "date_created"
    )
    encounters = feed.site_rows(ENCOUNTER).selectExpr(
        "site",
        "encounter_id",
        "date_created AS encounter_created",
        "uuid AS encounter_uuid",
    )
    version = process_available_batches(
        union_all([orders, encounters]), store, _process_order_batch
    )
    released_df = RELEASED_ORDERS.read(version).selectExpr(
        "site", "order_id", "'released' AS state", "encounter_uuid"
    )
    return union_all(
        [
            released_df,
            HELD_ORDERS.read(version)
            .filter("waiting")
            .selectExpr("site", "order_id", "'held' AS state"),
        ]
    )


def _process_order_batch(
    batch: DataFrame, version: Version, staging: Staging
) -> list[Dataset]:
    """Evaluate incoming orders and held orders whose encounter is in this batch. Orders may be re-evaluated."""
    store = staging.store
    batch = materialize(batch, "arrivals")
    staged_encounters = ARRIVED_ENCOUNTERS.add(
        drop_duplicates_by_key(batch.filter("order_id IS NULL"), _ENCOUNTER_KEY),
        version,
        staging,
    )
    held_df = HELD_ORDERS.matching(
        store,
        version.datasets.get(HELD_ORDERS.name),
        BatchKeys(staged_encounters.new_rows.select(*_ENCOUNTER_KEY)),
    )
    new_orders = batch.filter("order_id IS NOT NULL").selectExpr(
        *held_df.columns[:-1], "false AS waiting"
    )
    candidates = (
        new_orders.union(held_df.filter("waiting"))
        .groupBy(*held_df.columns[:-1])
        .agg(F.bool_or("waiting").alias("was_held"))
    )
    candidates = materialize(candidates, "due-orders")

    encounters = ARRIVED_ENCOUNTERS.matching(
        store, staged_encounters.dataset, BatchKeys(candidates.select(*_ENCOUNTER_KEY))
    )
    within_tolerance = F.abs(
        F.col("date_created") - F.col("encounter_created")
    ) <= F.expr(f"INTERVAL {MAX_HOURS_APART} HOURS")
    joined_df = lookup_join(candidates, encounters, _ENCOUNTER_KEY)
    flagged_df = materialize(
        joined_df.withColumn("waiting", ~within_tolerance.eqNullSafe(True)),
        "judged-orders",
    )
    staged_released, staged_held = run_parallel(
        store.spark,
        lambda: RELEASED_ORDERS.add(flagged_df.filter("NOT waiting"), version, staging),
        lambda: HELD_ORDERS.add(
            flagged_df.filter("waiting OR was_held"), version, staging
        ),
    )
    return [staged_encounters.dataset, staged_released.dataset, staged_held.dataset]
