"""Low-cost estimates for merge planning, computed from fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.dates import seconds_between
from sitemerge.operators.digest import BloomFilter
from sitemerge.operators.frames import build_stack_expr
from sitemerge.schema import CENTRAL, ENTITIES_WITH_UUID
from sitemerge.sources.database import Database
from sitemerge.sources.store import Store

# 2^15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Bounds the error of the frequent-items sketch at 0.2% of the total row count.
MAX_TRACKED_CHARTS = 1500
HEAVY_HITTER_THRESHOLD = 0.0075

# Pre-aggregate sketches into this many groups so that no single task has to merge every task's sketch.
NUM_SKETCH_GROUPS = 256


def _sketch_group() -> Column:
    return (F.spark_partition_id() % NUM_SKETCH_GROUPS).alias("sketch_group")


def estimate_distinct_uuids(databases: Database) -> DataFrame:
    """Estimate the distinct uuid count per entity for the sites, central, and their union."""
    uuids_df = databases.delivered_together(ENTITIES_WITH_UUID, "uuid")
    sketches_df = (
        uuids_df.select(
            "entity",
            (F.col("site") == CENTRAL).alias("is_central"),
            _sketch_group(),
            "uuid",
        )
        .groupBy("entity", "is_central", "sketch_group")
        .agg(F.hll_sketch_agg("uuid", DISTINCT_SKETCH_BITS).alias("sketch"))
    )
    conditions = {
        "site_uuids": "NOT is_central",
        "central_uuids": "is_central",
        "combined_uuids": "true",
    }
    estimate_sql = "hll_sketch_estimate(hll_union_agg(if({}, sketch, NULL)))"
    return sketches_df.groupBy("entity").agg(
        *(
            F.expr(estimate_sql.format(cond)).alias(name)
            for name, cond in conditions.items()
        )
    )


def estimate_entry_lag_percentiles(
    sites: Database, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-site percentiles of the lag, in seconds, between an observation and its data entry."""
    obs_df = sites.delivered("obs", "obs_datetime", "date_created")
    lags_df = obs_df.select(
        "site",
        "id",
        seconds_between(F.col("obs_datetime"), F.col("date_created")).alias("lag"),
    )
    site_stats_df = (
        sites.without_repeats(lags_df.filter("lag IS NOT NULL"))
        .groupBy("site")
        .agg(
            F.count("*").alias("observations"),
            F.percentile_approx(
                "lag",
                [percentile / 100 for percentile in percentiles],
                PERCENTILE_ACCURACY,
            ).alias("lags"),
        )
    )
    stack_rows = [
        (percentile, "observations", f"lags[{index}]")
        for index, percentile in enumerate(percentiles)
    ]
    return site_stats_df.selectExpr(
        "site", build_stack_expr(("percent", "observations", "lag_seconds"), stack_rows)
    )


def find_heavy_hitter_charts(sites: Database) -> DataFrame:
    """Return all charts with at least 1% of the raw observation rows, and none with less than 0.5%.

    Uses a single-pass frequent-items sketch. The threshold lies between the two bounds, with a margin
    on each side that exceeds the sketch's maximum error.
    """
    obs_df = sites.delivered("obs", "person_id").filter("person_id IS NOT NULL")
    sketches_df = (
        obs_df.select(
            F.concat_ws(" ", "person_id", "site").alias("chart"), _sketch_group()
        )
        .groupBy("sketch_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(chart, {MAX_TRACKED_CHARTS}) AS sketch"),
            F.count("*").alias("total"),
        )
        # Group by a constant: a global aggregate would make an empty task combine zero sketches, which Spark cannot do.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_CHARTS}) AS sketch"),
            F.sum("total").alias("total"),
        )
    )
    return (
        sketches_df.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_CHARTS}))"
        )
        .filter(F.col("count") >= HEAVY_HITTER_THRESHOLD * F.col("total"))
        .withColumn("chart", F.split("item", " ", 2))
        .selectExpr(
            "chart[1] AS site",
            "bigint(chart[0]) AS person_id",
            "count AS estimated_rows",
        )
    )


def publish_uuid_digest(central: Database, entity: str, store: Store) -> None:
    """Publish a Bloom filter of an entity's uuids in central, using about three bytes per uuid."""
    bloom_filter = BloomFilter.of(central.delivered(entity, "uuid"), "uuid")
    name = _digest_name(entity)
    latest = store.latest()
    staged = store.staging().write(name, bloom_filter.words)
    store.publish(
        store.check([staged]), latest, {**latest.notes, name: bloom_filter.size}
    )


def flag_new_rows_by_digest(sites: Database, entity: str, store: Store) -> DataFrame:
    """Add a ``surely_new`` flag to each site row using the stored Bloom filter, without reading central.

    The flag is never true for a uuid that exists in central. Unflagged rows still need an exact comparison.
    """
    name = _digest_name(entity)
    latest = store.latest()
    bloom_filter = BloomFilter(latest.read(name), latest.notes[name])
    return bloom_filter.flag_absent(
        sites.delivered(entity, "uuid"), "uuid", "surely_new"
    )


def _digest_name(entity: str) -> str:
    return f"uuid_digests/{entity}"
