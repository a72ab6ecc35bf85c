"""SparkSession configuration for the CLI and tests."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from weakref import WeakSet

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_configured_sessions: WeakSet[SparkSession] = WeakSet()

_ACCURATE_BLOCK_SKEW_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

# Very large patient charts skew the id map joins; adaptive query execution splits the skewed partitions.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **SKEW_JOIN_SETTINGS,
    # Above 2,000 partitions Spark reports average block sizes, which would hide a skewed partition.
    _ACCURATE_BLOCK_SKEW_FACTOR_KEY: "5",
    # Prefer a shuffled hash join to a sort-merge join when every id map partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The 25 entities have similar query plans, so a larger codegen cache lets them reuse compiled stages.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("sitemerge").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def enable_skew_join(spark: SparkSession) -> None:
    """Enable adaptive skew join handling on an externally created session.

    Runs once per session. ``spark.shuffle.accurateBlockSkewedFactor`` can only be set at startup,
    so a warning is logged if it is needed but unset.
    """
    if spark in _configured_sessions:
        return
    _configured_sessions.add(spark)
    for key, value in SKEW_JOIN_SETTINGS.items():
        spark.conf.set(key, value)
    if int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ) > 2000 and not spark.conf.get(_ACCURATE_BLOCK_SKEW_FACTOR_KEY, None):
        log.warning(
            "hot keys will not be split among tasks; set %s=%s",
            _ACCURATE_BLOCK_SKEW_FACTOR_KEY,
            SETTINGS[_ACCURATE_BLOCK_SKEW_FACTOR_KEY],
        )
