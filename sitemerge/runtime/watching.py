"""Collect aggregate metrics during a write, without triggering an extra Spark job."""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sitemerge.runtime.threads import once

log = logging.getLogger(__name__)

# Observed metrics arrive as a listener event, which an overloaded driver may drop.
METRICS_TIMEOUT_SECONDS = 60


class WriteMetrics:
    """SQL aggregates observed during a single write.

    There must be no shuffle between ``over`` and the write. Spark counts each task in a job's final stage once,
    regardless of retries or speculative execution, but double-counts earlier stages when they are rerun.
    """

    def __init__(self, *aggregates: str) -> None:
        self.aggregates = aggregates
        self._observation = Observation()

    def over(self, df: DataFrame) -> DataFrame:
        metric_columns = (
            F.expr(aggregate).alias(f"figure{index}")
            for index, aggregate in enumerate(self.aggregates)
        )
        return df.observe(self._observation, *metric_columns)

    @once
    def figures(self) -> Sequence | None:
        """Return the metric values after the write, or None on timeout, in which case they must be recomputed."""
        results = []
        fetch_thread = threading.Thread(
            target=lambda: results.append(self._observation.get), daemon=True
        )
        fetch_thread.start()
        fetch_thread.join(METRICS_TIMEOUT_SECONDS)
        if not results:
            log.warning("Spark did not report the figures of a write; counting again")
        return list(results[0].values()) if results else None
