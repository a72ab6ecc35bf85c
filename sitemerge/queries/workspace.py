"""Helpers that set up the output store and merge for the built-in jobs."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from sitemerge.plans.merge import Merge
from sitemerge.runtime.scratch import new_output_folder, new_scratch_folder
from sitemerge.sources.extracts import Extract
from sitemerge.sources.store import Store

log = logging.getLogger(__name__)


def get_output_store(
    spark: SparkSession, label: str, output_dir: str | None = None
) -> Store:
    """Return a store rooted at ``output_dir``, or at a new folder if none is given."""
    store = Store(spark, output_dir or new_output_folder(spark, label))
    log.info("output goes to %s", store.root)
    return store


def create_merge(
    spark: SparkSession, data_dir: str, label: str, output_dir: str | None, **options
) -> Merge:
    """Create a merge of all sites in the extract into central, staged in ``output_dir`` or a new folder."""
    extract = Extract(spark, data_dir)
    staging = get_output_store(spark, label, output_dir).staging()
    return Merge(extract.sites(), extract.central(), staging, **options)


def create_dry_run_merge(spark: SparkSession, data_dir: str) -> Merge:
    """Create a merge of all sites for report-only jobs. Its output is staged in a temporary scratch folder."""
    extract = Extract(spark, data_dir)
    return Merge(
        extract.sites(),
        extract.central(),
        Store(spark, new_scratch_folder(spark, "trial")).staging(),
    )
