"""Distribute the library's source to the executors, for the few steps that run Python there."""

from __future__ import annotations

import functools
import io
import uuid
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import sitemerge
from sitemerge.runtime.files import ManagedFolder, create_file, qualify_path
from sitemerge.runtime.scratch import get_shared_folder


@functools.cache
def ship_library(context: SparkContext) -> None:
    """Zip the library and distribute it with ``addPyFile``, so it need not be installed on the executors."""
    spark = SparkSession.active()
    package_dir = Path(sitemerge.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = ManagedFolder(
        spark, qualify_path(spark, get_shared_folder(spark)), "sitemerge-code"
    )
    folder.remove_at_exit()
    zip_path = f"{folder.path}/sitemerge-{uuid.uuid4().hex}.zip"
    create_file(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(zip_path)
