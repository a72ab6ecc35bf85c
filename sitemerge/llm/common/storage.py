"""Direct file I/O from Spark tasks, in a directory shared by all executors.

A location is a local path or any URI supported by pyarrow (``file:``, ``hdfs:``, ``s3:``, ``gs:``).
Spark may resolve a path without a scheme to a different file system, so paths must go through
``qualify_path`` before they are passed to tasks.
"""

from __future__ import annotations

import os
import re
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _locate(location: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            re.sub("^file:(//)?", "", location)
        )
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def create(location: str) -> pa.NativeFile:
    """Open a new file for writing. Use a unique file name per task attempt and record it in a table."""
    file_system, path = _locate(location)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_random_access(location: str) -> pa.NativeFile:
    """Open a file for random access with ``read_at``."""
    file_system, path = _locate(location)
    return file_system.open_input_file(path)


def memory_map_file(location: str) -> np.ndarray:
    """Return a file as a byte array, memory-mapped if it is locally mounted and read in full otherwise."""
    file_system, path = _locate(location)
    if isinstance(file_system, fs.LocalFileSystem):
        return np.asarray(np.memmap(path, np.uint8, "r"))
    with file_system.open_input_file(path) as remote_file:
        return np.frombuffer(remote_file.read(), np.uint8)
