"""Read WARC records from packages without extracting them.

``read_index`` loads the package indexes as a DataFrame of byte ranges, which can be filtered as needed.
``read_records`` then fetches only those ranges, splitting large packages across tasks.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.archives.records import GZIP_WBITS, CorruptArchiveError, WarcRecord
from sitemerge.llm.archives.zip_directory import STORED, ZipDirectory, inflate
from sitemerge.llm.common import storage
from sitemerge.llm.common.arrays import run_offsets
from sitemerge.llm.common.tasks import Columns, map_batches, map_groups
from sitemerge.operators.lookup import lookup_join

_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
# Matches lines such as "!meta 0 {...}". Unlike a record's SURT key, the first token has no host ending in ")".
_METADATA_LINE_PATTERN = re.compile(r"![^\s)]*(\s|$)")
_INDEX_ENTRY_SCHEMA = "package string, url string, timestamp string, mime string, offset long, length long"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id string, url string, date string, refers_to_record string, "
    "payload_digest string, payload binary"
)
_WARC_HEADERS = (
    "warc-record-id",
    "warc-type",
    "warc-page-id",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
)

# Records separated by at most this many bytes are coalesced into a single read.
_MAX_SKIPPED_BYTES = 64 << 10


def read_index(packages: DataFrame) -> DataFrame:
    """Read the CDXJ indexes of each distinct ``package``, returning one row per indexed record.

    Each row has the ``package``, the record's ``url``, ``timestamp`` and ``mime``, and its byte ``offset``
    and ``length`` in the package file. Indexes may be stored, deflated or gzipped; archives must be stored
    (no ZIP compression). The job fails with an error naming the package if it is corrupt, has no index,
    or its index entry count differs from the optional ``records`` column of ``packages``.
    """

    def read_entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index_entries = (
            entry
            for batch in batches
            for package in batch.to_pylist()
            for entry in _read_index_entries(**package)
        )
        while rows := list(islice(index_entries, 10_000)):
            yield zip(*rows)

    num_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expected_count = (
        F.col("records") if "records" in packages.columns else F.lit(None).cast("long")
    )
    grouped_packages = (
        packages.dropna(subset="package")
        .repartition(num_partitions, "package")
        .groupBy("package")
    )
    return map_batches(
        grouped_packages.agg(F.max(expected_count).alias("records")),
        read_entry_batches,
        _INDEX_ENTRY_SCHEMA,
    )


def read_records(
    index: DataFrame, range_bytes: int = 8 << 20, decode: bool = False
) -> DataFrame:
    """Read the records referenced by ``read_index`` rows. Each task buffers ``range_bytes`` of a package at a time.

    The columns are ``record_id``, ``record_type``, ``page_id`` (null unless numeric), ``url``, ``date``,
    ``refers_to_record``, ``payload_digest`` (SHA-1 in base32), ``payload`` and ``payload_bytes``; the last
    two are null for a revisit. A truncated record or digest mismatch fails the job with the package and offset.

    Payloads are returned as the server sent them. With ``decode``, they are dechunked and decompressed (gzip,
    deflate, br or zstd), while ``payload_digest`` remains the digest of the original record.
    """
    ranges = index.select(
        "package", "offset", "length", F.expr(f"offset DIV {range_bytes:d} AS range")
    )
    # Set the partition count explicitly: index rows are far smaller than the data they reference.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read_range = functools.partial(_read_range, decode=decode)
    records = map_groups(
        ranges.repartition(num_partitions, "package", "range"),
        ["package", "range"],
        read_range,
        _RECORD_SCHEMA,
    )
    return records.withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "payload_bytes": F.length("payload").cast("long"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's ``payload_bytes``, ``payload_digest`` and ``refers_to`` (page id) from its original.

    Revisits whose original is not in ``records`` are left unchanged. The input is scanned twice, so
    materialize it first.
    """
    original_metadata = F.min(
        F.struct("page_id", "payload_bytes", "payload_digest")
    ).alias("_original")
    originals = (
        records.filter("record_type != 'revisit'")
        .groupBy("record_id")
        .agg(original_metadata)
    )
    joined_df = lookup_join(records, originals, {"refers_to_record": "record_id"})
    resolved_cols = {
        name: F.coalesce(f"_original.{name}", name)
        for name in ("payload_bytes", "payload_digest")
    }
    return joined_df.withColumns(
        {**resolved_cols, "refers_to": F.col("_original.page_id")}
    ).drop("_original")


@contextmanager
def _wrap_archive_errors(place: str) -> Iterator[None]:
    try:
        yield
    except (ValueError, KeyError, zlib.error) as error:
        raise CorruptArchiveError(f"{place}: {error}") from error


def _read_index_entries(package: str, records: int | None) -> Iterator[tuple]:
    with storage.open_random_access(package) as file, _wrap_archive_errors(package):
        directory = ZipDirectory(file)

        @functools.cache
        def get_archive_range(filename: str) -> tuple[int, int]:
            member = directory.members[f"archive/{filename}"]
            if member.method != STORED:
                raise CorruptArchiveError(
                    f"{member.name} is compressed as a whole, so its records cannot be reached"
                )
            return directory.data_offset(member), member.stored_size

        entry_count = 0
        for entry_count, line in enumerate(_read_index_lines(directory), 1):
            _, timestamp, fields = line.split(" ", 2)
            entry = json.loads(fields)
            (start, size), offset, length = (
                get_archive_range(entry["filename"]),
                int(entry["offset"]),
                int(entry["length"]),
            )
            if not 0 <= offset <= offset + length <= size:
                raise CorruptArchiveError(
                    f"the index points outside {entry['filename']}"
                )
            yield package, entry.get("url"), timestamp, entry.get(
                "mime"
            ), start + offset, length
        if records not in (None, entry_count):
            raise CorruptArchiveError(
                f"the index lists {entry_count} of {records} records"
            )


def _read_index_lines(directory: ZipDirectory) -> Iterator[str]:
    indexes = [
        member
        for name, member in directory.members.items()
        if _INDEX_NAME_PATTERN.fullmatch(name)
    ]
    if not indexes:
        raise CorruptArchiveError("no index")
    for index in indexes:
        chunks = directory.content(index)
        lines = _decode_lines(
            inflate(chunks, GZIP_WBITS) if index.name.endswith(".gz") else chunks
        )
        yield from (
            line
            for line in lines
            if line.strip() and not _METADATA_LINE_PATTERN.match(line)
        )


def _decode_lines(chunks: Iterable[bytes]) -> Iterator[str]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (line.decode() for line in lines)
    yield partial_line.decode()


def _read_range(entries: pa.Table, decode: bool) -> Iterator[Columns]:
    entries = entries.sort_by("offset")
    package = entries["package"][0].as_py()
    starts = entries["offset"].to_numpy()
    ends = starts + entries["length"].to_numpy()
    read_boundaries = run_offsets(
        np.append(True, starts[1:] - ends[:-1] > _MAX_SKIPPED_BYTES)
    )
    rows = []
    with storage.open_random_access(package) as file:
        for start_idx, end_idx in zip(read_boundaries, read_boundaries[1:]):
            base_offset = starts[start_idx]
            data = file.read_at(
                ends[start_idx:end_idx].max() - base_offset, base_offset
            )
            for start, end in zip(
                (starts[start_idx:end_idx] - base_offset).tolist(),
                (ends[start_idx:end_idx] - base_offset).tolist(),
            ):
                with _wrap_archive_errors(f"{package} at byte {base_offset + start}"):
                    record = WarcRecord.parse(data[start:end])
                    payload = record.content if decode else record.payload
                    rows.append(
                        (
                            *map(record.headers.get, _WARC_HEADERS),
                            record.checked_digest(),
                            payload,
                        )
                    )
    yield zip(*rows)
