"""Write pages as WACZ packages: ZIP files containing one WARC file (ZIP_STORED), its index and a manifest."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemerge.llm.archives.records import encode_base32, compress_record
from sitemerge.llm.common import storage
from sitemerge.llm.common.tasks import Columns, freeing_shuffles, map_batches, save
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.files import qualify_path
from sitemerge.runtime.scratch import release_materialized

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_PACKAGE_LIST_FILE = "packages.parquet"
_PACKAGE_SCHEMA = "name string, records long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_URL_PARTS_PATTERN = re.compile(r"(?:[^:/]*://)?([^/?#]*)/?([^#]*)")

# Each package's index is sorted in memory, so roll over to a new package after this many records.
_MAX_RECORDS = 200_000


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    sha1: str
    size: int
    original: int | None
    payload: bytes | None


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to packages in a new ``output_dir``, one WARC record per row.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the smallest page_id become response records and the
    rest become revisit records. Null IDs sort last. A null URL is written as ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Other columns are ignored. ``captured_at`` defaults to now.

    Returns ``list_packages(spark, output_dir)``, which is empty for empty input. A failed task may leave
    behind an orphaned package that is not listed.
    """
    spark = pages.sparkSession
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    output_dir = qualify_path(spark, output_dir)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.sha1(payload).alias("sha1"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    by_digest = hashed_pages.filter(F.col("size") >= min_revisit_bytes).groupBy("sha1")
    duplicates = by_digest.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("rows")
    ).filter("rows > 1")
    canonical_ids = save(duplicates.drop("rows"), "repeated-payloads")
    joined = lookup_join(hashed_pages, canonical_ids, ["sha1"]).withColumn(
        "original", F.expr("nullif(first_id, page_id)")
    )
    records = joined.withColumn(
        "payload", F.expr("if(original IS NULL, payload, NULL)")
    ).select(*_Page._fields)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        page_iter = (
            _Page(*row)
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for first_page in page_iter:
            name = f"{uuid.uuid4().hex}.wacz"
            with storage.create(f"{output_dir}/{name}") as file, zipfile.ZipFile(
                file, "w"
            ) as package:
                record_count = _fill_package(
                    package, chain([first_page], page_iter), capture_time, package_bytes
                )
            yield [name], [record_count]

    with freeing_shuffles(spark):
        map_batches(records, write_partition, _PACKAGE_SCHEMA).write.parquet(
            f"{output_dir}/{_PACKAGE_LIST_FILE}"
        )
    release_materialized(canonical_ids)
    return list_packages(spark, output_dir)


def list_packages(spark: SparkSession, package_dir: str) -> DataFrame:
    """List the packages completed by ``write_packages``, with their path (``package``) and record count (``records``)."""
    packages = spark.read.schema(_PACKAGE_SCHEMA).parquet(
        f"{package_dir}/{_PACKAGE_LIST_FILE}"
    )
    return packages.select(
        F.concat(F.lit(f"{qualify_path(spark, package_dir)}/"), "name").alias(
            "package"
        ),
        "records",
    )


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterable[_Page],
    captured_at: datetime,
    target_bytes: int,
) -> int:
    """Write pages until the size or record limit is reached, and return the number written."""
    warc_date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    cdx_timestamp = captured_at.strftime("%Y%m%d%H%M%S")
    index_lines, size, checksum = [], 0, hashlib.sha256()
    with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
        for page in pages:
            url = _UNSAFE_URL_CHARS.sub(
                lambda match: quote(match[0]), page.url or "about:blank"
            )
            digest = f"sha1:{encode_base32(bytes.fromhex(page.sha1))}"
            record = _build_record(page, url, digest, warc_date)
            location = {
                "offset": size,
                "length": len(record),
                "filename": _ARCHIVE.rpartition("/")[2],
            }
            entry = {
                "url": url,
                "mime": "text/html" if page.original is None else "warc/revisit",
                "status": 200,
            }
            index_lines.append(
                f"{_surt_key(url)} {cdx_timestamp} {json.dumps({**entry, 'digest': digest, **location})}\n"
            )
            archive.write(record)
            checksum.update(record)
            size += len(record)
            if size >= target_bytes or len(index_lines) == _MAX_RECORDS:
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED, compresslevel=1)
    resources = [
        {
            "name": path.rpartition("/")[2],
            "path": path,
            "hash": f"sha256:{hasher.hexdigest()}",
            "bytes": length,
        }
        for path, hasher, length in (
            (_ARCHIVE, checksum, size),
            (_INDEX, hashlib.sha256(index), len(index)),
        )
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": warc_date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _build_record(page: _Page, url: str, digest: str, warc_date: str) -> bytes:
    is_revisit = page.original is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _derive_record_id(page.page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _derive_record_id(page.original, digest) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.size}\r\n\r\n"
    return compress_record(headers, http_headers.encode() + (page.payload or b""))


def _derive_record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _surt_key(url: str) -> str:
    """Return the SURT sort key used by web archive indexes, with the host reversed: ``org,example)/path``.

    Exclamation marks in the host are escaped because index lines starting with one are parsed as metadata.
    """
    host, path_and_query = _URL_PARTS_PATTERN.match(url.lower()).groups()
    return (
        f"{','.join(reversed(host.replace('!', '%21').split('.')))})/{path_and_query}"
    )
