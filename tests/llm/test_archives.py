"""Tests for web archives: lossless round trips, third-party packages and corrupt packages. All pages are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zipfile
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from sitemerge.llm.archives import (
    http_messages,
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from sitemerge.llm.archives.http_messages import HttpMessage
from sitemerge.llm.archives.records import CorruptArchiveError
from sitemerge.llm.archives.zip_directory import ZipDirectory
from tests.llm.support import table
from tests.support import assert_rows_equal

SCHEMA = "page_id long, url string, html string"
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_packages_df(spark, *paths):
    return spark.createDataFrame(
        [(str(path),) for path in paths], "package string"
    ).coalesce(1)


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    expected = [
        (5, "http://a.example/1", "<p>Größe 😀</p>", None),
        (9, "http://a.example/2", "<p>Größe 😀</p>", 5),
        (None, "http://a.example/3", "<p>Größe 😀</p>", 5),
        (None, "", "no id", None),
        (2, None, None, None),
        (3, "http://a.example/\r\nWARC-Type: x", "", 2),
        (4, "http://b.example/é", EMBEDDED_WARC_HEADER, None),
        (4, "http://b.example/é", EMBEDDED_WARC_HEADER, None),
        (-7, "http://b.example/long", "".join(map(str, range(600_000))), None),
    ]
    packages_df = write_packages(
        table(spark, [row[:3] for row in expected], SCHEMA), str(tmp_path / "a b")
    )
    records_df = resolve_revisits(read_records(read_index(packages_df)))
    assert_rows_equal(
        records_df.select(
            "page_id",
            "record_type",
            "refers_to",
            "payload",
            "payload_bytes",
            "payload_digest",
        ),
        [
            (
                page_id,
                "revisit" if ref_id else "response",
                ref_id,
                None if ref_id else data,
                len(data),
                digest(html),
            )
            for page_id, _, html, ref_id in expected
            for data in [(html or "").encode()]
        ],
    )


def test_arbitrary_urls_yield_one_correct_record_per_page(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        *"!!!.)/:?#%{} \t\r\n\0\x1c\x85\N{LINE SEPARATOR}\N{NO-BREAK SPACE}aİ😀",
        "http://",
        "!meta",
    ]
    urls = [
        "!not a url",
        "http://a.!b/",
        *("".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(3000)),
    ]
    rows = [(page_id, url, str(page_id % 1000)) for page_id, url in enumerate(urls)]
    packages_df = write_packages(table(spark, rows, SCHEMA), str(tmp_path))
    assert all(row.package.startswith("file:/") for row in packages_df.collect())
    records_df = resolve_revisits(read_records(read_index(packages_df)))
    expected = [
        (page_id, len(html), page_id % 1000 if page_id >= 1000 else None)
        for page_id, _, html in rows
    ]
    assert_rows_equal(
        records_df.select("page_id", "payload_bytes", "refers_to"), expected
    )


def test_incomplete_index_raises_with_package_name(spark, tmp_path):
    write_third_party_package(tmp_path / "short.wacz", RESOURCE_RECORD.encode())
    with pytest.raises(
        PythonException, match="short.wacz: the index lists 1 of 2 records"
    ):
        read_index(
            make_packages_df(spark, tmp_path / "short.wacz").selectExpr(
                "*", "2L AS records"
            )
        ).collect()


def test_packages_roll_over_as_valid_zip_files_and_support_partial_reads(
    spark, tmp_path
):
    rows = [
        (n, f"http://a.example/{n}", "small" if n % 3 else "the same large page")
        for n in range(300)
    ]
    packages_df = write_packages(
        table(spark, rows, SCHEMA),
        str(tmp_path),
        min_revisit_bytes=6,
        package_bytes=20_000,
    )
    contents = []
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            contents.append(gzip.decompress(package.read("archive/data.warc.gz")))
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
    assert len(contents) == packages_df.count() > 3
    assert [
        b"".join(contents).count(b"WARC-Type: " + kind)
        for kind in (b"response", b"revisit")
    ] == [201, 99]
    filtered_df = read_records(
        read_index(packages_df).filter("url LIKE '%/2_'"), range_bytes=1000
    )
    assert_rows_equal(
        filtered_df.select("page_id", "url"), [row[:2] for row in rows[20:30]]
    )


def write_third_party_package(path, record, method=zipfile.ZIP_STORED):
    line = "!example,a)/ 2020 " + json.dumps(
        {"filename": "x.warc", "offset": "3", "length": str(len(record))}
    )
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("pages/pages.jsonl", "{}" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("archive/x.warc", b"pad" + record, method)
        package.writestr(
            "indexes/index.cdx.gz",
            gzip.compress(b"!meta 0 {}\n") + gzip.compress(line.encode()),
        )
        package.comment = b"a comment that holds the end signature PK\x05\x06" + bytes(
            30
        )


RESOURCE_RECORD = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:{digest('hi')}\r\nContent-Length: 2\r\n\r\nhi"


def test_reads_third_party_zip64_package(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
    write_third_party_package(tmp_path / "other.wacz", RESOURCE_RECORD.encode())
    assert b"PK\x06\x06" in (tmp_path / "other.wacz").read_bytes()
    records_df = read_records(
        read_index(make_packages_df(spark, tmp_path / "other.wacz"))
    )
    assert_rows_equal(
        records_df.select("record_type", "page_id", "payload"),
        [("resource", None, b"hi")],
    )


PAGE = "<p>Größe</p>\r\n0\r\n\r\n".encode() * 40

COMPRESSED_PAGES = {
    "gzip": gzip.compress(PAGE),
    "deflate": zlib.compress(PAGE),
    "Deflate": zlib.compress(PAGE, wbits=-15),
    "br": pa.compress(PAGE, "brotli", asbytes=True),
    "zstd": pa.compress(PAGE, "zstd", asbytes=True),
    "deflate, gzip": gzip.compress(zlib.compress(PAGE)),
}


def encode_chunked(data, chunk_size=26):
    chunks = [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]
    return (
        b"".join(b"%X;a=b\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\nTrailer: x\r\n\r\n"
    )


@pytest.mark.parametrize("coding", COMPRESSED_PAGES)
def test_decodes_body_unless_already_decoded_by_crawler(coding):
    headers = {"transfer-encoding": "chunked", "content-encoding": coding}
    for body in (
        encode_chunked(COMPRESSED_PAGES[coding]),
        COMPRESSED_PAGES[coding],
        PAGE,
    ):
        assert HttpMessage(headers, body).content == PAGE
    assert HttpMessage(headers, encode_chunked(b"")).content == b""


def test_truncated_chunked_body_returns_partial_content():
    body = encode_chunked(PAGE)
    prefixes = [
        HttpMessage({"transfer-encoding": "chunked"}, body[:end]).content
        for end in range(8, len(body))
    ]
    assert (
        all(map(PAGE.startswith, prefixes))
        and prefixes == sorted(prefixes)
        and prefixes[-1] == PAGE
    )


@pytest.mark.parametrize("coding", COMPRESSED_PAGES)
def test_rejects_body_exceeding_decompressed_size_limit(monkeypatch, coding):
    monkeypatch.setattr(http_messages, "MAX_CONTENT_BYTES", len(PAGE) - 1)
    with pytest.raises(ValueError, match="expands"):
        assert HttpMessage(
            {"content-encoding": coding}, COMPRESSED_PAGES[coding]
        ).content


def test_reads_crawled_response_raw_or_decoded(spark, tmp_path):
    entity = COMPRESSED_PAGES["gzip"]
    body = encode_chunked(entity)
    checksum = base64.b32encode(hashlib.sha1(entity).digest())
    block = (
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
        + body
    )
    header = b"WARC/1.1\r\nContent-Type: application/http\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
    write_third_party_package(
        tmp_path / "crawl.wacz", header % (checksum, len(block)) + block
    )
    index_df = read_index(make_packages_df(spark, tmp_path / "crawl.wacz"))
    for decode, payload in ((False, body), (True, PAGE)):
        assert_rows_equal(
            read_records(index_df, decode=decode)["payload", "payload_digest"],
            [(payload, checksum.decode())],
        )


def test_locates_zip_members_beyond_4_gib_offset(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away" * 10**6, zipfile.ZIP_DEFLATED)
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        directory = ZipDirectory(file)
        assert directory.members["far"].header_offset == 5 << 30
        assert b"".join(directory.content(directory.members["far"])) == b"away" * 10**6


@pytest.mark.parametrize(
    "record, method, complaint",
    [
        (
            RESOURCE_RECORD.replace("\nhi", "\nho"),
            zipfile.ZIP_STORED,
            "declared digest",
        ),
        (RESOURCE_RECORD[:-1], zipfile.ZIP_STORED, "no whole WARC record"),
        (RESOURCE_RECORD, zipfile.ZIP_DEFLATED, "compressed as a whole"),
    ],
)
def test_corrupt_package_raises_with_package_name(
    spark, tmp_path, record, method, complaint
):
    write_third_party_package(tmp_path / "bad.wacz", record.encode(), method)
    with pytest.raises(PythonException, match=f"bad.wacz.*{complaint}"):
        read_records(
            read_index(make_packages_df(spark, tmp_path / "bad.wacz"))
        ).collect()


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"no zip file at all" * 9])
def test_rejects_file_without_zip_end_record(content):
    with pytest.raises(CorruptArchiveError, match="no ZIP end record"):
        ZipDirectory(pa.BufferReader(content))


def test_empty_input_round_trips_to_no_records(spark, tmp_path):
    packages_df = write_packages(table(spark, [], SCHEMA), str(tmp_path))
    assert resolve_revisits(read_records(read_index(packages_df))).collect() == []
