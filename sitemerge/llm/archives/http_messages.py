"""Parse HTTP messages in WARC records and decode their transfer and content encodings (RFC 9110 and 9112).

Some crawlers store the decoded body but keep the original headers. A body is therefore left unchanged
if it does not match its declared encoding or the encoding is unknown.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa

# Guard against decompression bombs: bodies that expand beyond this limit are rejected.
MAX_CONTENT_BYTES = 256 << 20

HEADER_TERMINATOR = b"\r\n\r\n"

_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
# The zlib wbits values to try per encoding. Servers send "deflate" both with and without the zlib wrapper.
_ZLIB_CODINGS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}
_ARROW_CODINGS = {"br": "brotli", "zstd": "zstd"}


def split_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split an HTTP message or WARC record into its start line, headers (keyed by lowercase name) and body."""
    header_block, _, body = data.partition(HEADER_TERMINATOR)
    start_line, *header_lines = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return (
        start_line,
        {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in header_lines)
        },
        body,
    )


@dataclass(frozen=True)
class HttpMessage:
    headers: Mapping[str, str]
    body: bytes

    @property
    def entity(self) -> bytes:
        """The body with its transfer encodings decoded."""
        return self._undo("transfer-encoding", self.body)

    @property
    def content(self) -> bytes:
        """The body with both transfer and content encodings decoded, as in a browser."""
        return self._undo("content-encoding", self.entity)

    def _undo(self, header: str, data: bytes) -> bytes:
        for coding in reversed(
            self.headers.get(header, "").lower().replace(",", " ").split()
        ):
            data = (
                _decode_chunked(data)
                if coding == "chunked"
                else _decompress(data, coding)
            )
        return data


def _decode_chunked(data: bytes) -> bytes:
    """Decode a chunked body. For a truncated download, return the data received so far."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(data, position):
        end = min(chunk_header.end() + int(chunk_header[1], 16), len(data))
        chunks.append(data[chunk_header.end() : end])
        position = end + 2 if chunks[-1] else len(data)
    is_chunked = chunks and b"\n" not in data[position:]
    return b"".join(chunks) if is_chunked else data


def _decompress(data: bytes, coding: str) -> bytes:
    for window_bits in _ZLIB_CODINGS.get(coding, ()):
        with suppress(zlib.error):
            return _enforce_size_limit(
                zlib.decompressobj(window_bits).decompress(data, MAX_CONTENT_BYTES + 1)
            )
    if coding in _ARROW_CODINGS:
        with suppress(OSError), pa.input_stream(
            pa.py_buffer(data), _ARROW_CODINGS[coding]
        ) as stream:
            return _enforce_size_limit(stream.read(MAX_CONTENT_BYTES + 1))
    return data


def _enforce_size_limit(content: bytes) -> bytes:
    if len(content) > MAX_CONTENT_BYTES:
        raise ValueError(f"the body expands to more than {MAX_CONTENT_BYTES} bytes")
    return content
