"""Parse and serialise individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from sitemerge.llm.archives.http_messages import (
    HEADER_TERMINATOR,
    HttpMessage,
    split_message,
)

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b"


class CorruptArchiveError(ValueError):
    """Raised when a package, index or record is malformed or fails a length or digest check."""


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


@dataclass(frozen=True)
class WarcRecord:
    headers: Mapping[str, str]
    """WARC headers, keyed by lowercase name."""
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> WarcRecord:
        """Parse a single record, either uncompressed or a gzip member."""
        version, headers, body = split_message(
            zlib.decompress(data, GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
        )
        content_length = headers.get("content-length", "")
        if (
            not version.startswith("WARC/")
            or not content_length.isdecimal()
            or int(content_length) > len(body)
        ):
            raise CorruptArchiveError("no whole WARC record")
        return cls(headers, body[: int(content_length)])

    @property
    def is_revisit(self) -> bool:
        return self.headers.get("warc-type") == "revisit"

    @cached_property
    def _message(self) -> HttpMessage:
        """The block parsed as an HTTP message. A non-HTTP block is treated as a message with no headers."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return (
            HttpMessage(*split_message(self.block)[1:])
            if is_http
            else HttpMessage({}, self.block)
        )

    @property
    def payload(self) -> bytes | None:
        """The block with any HTTP headers stripped, or None for a revisit."""
        return None if self.is_revisit else self._message.body

    @property
    def content(self) -> bytes | None:
        """The dechunked and decompressed payload."""
        return None if self.is_revisit else self._message.content

    def checked_digest(self) -> str | None:
        """Return the payload's base32 SHA-1, verified against the declared digest, if any.

        A revisit returns its declared digest. Writers may hash before or after dechunking, so either is accepted.
        """
        algorithm, _, declared_digest = (
            self.headers.get("warc-payload-digest", "").upper().partition(":")
        )
        declared_digest = (
            declared_digest
            if algorithm == "SHA1" and len(declared_digest) == 32
            else None
        )
        if self.is_revisit:
            return declared_digest
        computed_digest = encode_base32(hashlib.sha1(self.payload).digest())
        if declared_digest not in (
            None,
            computed_digest,
        ) and declared_digest != encode_base32(
            hashlib.sha1(self._message.entity).digest()
        ):
            raise CorruptArchiveError("the payload does not have its declared digest")
        return declared_digest or computed_digest


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a standalone gzip member to allow random access. Headers set to None are omitted."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_block = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode()
    return zlib.compress(
        b"".join([header_block, HEADER_TERMINATOR, block, HEADER_TERMINATOR]),
        zlib.Z_BEST_SPEED,
        GZIP_WBITS,
    )
