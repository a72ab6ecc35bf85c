"""Locate ZIP members with a few range reads, using the record layouts in the ZIP specification (APPNOTE)."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

from sitemerge.llm.archives.records import CorruptArchiveError

STORED, DEFLATED = 0, 8

_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_ID = 1
_ENCRYPTED_FLAG = 1
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class _StructLayout:
    """The signature of a ZIP record and the layout of the fields this module reads."""

    signature: bytes
    fields: struct.Struct

    def read(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.fields.size
        ):
            raise CorruptArchiveError(f"expected the ZIP structure {self.signature!r}")
        return self.fields.unpack_from(data, offset)


# Directory size, directory offset, comment length.
_END_OF_CENTRAL_DIR = _StructLayout(b"PK\x05\x06", struct.Struct("<12xIIH"))
# Offset of the ZIP64 end of central directory record.
_ZIP64_LOCATOR = _StructLayout(b"PK\x06\x07", struct.Struct("<8xQ4x"))
# Directory size, directory offset.
_ZIP64_END_OF_CENTRAL_DIR = _StructLayout(b"PK\x06\x06", struct.Struct("<40xQQ"))
# Flags, method, compressed size, uncompressed size, name/extra field/comment lengths, local header offset.
_CENTRAL_DIR_ENTRY = _StructLayout(b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI"))
# Name length, extra field length.
_LOCAL_HEADER = _StructLayout(b"PK\x03\x04", struct.Struct("<26xHH"))


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    stored_size: int
    header_offset: int


class ZipDirectory:
    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        size, offset = self._locate()
        self.members = {
            member.name: member for member in _parse_entries(file.read_at(size, offset))
        }

    def _locate(self) -> tuple[int, int]:
        """Read the directory's size and offset from the end of central directory (EOCD) record or its ZIP64 form."""
        tail_length = min(
            self._file.size(),
            _ZIP64_LOCATOR.fields.size
            + _END_OF_CENTRAL_DIR.fields.size
            + _MAX_COMMENT_BYTES,
        )
        tail = self._file.read_at(tail_length, self._file.size() - tail_length)
        eocd_pos = max(tail_length - _END_OF_CENTRAL_DIR.fields.size + 1, 0)
        # The signature can also appear in the archive comment. The real record's comment ends exactly at EOF.
        while (
            eocd_pos := tail.rfind(
                _END_OF_CENTRAL_DIR.signature,
                0,
                eocd_pos + len(_END_OF_CENTRAL_DIR.signature) - 1,
            )
        ) >= 0:
            size, offset, comment_length = _END_OF_CENTRAL_DIR.read(tail, eocd_pos)
            if (
                eocd_pos + _END_OF_CENTRAL_DIR.fields.size + comment_length
                == tail_length
            ):
                locator_pos = eocd_pos - _ZIP64_LOCATOR.fields.size
                if locator_pos < 0 or not tail.startswith(
                    _ZIP64_LOCATOR.signature, locator_pos
                ):
                    return size, offset
                return self._read(
                    _ZIP64_END_OF_CENTRAL_DIR, *_ZIP64_LOCATOR.read(tail, locator_pos)
                )
        raise CorruptArchiveError("no ZIP end record; the file may be cut off")

    def _read(self, layout: _StructLayout, offset: int) -> tuple:
        return layout.read(self._file.read_at(layout.fields.size, offset))

    def data_offset(self, member: ZipMember) -> int:
        """Return the offset of a member's data.

        Reads the local header, because its extra field length can differ from the central directory's.
        """
        return (
            member.header_offset
            + _LOCAL_HEADER.fields.size
            + sum(self._read(_LOCAL_HEADER, member.header_offset))
        )

    def content(self, member: ZipMember) -> Iterator[bytes]:
        """Stream a member's uncompressed content in chunks."""
        if member.method not in (STORED, DEFLATED):
            raise CorruptArchiveError(
                f"{member.name} has the unsupported compression method {member.method}"
            )
        start = self.data_offset(member)
        size = member.stored_size
        chunks = (
            self._file.read_at(min(_READ_BUFFER_BYTES, size - pos), start + pos)
            for pos in range(0, size, _READ_BUFFER_BYTES)
        )
        return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated deflate or gzip streams, yielding chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _READ_BUFFER_BYTES)
            chunk, decompressor = (
                (decompressor.unused_data, None)
                if decompressor.eof
                else (decompressor.unconsumed_tail, decompressor)
            )
    if decompressor:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptArchiveError("a compressed member is cut off")


def _parse_entries(directory: bytes) -> Iterator[ZipMember]:
    pos = 0
    while pos < len(directory):
        (
            flags,
            method,
            stored_size,
            size,
            name_length,
            extra_length,
            comment_length,
            offset,
        ) = _CENTRAL_DIR_ENTRY.read(directory, pos)
        extra_start = pos + _CENTRAL_DIR_ENTRY.fields.size + name_length
        name = directory[extra_start - name_length : extra_start].decode(
            errors="replace"
        )
        if flags & _ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, stored_size, offset = _apply_zip64_extra(
            (size, stored_size, offset),
            directory[extra_start : extra_start + extra_length],
        )
        yield ZipMember(name, method, stored_size, offset)
        pos = extra_start + extra_length + comment_length


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace values that overflowed 32 bits. The ZIP64 extra field stores only those values, in the same order."""
    while _ZIP64_SENTINEL in values and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        extra = extra[4 + length :]
    return values
