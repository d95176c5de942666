"""List the members of a ZIP or ZIP64 file with a few range reads, and stream a member without extracting it."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 2**20
MAX_COMMENT_BYTES = 2**16 - 1
# The sentinel for a 32-bit field whose actual value is in the ZIP64 extra field, and that extra field's header id.
SEE_ZIP64, ZIP64_EXTRA = 2**32 - 1, 1
ENCRYPTED_FLAG, UTF8_FLAG = 1, 1 << 11


class CorruptArchiveError(ValueError):
    """Raised when a package is truncated, corrupt or not in the expected format."""


class RecordLayout(NamedTuple):
    """The signature and binary field layout of a ZIP record type. Unused fields are skipped."""

    signature: bytes
    fields: struct.Struct

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.fields.size
        ):
            raise CorruptArchiveError(
                f"a ZIP record with the signature {self.signature!r} is missing"
            )
        return self.fields.unpack_from(data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.fields.size, offset))


# Central directory size and offset, and comment length.
END_OF_CENTRAL_DIR = RecordLayout(b"PK\5\6", struct.Struct("<12xIIH"))
# Offset of the ZIP64 end of central directory record.
ZIP64_LOCATOR = RecordLayout(b"PK\6\7", struct.Struct("<8xQ4x"))
# Central directory size and offset.
ZIP64_END_OF_CENTRAL_DIR = RecordLayout(b"PK\6\6", struct.Struct("<40xQQ"))
# Flags, method, CRC, compressed and uncompressed sizes, name/extra/comment lengths, and local header offset.
CENTRAL_DIR_ENTRY = RecordLayout(b"PK\1\2", struct.Struct("<8xHH4xIIIHHH8xI"))
# Name and extra field lengths, which may differ from those in the central directory entry.
LOCAL_HEADER = RecordLayout(b"PK\3\4", struct.Struct("<26xHH"))


class Member(NamedTuple):
    """A ZIP member whose data begins at byte offset ``start`` in the package."""

    name: str
    method: int
    crc: int
    start: int
    packed_size: int


def read_members(file: pa.NativeFile) -> list[Member]:
    """Return the members listed in the central directory."""
    directory = file.read_at(*_find_central_directory(file))
    members = []
    offset = 0
    while offset < len(directory):
        entry = CENTRAL_DIR_ENTRY.unpack(directory, offset)
        (
            flags,
            method,
            crc,
            packed_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_pos,
        ) = entry
        name_end = offset + CENTRAL_DIR_ENTRY.fields.size + name_len
        name = directory[name_end - name_len : name_end].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"{name} is encrypted")
        zip32, zip64 = (size, packed_size, header_pos), _parse_zip64_extra(
            directory[name_end : name_end + extra_len]
        )
        _, packed_size, header_pos = (
            next(zip64, value) if value == SEE_ZIP64 else value for value in zip32
        )
        start = (
            header_pos
            + LOCAL_HEADER.fields.size
            + sum(LOCAL_HEADER.read(file, header_pos))
        )
        members.append(Member(name, method, crc, start, packed_size))
        offset = name_end + extra_len + comment_len
    return members


def read_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's lines, decompressing ZIP deflate if used and then gzip if the name ends in ``.gz``."""
    chunks = _read_member_chunks(file, member)
    partial_line = b""
    for chunk in (
        _inflate(chunks, 16 + zlib.MAX_WBITS) if member.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory.

    The end of central directory (EOCD) record may be followed by a comment that itself looks like an EOCD record.
    """
    tail_len = min(
        file.size(),
        ZIP64_LOCATOR.fields.size + END_OF_CENTRAL_DIR.fields.size + MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_len, file.size() - tail_len)
    eocd_pos = max(
        len(tail) - END_OF_CENTRAL_DIR.fields.size + len(END_OF_CENTRAL_DIR.signature),
        0,
    )
    while (eocd_pos := tail.rfind(END_OF_CENTRAL_DIR.signature, 0, eocd_pos)) >= 0:
        size, offset, comment_len = END_OF_CENTRAL_DIR.unpack(tail, eocd_pos)
        if eocd_pos + END_OF_CENTRAL_DIR.fields.size + comment_len == len(tail):
            locator_pos = eocd_pos - ZIP64_LOCATOR.fields.size
            if locator_pos >= 0 and tail.startswith(
                ZIP64_LOCATOR.signature, locator_pos
            ):
                return ZIP64_END_OF_CENTRAL_DIR.read(
                    file, *ZIP64_LOCATOR.unpack(tail, locator_pos)
                )
            return size, offset
    raise CorruptArchiveError("the end of the ZIP directory is missing")


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]


def _read_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(f"{member.name} is neither stored nor deflated")
    end, crc = member.start + member.packed_size, 0
    raw_chunks = (
        file.read_at(min(CHUNK_BYTES, end - pos), pos)
        for pos in range(member.start, end, CHUNK_BYTES)
    )
    for chunk in (
        raw_chunks if member.method == STORED else _inflate(raw_chunks, -zlib.MAX_WBITS)
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise CorruptArchiveError(f"{member.name} does not have its checksum")


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
