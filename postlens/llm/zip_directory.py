"""Locate the members of a ZIP or ZIP64 file through its central directory, using a few range reads."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format of each ZIP record type. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", "<4x8xIIH"
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<4x4xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<4x36xQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4x4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<4x22xHH"
_ZIP64_EXTRA, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**18


class ZipMember(NamedTuple):
    """A central directory entry; `size` is the compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members of a ZIP file. Raise `ValueError` if it is corrupt or encrypted."""
    directory = _read_checked(file, *_find_directory(file))
    members = []
    pos = 0
    while pos < len(directory):
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = _fields(_CENTRAL_HEADER, directory, pos)
        name_start = pos + _record_size(_CENTRAL_HEADER)
        extra_start = name_start + name_size
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        _, size, offset = _apply_zip64_extra(
            [uncompressed_size, size, offset],
            directory[extra_start : extra_start + extra_size],
        )
        members.append(ZipMember(name, method, size, offset))
        pos = extra_start + extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its directory entry."""
    header = _read_checked(file, _record_size(_LOCAL_HEADER), member.header_offset)
    return member.header_offset + len(header) + sum(_fields(_LOCAL_HEADER, header))


def iter_member_chunks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    start = data_offset(file, member)
    offsets = range(0, member.size, _CHUNK_BYTES)
    chunks = (
        _read_checked(file, min(_CHUNK_BYTES, member.size - offset), start + offset)
        for offset in offsets
    )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated zlib streams. Raise `ValueError` if the last one is truncated."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if not decompressor or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ValueError("a compressed member is cut off")


def _read_checked(file: pa.NativeFile, size: int, offset: int) -> bytes:
    """Read a byte range. Sizes and offsets come from the file itself, so check bounds before allocating."""
    if offset + size > file.size():
        raise ValueError("the ZIP directory points beyond the end of the file")
    return file.read_at(size, offset)


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_size = min(
        file.size(),
        _record_size(_ZIP64_EOCD_LOCATOR) + _record_size(_EOCD) + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_pos = tail.rfind(
        _EOCD[0], 0, max(len(tail) - _record_size(_EOCD) + len(_EOCD[0]), 0)
    )
    # The signature may also occur in the comment, so look for the record whose comment ends exactly at EOF.
    while eocd_pos >= 0 and eocd_pos + _record_size(_EOCD) + _fields(
        _EOCD, tail, eocd_pos
    )[2] != len(tail):
        eocd_pos = tail.rfind(_EOCD[0], 0, eocd_pos)
    if eocd_pos < 0:
        raise ValueError("there is no end of a ZIP directory")
    locator_pos = eocd_pos - _record_size(_ZIP64_EOCD_LOCATOR)
    if locator_pos >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR[0], locator_pos):
        return _fields(
            _ZIP64_EOCD,
            _read_checked(
                file,
                _record_size(_ZIP64_EOCD),
                *_fields(_ZIP64_EOCD_LOCATOR, tail, locator_pos),
            ),
        )
    return _fields(_EOCD, tail, eocd_pos)[:2]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those in the ZIP64 extra field, which stores only those values."""
    pos = 0
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            if len(extra[pos + 4 : pos + 4 + size]) < 8 * values.count(_SEE_ZIP64):
                raise ValueError("a ZIP64 extra field is cut off")
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + size
    return values


def _fields(
    record_type: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, struct_format = record_type
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        record_type
    ):
        raise ValueError(f"a ZIP record {signature!r} is missing or cut off")
    return struct.unpack_from(struct_format, data, offset)


def _record_size(record_type: tuple[bytes, str]) -> int:
    return struct.calcsize(record_type[1])
