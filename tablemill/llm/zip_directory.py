"""Locate the members of a ZIP or ZIP64 file from its central directory and local headers using small range reads."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_MAX_COMMENT = 0xFFFF
_ZIP64_EXTRA, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800


class _Structure(NamedTuple):
    """A ZIP structure's signature and the ``struct`` format that extracts the fields this module needs."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(
                f"the ZIP structure {self.signature!r} is missing or cut off"
            )
        return struct.unpack_from(self.layout, data, offset)


_END_RECORD = _Structure(b"PK\x05\x06", "<4x H 4x H I I H")
_ZIP64_LOCATOR = _Structure(b"PK\x06\x07", "<4x 4x Q 4x")
_ZIP64_END_RECORD = _Structure(b"PK\x06\x06", "<4x 12x I 12x Q Q Q")
_CENTRAL_HEADER = _Structure(b"PK\x01\x02", "<4x 4x H H 8x I I H H H 8x I")
_LOCAL_HEADER = _Structure(b"PK\x03\x04", "<4x 22x H H")


class Member(NamedTuple):
    """A ZIP member, with its compression ``method`` and the byte ``offset`` and ``size`` of its compressed data."""

    name: str
    method: int
    offset: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members of a ZIP file. Raise ``ValueError`` for truncated, encrypted or multi-disk archives."""
    entry_count, directory_size, directory_offset = _find_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    offset = 0
    for _ in range(entry_count):
        flags, method, size, uncompressed_size, *field_lengths, header_offset = (
            _CENTRAL_HEADER.unpack(directory, offset)
        )
        name_start = offset + _CENTRAL_HEADER.size
        extra_start = name_start + field_lengths[0]
        offset = name_start + sum(field_lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + field_lengths[1]]
        _, size, header_offset = _resolve_zip64_values(
            (uncompressed_size, size, header_offset), extra
        )

        # The local header repeats the name and has its own extra fields, so it must be read to find the data offset.
        name_and_extra_size = sum(
            _LOCAL_HEADER.unpack(file.read_at(_LOCAL_HEADER.size, header_offset))
        )
        yield Member(
            name, method, header_offset + _LOCAL_HEADER.size + name_and_extra_size, size
        )


def _find_directory(file: pa.NativeFile) -> list[int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END_RECORD.size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    end_record_offset = _find_end_record(tail)
    disk_number, *directory_info, _ = _END_RECORD.unpack(tail, end_record_offset)
    locator_offset = end_record_offset - _ZIP64_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(
        _ZIP64_LOCATOR.signature, locator_offset
    ):
        (zip64_end_offset,) = _ZIP64_LOCATOR.unpack(tail, locator_offset)
        disk_number, *directory_info = _ZIP64_END_RECORD.unpack(
            file.read_at(_ZIP64_END_RECORD.size, zip64_end_offset)
        )
    if disk_number:
        raise ValueError("the ZIP file is split over several disks")
    return directory_info


def _find_end_record(tail: bytes) -> int:
    """Return the offset of the end of central directory (EOCD) record within ``tail``.

    The signature can also appear in the archive comment, so a match is valid only if its comment ends at EOF.
    """
    offset = len(tail)
    while (offset := tail.rfind(_END_RECORD.signature, 0, offset)) >= 0:
        comment_size = len(tail) - offset - _END_RECORD.size
        if comment_size >= 0 and _END_RECORD.unpack(tail, offset)[-1] == comment_size:
            return offset
    raise ValueError("there is no end of a ZIP directory")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace each value that overflowed 32 bits with the next one from the ZIP64 extra field."""
    zip64_values, offset = [], 0
    while offset + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_EXTRA:
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, offset + 4))
        offset += 4 + size
    if values.count(_SEE_ZIP64) > len(zip64_values):
        raise ValueError("a ZIP64 extra field is missing")
    return [zip64_values.pop(0) if value == _SEE_ZIP64 else value for value in values]
