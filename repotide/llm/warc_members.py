"""Encode WARC records as gzip members and find record boundaries from any offset in an archive."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

from repotide.plans.shipping import ships_with_tasks

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
# Maximum size of a stored (uncompressed) deflate block. An archive nested in a payload can
# therefore look like a valid record chain for at most this many bytes.
_MAX_STORED_BYTES = 65_535
_BUFFER_BYTES = 1 << 20
_CHUNK_BYTES = 8 << 10


class Member(NamedTuple):
    """A WARC record and the byte offsets of its gzip member. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


@ships_with_tasks
def encode_record(headers: Mapping[str, str], block: bytes, level: int = 6) -> bytes:
    """Encode a WARC record as a standalone gzip member."""
    fields = {**headers, "Content-Length": len(block)}
    record = encode_head("WARC/1.1", fields) + block + _BLANK_LINE
    return zlib.compress(record, level, _GZIP_WBITS)


def encode_head(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header section, including the terminating blank line."""
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def split_head(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


class ArchiveScanner:
    """Reads the records that start in a byte range of an open archive."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def members(self, start: int, stop: int) -> Iterator[Member]:
        """Yield the records that start in the byte range; the last may extend well past `stop`.

        Raises `ValueError` on corrupt data. This includes corruption just past the range, which
        would make the next range's reader skip the records before it as false positives.
        """
        position = (
            next(filter(self._begins_chain, self._magic(start, stop)), None)
            if start
            else 0
        )
        if position is None:
            return
        while position < stop and (member := self._member(position)):
            yield member
            position = member.end
        if not self._begins_chain(position):
            raise ValueError(
                f"{self._name} is damaged at or shortly after byte {position}"
            )

    def _magic(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _CHUNK_BYTES):
            data = self._read(
                chunk_start, min(_CHUNK_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1
            )
            offset = data.find(GZIP_MAGIC)
            while offset >= 0:
                yield chunk_start + offset
                offset = data.find(GZIP_MAGIC, offset + 1)

    def _begins_chain(self, start: int) -> bool:
        """Check that valid records run from `start` to EOF, or too far to be a nested archive."""
        position = start
        while position < self._size and position - start <= _MAX_STORED_BYTES:
            member = self._member(position)
            if member is None:
                return False
            position = member.end
        return True

    def _member(self, start: int) -> Member | None:
        """Decode the record at `start`, or return None if its checksum or WARC format is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        record = bytearray()
        position = start
        while not decompressor.eof:
            data = self._read(position, _CHUNK_BYTES)
            position += len(data)
            try:
                record += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION_PREFIX.startswith(
                record[: len(_VERSION_PREFIX)]
            ):
                return None
        headers, body = split_head(bytes(record))
        length = headers.get("content-length", "")
        if "warc-type" not in headers or not length.isdecimal():
            return None
        if body[int(length) :] != _BLANK_LINE:
            return None
        return Member(
            start,
            position - len(decompressor.unused_data),
            headers,
            body[: int(length)],
        )

    def _read(self, start: int, size: int) -> bytes:
        stop = min(start + size, self._size)
        if start < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_BUFFER_BYTES, start),
                start,
            )
        return self._buffer[start - self._buffer_start : stop - self._buffer_start]
