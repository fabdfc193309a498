"""Parse and serialize WARC 1.1 records (ISO 28500), uncompressed or with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 4 << 10
_VERSION_LINE = re.compile(rb"WARC/1\.[0-9]\r\n")
_FIELD_LINES = re.compile(rb"(?:(?:[ \t]|[^\s:]+:)[^\r\n]*\r\n)*")


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, the content block and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    end: int

    def payload(self) -> bytes:
        """Return the content block with any HTTP header removed."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def base32_sha1(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, as a gzip member if ``gzip_level`` is given. Fields set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, BLANK_LINE, block, BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def _is_truncated_header(data: bytes) -> bool:
    """Return whether ``data`` ends partway through an otherwise well-formed header."""
    version = _VERSION_LINE.match(data)
    return (
        bool(version)
        and data.find(b"\n", _FIELD_LINES.match(data, version.end()).end()) < 0
    )


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Return ``(fields, block_start, block_end)``, or None unless ``data`` starts with a complete, valid header."""
    if not (version := _VERSION_LINE.match(data)):
        return None
    header_size = _FIELD_LINES.match(data, version.end()).end() - len(b"\r\n")
    if not data.startswith(BLANK_LINE, header_size):
        return None
    unfolded = (
        data[:header_size]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        return None
    return (
        fields,
        header_size + len(BLANK_LINE),
        header_size + len(BLANK_LINE) + int(length),
    )


class ArchiveRange:
    """A byte range of an archive, buffered in memory. Records extending past it are read from the file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._held = file.read_at(min(end + _READ_BYTES, self._size) - start, start)

    def magic_offsets(self) -> Iterator[int]:
        """Yield each offset in the range where the magic bytes indicate a possible record start."""
        magic = _GZIP_MAGIC if self._is_gzip else _PLAIN_MAGIC
        pos = -1
        while 0 <= (pos := self._held.find(magic, pos + 1)) < self._end - self._start:
            yield self._start + pos

    def record_at(self, offset: int, with_block: bool = True) -> Record | None:
        """Parse the record at ``offset``, or return None if no well-formed record starts there."""
        return (
            self._gzip_record(offset, with_block)
            if self._is_gzip
            else self._plain_record(offset, with_block)
        )

    def _read(self, offset: int, length: int) -> bytes:
        pos = offset - self._start
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        return (
            self._held[pos : pos + length]
            if pos + length <= len(self._held)
            else self._file.read_at(length, offset)
        )

    def _plain_record(self, offset: int, with_block: bool) -> Record | None:
        data = self._read(offset, _READ_BYTES)
        while _is_truncated_header(data) and offset + len(data) < self._size:
            data = self._read(offset, 4 * len(data))
        if (header := _parse_header(data)) is None:
            return None
        fields, block_start, block_end = header
        if self._read(offset + block_end, len(BLANK_LINE)) != BLANK_LINE:
            return None
        block = (
            self._read(offset + block_start, block_end - block_start)
            if with_block
            else b""
        )
        return Record(fields, block, offset + block_end + len(BLANK_LINE))

    def _gzip_record(self, offset: int, with_block: bool) -> Record | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        size = 0
        should_buffer = True
        while not decompressor.eof:
            if not (compressed := self._read(offset, _READ_BYTES)):
                return None
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                return None
            offset = offset + len(compressed)
            size = size + len(chunk)
            if should_buffer:
                chunks.append(chunk)
                should_buffer = with_block or BLANK_LINE not in b"".join(chunks[-2:])
        content = b"".join(chunks)
        header = _parse_header(content)
        if header is None or header[2] + len(BLANK_LINE) != size:
            return None
        fields, block_start, block_end = header
        return Record(
            fields,
            content[block_start:block_end] if with_block else b"",
            offset - len(decompressor.unused_data),
        )
