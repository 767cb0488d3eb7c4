"""Read individual WARC records (ISO 28500) by offset from an uncompressed or gzipped file."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_PLAIN_MAGIC = rb"WARC/1\.[01]\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Matches the version line and all complete header lines that follow it.
_HEADER_PATTERN = re.compile(_PLAIN_MAGIC + rb"((?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*)")
_READ_AHEAD_BYTES = 4096


class Record(NamedTuple):
    """Header fields by lowercase name, the content block if read, and the next record's offset."""

    fields: dict[str, str]
    block: bytes | None
    successor: int

    def payload(self) -> bytes:
        """Return the content block with any HTTP header stripped."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        header_end = re.search(rb"\r?\n\r?\n", self.block)
        return self.block[header_end.end() :] if header_end else b""


class Split:
    """The byte range [`start`, `end`) of an open file. Records may extend past `end`."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.size = file.size()
        self._file = file
        self._start = start
        self._end = end
        self._gzipped = file.read_at(min(self.size, len(_GZIP_MAGIC)), 0) == _GZIP_MAGIC
        self._bytes = file.read_at(
            min(end + _READ_AHEAD_BYTES, self.size) - start, start
        )

    def magic_offsets(self) -> Iterator[int]:
        """Yield candidate record offsets by magic bytes. Payloads can cause false positives."""
        for match in re.finditer(
            _GZIP_MAGIC if self._gzipped else _PLAIN_MAGIC, self._bytes
        ):
            if self._start + match.start() < self._end:
                yield self._start + match.start()

    def record_at(self, offset: int, with_block: bool) -> Record | None:
        """Parse the record at `offset`, or return None if it is malformed or incomplete."""
        if self._gzipped:
            return self._gzipped_record(offset)
        read_size = _READ_AHEAD_BYTES
        while (
            header := _parse_header(buffer := self._read(offset, read_size))
        ) == _TRUNCATED:
            if len(buffer) < read_size:
                return None
            read_size *= 4
        if header is None or self._read(offset + header.block_end, 4) != BLANK_LINE:
            return None
        length = header.block_end - header.block_start
        block = self._read(offset + header.block_start, length) if with_block else None
        return Record(header.fields, block, offset + header.block_end + len(BLANK_LINE))

    def _gzipped_record(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        while not decompressor.eof:
            compressed = self._read(offset, 16 * _READ_AHEAD_BYTES)
            try:
                chunks.append(decompressor.decompress(compressed))
            except zlib.error:
                return None
            if not compressed or not chunks[0].startswith(b"WARC/"):
                return None
            offset += len(compressed) - len(decompressor.unused_data)
        content = b"".join(chunks)
        header = _parse_header(content)
        if header in (None, _TRUNCATED) or content[header.block_end :] != BLANK_LINE:
            return None
        return Record(
            header.fields, content[header.block_start : header.block_end], offset
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        buffer_offset = offset - self._start
        if length <= 0:
            return b""
        if buffer_offset + length <= len(self._bytes):
            return self._bytes[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset)


class _Header(NamedTuple):
    fields: dict[str, str]
    block_start: int
    block_end: int


_TRUNCATED = "cut off"


def _parse_header(data: bytes) -> _Header | str | None:
    """Parse the leading header. Return None if malformed, `_TRUNCATED` if it may be incomplete."""
    match = _HEADER_PATTERN.match(data)
    if not match:
        return None
    if not data.startswith(b"\r\n", match.end()):
        return _TRUNCATED if data.find(b"\n", match.end()) < 0 else None
    lines = re.sub(r"\r\n[ \t]+", " ", match[1].decode(errors="replace")).split("\r\n")[
        :-1
    ]
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    return _Header(
        fields, match.end() + 2, match.end() + 2 + int(fields["content-length"])
    )
