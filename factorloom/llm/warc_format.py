"""Encode WARC 1.1 records (ISO 28500) as individual gzip members, and read them by byte range."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
# Deflate's stored block limit, which bounds how much of an archive nested in a payload can appear verbatim.
_MAX_STORED_BLOCK_BYTES = 65_535
_FEED_BYTES = 1 << 14
_FETCH_BYTES = 1 << 20


class Record(NamedTuple):
    """A WARC record: its header fields, keyed by lower-case name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode one record as a gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]), level, _GZIP_WBITS
    )


class ArchiveReader:
    """A reader for compressed WARC archives that can start at any byte offset."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._fetched_at, self._fetched = 0, b""

    def records(self, start: int, stop: int) -> Iterator[tuple[int, Record | None]]:
        """Yield ``(offset, record)`` for gzip members starting in ``start:stop``, or ``None`` where corruption begins.

        Each range is read from its first entry point to that of the next range, so adjacent ranges yield every
        record exactly once.
        """
        offset = self._entry_point(start, stop) if start else 0
        if offset >= stop:
            return
        while offset < self._size and (
            offset < stop or not self._is_entry_point(offset)
        ):
            if member := self._member(offset):
                records, end = member
                yield from ((offset, record) for record in records)
                offset = end
            else:
                yield offset, None
                offset = self._entry_point(offset + 1, stop)
                if offset >= stop:
                    return

    def _entry_point(self, start: int, stop: int) -> int:
        """Return the first offset in ``start:stop`` where reading can safely begin, or ``stop`` if there is none."""
        for offset in range(start, min(stop, self._size), _FEED_BYTES):
            data = self._read(
                offset, min(_FEED_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1
            )
            candidate = data.find(_GZIP_MAGIC)
            while candidate >= 0:
                if self._is_entry_point(offset + candidate):
                    return offset + candidate
                candidate = data.find(_GZIP_MAGIC, candidate + 1)
        return stop

    def _is_entry_point(self, offset: int) -> bool:
        """Check whether valid members run from ``offset`` to EOF, or for too long to be nested in a payload."""
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            if not (member := self._member(offset)):
                return False
            _, offset = member
        return True

    def _member(self, offset: int) -> tuple[list[Record], int] | None:
        """Return the records and end offset of the member at ``offset``, or ``None`` on a bad checksum or header."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            data = self._read(offset, _FEED_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            offset += len(data)
        records = _parse_records(bytes(content))
        return (records, offset - len(decompressor.unused_data)) if records else None

    def _read(self, offset: int, length: int) -> bytes:
        stop = min(offset + length, self._size)
        if offset < self._fetched_at or stop > self._fetched_at + len(self._fetched):
            self._fetched_at, self._fetched = offset, self._file.read_at(
                min(_FETCH_BYTES, self._size - offset), offset
            )
        return self._fetched[offset - self._fetched_at : stop - self._fetched_at]


def _parse_records(content: bytes) -> list[Record]:
    """Parse ``content`` into records. Return an empty list if any part is malformed."""
    records, offset = [], 0
    while offset < len(content):
        header_end = content.find(_BLANK_LINE, offset)
        if header_end < 0 or not content.startswith(_VERSION_PREFIX, offset):
            return []
        unfolded = (
            content[offset:header_end]
            .decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        fields = {name.lower(): value.strip() for name, _, value in lines}
        if (
            not _REQUIRED_HEADERS <= fields.keys()
            or not fields["content-length"].isdecimal()
        ):
            return []
        start = header_end + len(_BLANK_LINE)
        stop = start + int(fields["content-length"])
        if not content.startswith(_BLANK_LINE, stop):
            return []
        records.append(Record(fields, content[start:stop]))
        offset = stop + len(_BLANK_LINE)
    return records
