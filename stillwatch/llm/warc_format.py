"""Write WARC records (ISO 28500) and recover valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_CANDIDATE = re.compile(
    re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
# Stop a truncated header at the next version line instead of running on to a later blank line.
_HEADER_END = re.compile(BLANK_LINE + b"|" + _VERSION_LINE.pattern)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BUFFER_BYTES = 2**20
_MAX_MARKER_BYTES = 16


class Record(NamedTuple):
    """A valid WARC record, with lowercase header names in ``fields``.

    For a compressed record, ``offset`` and ``length`` refer to the enclosing gzip member.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with the HTTP header, if any, removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range with no valid record, and the validation error at its start."""

    offset: int
    length: int
    problem: str


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given header fields, adding the block's length and digest."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**fields, **computed_fields}.items()),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def compress_gzip_member(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, _GZIP_WBITS)


def recover_records(
    file: pa.NativeFile, members: bool = True
) -> Iterator[Record | Gap]:
    """Yield a file's records and corrupt ranges in order, together covering every byte.

    A file may mix uncompressed records and gzip ``members``. A corrupt record's declared length
    cannot be trusted, so after a validation failure the scan resumes at the next byte, looking for
    a valid member or record. The contents of a valid member are scanned the same way, and all of
    its entries get the member's offset and length. Memory usage is bounded by the largest member.
    """
    scanner = _BufferedScanner(file)
    offset = 0
    corrupt_range = None
    while offset < scanner.size:
        try:
            is_member = members and scanner.read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC
            entries = (
                _read_gzip_member(scanner, offset)
                if is_member
                else [_read_record(scanner, offset)]
            )
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or Gap(offset, 0, str(error))
            offset = scanner.find(_RECORD_START_CANDIDATE, offset + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from entries
        offset = offset + entries[0].length
        corrupt_range = None
    if corrupt_range:
        yield corrupt_range._replace(length=offset - corrupt_range.offset)


class _BufferedScanner:
    """Reads and searches a file through a sliding read-ahead buffer."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._start, self._held = 0, b""

    def read(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        if count <= 0:
            return b""
        if not self._start <= offset <= self._start + len(self._held) - count:
            read_size = min(max(count, _BUFFER_BYTES), self.size - offset)
            self._start, self._held = offset, self._file.read_at(read_size, offset)
        return self._held[offset - self._start : offset - self._start + count]

    def find(self, pattern: re.Pattern[bytes], offset: int) -> int:
        """Return the offset of the next match of a short pattern, or the file size if none."""
        while self.read(offset, 2 * _MAX_MARKER_BYTES):
            if match := pattern.search(self._held, offset - self._start):
                return self._start + match.start()
            offset = max(offset + 1, self._start + len(self._held) - _MAX_MARKER_BYTES)
        return self.size


def _read_gzip_member(scanner: _BufferedScanner, start: int) -> list[Record | Gap]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    offset = start
    while not decompressor.eof:
        if not (compressed := scanner.read(offset, max(2**13, offset - start))):
            raise CorruptRecordError("truncated")
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error:
            raise CorruptRecordError("bad_gzip") from None
        offset += len(compressed)
    length = offset - len(decompressor.unused_data) - start
    entries = list(recover_records(pa.BufferReader(b"".join(chunks)), members=False))
    if not any(isinstance(entry, Record) for entry in entries):
        raise CorruptRecordError(entries[0].problem if entries else "no_version_line")
    return [entry._replace(offset=start, length=length) for entry in entries]


def _read_record(scanner: _BufferedScanner, start: int) -> Record:
    version = _VERSION_LINE.match(scanner.read(start, _MAX_MARKER_BYTES))
    if not version:
        raise CorruptRecordError("no_version_line")
    header_start = start + version.end()
    header_end = scanner.find(_HEADER_END, header_start)
    if scanner.read(header_end, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("truncated")
    fields = _fields(scanner.read(header_start, header_end - header_start))
    block_start = header_end + len(BLANK_LINE)
    block_length = int(fields["content-length"])
    terminator = scanner.read(block_start + block_length, len(BLANK_LINE))
    if terminator != BLANK_LINE:
        raise CorruptRecordError(
            "truncated" if len(terminator) < len(BLANK_LINE) else "bad_length"
        )
    record_length = block_start + block_length + len(BLANK_LINE) - start
    record = Record(
        start, record_length, fields, scanner.read(block_start, block_length)
    )
    _check_digest(fields.get("warc-block-digest"), record.block)
    is_complete = fields.keys().isdisjoint(("warc-truncated", "warc-segment-number"))
    if is_complete and fields["warc-type"] in ("response", "resource"):
        _check_digest(fields.get("warc-payload-digest"), record.payload)
    return record


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = [line.partition(":") for line in unfolded.split("\r\n")]
    fields = {name.lower(): value.strip() for name, _, value in lines}
    if (
        not all(colon for _, colon, _ in lines)
        or not all(name in fields for name in _REQUIRED_FIELDS)
        or not re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise CorruptRecordError("bad_header")
    return fields


def _check_digest(expected_digest: str | None, data: bytes) -> None:
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if value != digest.hex():
            if value.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise CorruptRecordError("bad_digest")
