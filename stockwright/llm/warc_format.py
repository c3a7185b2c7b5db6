"""WARC record (ISO 28500) serialization and a reader that recovers from corruption.

The reader parses one gzip member or uncompressed record at a time. When validation fails, it
resynchronizes at the next gzip header or version line that starts a valid member or record, and
reports the skipped bytes as a corrupt range.
"""

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import dropwhile, takewhile
from typing import BinaryIO

MAX_RECORD_BYTES = 1 << 28
# Padding, counted as part of the preceding gzip member.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_UNIT_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 20
_STEP_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 22


@dataclass(frozen=True)
class Record:
    """A valid record and its byte range (or its gzip member's). Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class CorruptRange:
    """A skipped byte range and the first validation failure in it."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def compress_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as its own gzip member, adding the content length and block digest."""
    derived = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**fields, **derived}.items()),
    ]
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    return gzip.compress(record, level, mtime=0)


class RecoveringWarcReader:
    """Yields the records and corrupt ranges of a seekable file in order, covering every byte.

    Memory is bounded by `max_record_bytes`: any larger record or decompressed gzip member is
    reported as a corrupt range.
    """

    def __init__(self, file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES):
        self._file = file
        self._max_record_bytes = max_record_bytes
        self._size = file.seek(0, io.SEEK_END)
        self._buffer, self._buffer_start = b"", 0

    def __iter__(self) -> Iterator[Record | CorruptRange]:
        return self._scan(inflated=False)

    def between(self, start: int, end: int) -> Iterator[Record | CorruptRange]:
        """Iterate over entries that start in a byte range, so a file can be split across tasks.

        The scan begins one maximum record size earlier, so it resynchronizes by `start` even if it
        begins inside a record whose payload is itself an archive.
        """
        lookback = self._max_record_bytes + 2 * _MAX_HEADER_BYTES
        entries = self._scan(inflated=False, position=max(start - lookback, 0))
        return takewhile(
            lambda e: e.offset < end, dropwhile(lambda e: e.offset < start, entries)
        )

    def _scan(
        self, inflated: bool, position: int = 0
    ) -> Iterator[Record | CorruptRange]:
        corrupt_range = None
        while position < self._size:
            is_member = (
                not inflated and self._read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            )
            try:
                entries, end = (
                    self._member(position) if is_member else self._record(position)
                )
            except _CorruptRecordError as error:
                corrupt_range = corrupt_range or CorruptRange(position, 0, str(error))
                position = self._next_start(position + 1)
                continue
            if corrupt_range:
                yield replace(corrupt_range, length=position - corrupt_range.offset)
            yield from entries
            position, corrupt_range = end, None
        if corrupt_range:
            yield replace(corrupt_range, length=self._size - corrupt_range.offset)

    def _read(self, position: int, count: int) -> bytes:
        count = min(count, self._size - position)
        start = position - self._buffer_start
        if start < 0 or start + count > len(self._buffer):
            self._file.seek(position)
            self._buffer = self._file.read(max(count, _BUFFER_BYTES))
            self._buffer_start, start = position, 0
        return self._buffer[start : start + count]

    def _next_start(self, position: int) -> int:
        while position < self._size:
            if match := _UNIT_START.search(
                self._read(position, _STEP_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return position + match.start()
            position += _STEP_BYTES
        return self._size

    def _member(self, start: int) -> tuple[Iterator[Record | CorruptRange], int]:
        decompressor, content, position = (
            zlib.decompressobj(wbits=31),
            io.BytesIO(),
            start,
        )
        while not decompressor.eof:
            if not (data := self._read(position, _STEP_BYTES)):
                raise _CorruptRecordError("truncated member")
            try:
                content.write(decompressor.decompress(data))
            except zlib.error as error:
                raise _CorruptRecordError("corrupt member") from error
            if content.tell() > self._max_record_bytes:
                raise _CorruptRecordError("oversized member")
            position += len(data) - len(decompressor.unused_data)
        if self._read(position, len(EMPTY_MEMBER)) == EMPTY_MEMBER:
            position += len(EMPTY_MEMBER)
        entries = RecoveringWarcReader(content, self._max_record_bytes)._scan(
            inflated=True
        )
        return (
            replace(e, offset=start, length=position - start) for e in entries
        ), position

    def _record(self, start: int) -> tuple[list[Record], int]:
        fields, block_start = self._header(start)
        length = int(fields["content-length"])
        end = block_start + length + len(_BLANK_LINE)
        if end > self._size:
            raise _CorruptRecordError("truncated record")
        if length > self._max_record_bytes:
            raise _CorruptRecordError("oversized record")
        if self._read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("wrong length")
        block = self._read(block_start, length)
        if not _digest_matches(fields.get("warc-block-digest", ""), block):
            raise _CorruptRecordError("wrong digest")
        return [Record(start, end - start, fields, block)], end

    def _header(self, start: int) -> tuple[dict[str, str], int]:
        header = self._read(start, _STEP_BYTES)
        if not _VERSION_LINE.match(header):
            raise _CorruptRecordError("no version line")
        if _BLANK_LINE not in header:
            header = self._read(start, _MAX_HEADER_BYTES)
        header, blank_line, _ = header.partition(_BLANK_LINE)
        unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
        lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
        fields = {name.strip().lower(): value.strip() for name, _, value in lines}
        names = [name.strip().lower() for name, _, _ in lines]
        # A truncated header runs into the next record's header, producing duplicate fields.
        if not (
            blank_line
            and all(colon for _, colon, _ in lines)
            and all(names.count(name) == 1 for name in _REQUIRED_FIELDS)
            and re.fullmatch("[0-9]{1,18}", fields["content-length"])
        ):
            raise _CorruptRecordError("malformed header")
        return fields, start + len(header) + len(blank_line)


def _digest_matches(labelled_digest: str, block: bytes) -> bool:
    """Check a hex or Base32 digest against the block. Unknown algorithms always pass."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        b32encode(digest).decode().lower().rstrip("="),
    )
