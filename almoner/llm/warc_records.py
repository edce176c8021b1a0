"""Serialize WARC records (ISO 28500) and scan archives, recovering valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from copy import copy
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = 12
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_MAX_HEADER_BYTES = 2**24
_MAX_HEADER_LINES = 2**10
_CHUNK_BYTES = 2**13
_WINDOW_BYTES = 2**22
_MAX_CACHED_READS = 4


@dataclass(frozen=True)
class Record:
    """A validated WARC record. If it is compressed, ``offset`` and ``length`` refer to its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A byte range with no readable record. ``fault`` names the first validation check that failed."""

    offset: int
    length: int
    fault: str


class _ReadResult(NamedTuple):
    """The items ``found`` by a read, the ``end`` offset to resume at, and a ``fault`` if the data there is corrupt."""

    found: Iterable[Record | CorruptRange]
    end: int
    fault: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message names the failed check."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``None`` fields and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, _BLANK_LINE])


def compress_gzip_member(content: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, so readers can seek to it and corruption stays isolated."""
    return zlib.compress(content, level, _GZIP_WBITS)


def scan_archive(
    file: pa.NativeFile | _LargeMemberReader, max_record_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield records and corrupt ranges that together cover every byte of a gzipped or uncompressed archive.

    After a validation failure, the scan tries each subsequent gzip header and version line until it finds a valid
    record. Records over ``max_record_bytes`` are also reported as corrupt, so a forged length cannot exhaust memory.

    A gzip member may hold any number of records, e.g. when a whole archive was gzipped. If such a member is corrupt,
    its leading records are recovered up to the first one that cannot be verified by its block digest.
    """
    source = _BufferedReader(file)
    position = 0
    corrupt_range = None
    while position < source.size:
        try:
            is_member = source.read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            items, end, fault = (_read_member if is_member else _read_record)(
                source, position, max_record_bytes
            )
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(position, 0, str(error))
            position = source.next_possible_start(position + 1)
            continue
        if corrupt_range:
            yield replace(corrupt_range, length=position - corrupt_range.offset)
        yield from items
        position = end
        corrupt_range = CorruptRange(end, 0, fault) if fault else None
    if corrupt_range:
        yield replace(corrupt_range, length=source.size - corrupt_range.offset)


class _BufferedReader:
    """Random-access file reader with a bounded buffer."""

    def __init__(self, file: pa.NativeFile | _LargeMemberReader) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._bytes = b""

    def read(self, offset: int, length: int) -> bytes:
        stop = min(offset + length, self.size)
        if offset < self._start or stop > self._start + len(self._bytes):
            read_size = min(max(length, _WINDOW_BYTES), self.size - offset)
            self._start, self._bytes = offset, self._file.read_at(read_size, offset)
        return self._bytes[offset - self._start : stop - self._start]

    def next_possible_start(self, offset: int) -> int:
        for start in range(offset, self.size, _CHUNK_BYTES):
            match = _RECORD_START_PATTERN.search(
                self.read(start, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
            )
            if match and match.start() < _CHUNK_BYTES:
                return start + match.start()
        return self.size


class _DecompressionState:
    """Streaming decompression state of a gzip member.

    ``offset`` is the input position and ``size`` the number of bytes decompressed. A ``fault`` ends the stream early.
    """

    def __init__(self, source: _BufferedReader, offset: int) -> None:
        self.offset = offset
        self.size = 0
        self.fault = None
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def take(self, length: int) -> bytes:
        chunks, stop = [], self.size + length
        while self.size < stop and not (self._inflater.eof or self.fault):
            chunks.append(self._step(stop - self.size))
        return b"".join(chunks)

    def skip_to(self, position: int) -> _DecompressionState:
        while self.take(min(position - self.size, _WINDOW_BYTES)):
            pass
        return self

    def fork(self) -> _DecompressionState:
        clone = copy(self)
        clone._inflater = self._inflater.copy()
        return clone

    def _step(self, max_length: int) -> bytes:
        compressed = self._source.read(self.offset, _CHUNK_BYTES)
        try:
            content = self._inflater.decompress(compressed, max_length)
        except zlib.error:
            self.fault = "corrupt_member"
            return b""
        if not compressed and not content:
            self.fault = "truncated_member"
        unconsumed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        self.offset, self.size = self.offset + len(compressed) - len(
            unconsumed
        ), self.size + len(content)
        return content


class _LargeMemberReader:
    """File-like view of a gzip member's content that is never fully loaded into memory.

    Each read resumes decompression from the nearest preceding checkpoint, cached at the start of a recent read.
    """

    def __init__(self, source: _BufferedReader, offset: int, size: int) -> None:
        self._size = size
        self._first = _DecompressionState(source, offset)
        self._recent = deque(maxlen=_MAX_CACHED_READS)

    def size(self) -> int:
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        checkpoints = (
            state for state in (self._first, *self._recent) if state.size <= offset
        )
        self._recent.append(
            max(checkpoints, key=lambda state: state.size).fork().skip_to(offset)
        )
        return self._recent[-1].fork().take(length)


def _read_member(source: _BufferedReader, offset: int, max_bytes: int) -> _ReadResult:
    member = _DecompressionState(source, offset)
    head = member.take(_WINDOW_BYTES)
    member.skip_to(sys.maxsize)

    def open_content(size: int) -> pa.NativeFile | _LargeMemberReader:
        return (
            pa.BufferReader(head[:size])
            if size <= len(head)
            else _LargeMemberReader(source, offset, size)
        )

    size = (
        _verified_prefix_length(_BufferedReader(open_content(member.size)), max_bytes)
        if member.fault
        else member.size
    )
    if not size or head.startswith(_GZIP_MAGIC):
        raise _CorruptRecordError(member.fault or "no_version_line")
    # Deflate is not byte-aligned, so the corrupt range starts within the last byte needed by the valid records.
    end = (
        _DecompressionState(source, offset).skip_to(size - 1).offset - 1
        if member.fault
        else member.offset
    )
    items = (
        replace(item, offset=offset, length=end - offset)
        for item in scan_archive(open_content(size), max_bytes)
    )
    return _ReadResult(items, end, member.fault)


def _verified_prefix_length(reader: _BufferedReader, max_bytes: int) -> int:
    """Return the byte length of the leading records that have a valid block digest and are followed by more data."""
    size = 0
    with suppress(_CorruptRecordError):
        while size < reader.size:
            (record,), end, _ = _read_record(reader, size, max_bytes)
            algorithm = (
                record.fields.get("warc-block-digest", "").lower().partition(":")[0]
            )
            if algorithm not in _DIGEST_ALGORITHMS or end == reader.size:
                break
            size = end
    return size


def _read_record(source: _BufferedReader, offset: int, max_bytes: int) -> _ReadResult:
    fields, block_start = _read_header(source, offset)
    length = int(fields["content-length"])
    if length > max_bytes:
        raise _CorruptRecordError("oversized")
    end = block_start + length + len(_BLANK_LINE)
    if end > source.size:
        raise _CorruptRecordError("truncated_record")
    if source.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong_length")
    block = source.read(block_start, length)
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong_block_digest")
    is_partial = fields["warc-type"] == "revisit" or fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if not is_partial and not _digest_matches(
        fields.get("warc-payload-digest", ""), payload
    ):
        raise _CorruptRecordError("wrong_payload_digest")
    return _ReadResult([Record(offset, end - offset, fields, payload)], end)


def _read_header(source: _BufferedReader, offset: int) -> tuple[dict[str, str], int]:
    """Parse a record header, returning its fields keyed by lowercase name and the content block's offset."""
    if not _VERSION_LINE.match(source.read(offset, _MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no_version_line")
    length = _header_length(source, offset)
    unfolded = re.sub(
        r"\r\n[ \t]+", " ", source.read(offset, length).decode(errors="replace")
    )
    lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    # A truncated header runs into the next record's header, which shows up as duplicate mandatory fields.
    mandatory = sorted(
        name.lower() for name, _, _ in lines if name.lower() in _MANDATORY_FIELDS
    )
    is_valid = all(colon for _, colon, _ in lines) and mandatory == sorted(
        _MANDATORY_FIELDS
    )
    if not is_valid or not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("malformed_header")
    return fields, offset + length + len(_BLANK_LINE)


def _header_length(source: _BufferedReader, offset: int) -> int:
    """Return the header length in bytes.

    The line limit keeps the scan linear when a corrupt record's payload contains many version lines.
    """
    read_size = _CHUNK_BYTES
    while True:
        header, terminator, _ = source.read(offset, read_size).partition(_BLANK_LINE)
        if header.count(b"\n") > _MAX_HEADER_LINES:
            raise _CorruptRecordError("malformed_header")
        if terminator:
            return len(header)
        if read_size >= min(_MAX_HEADER_BYTES, source.size - offset):
            raise _CorruptRecordError("truncated_record")
        read_size *= 2


def _digest_matches(labelled_digest: str, content: bytes) -> bool:
    """Check ``content`` against an ``algorithm:value`` digest. Missing digests and unknown algorithms always pass."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
