"""Tests for WARC archives compressed as a single gzip member. All records and corruption are synthetic."""

import random
import re
import tracemalloc
import zlib
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from almoner.llm import warc_records
from almoner.llm.warc_records import (
    CorruptRange,
    Record,
    compress_gzip_member,
    serialize_record,
    scan_archive,
)
from tests.llm.support import generate_words

MAX_RECORD_BYTES = 2**20
PAYLOADS = [
    " ".join(generate_words(random.Random(i), 5 * i)).encode() for i in range(120)
]


def record(payload):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2026-01-01T00:00:00Z",
    }
    return serialize_record(fields, payload)


def scan(archive):
    """Scan an archive, assert that the results cover every byte, and return the payloads and fault codes."""
    results = list(scan_archive(pa.BufferReader(archive), MAX_RECORD_BYTES))
    spans = sorted({(item.offset, item.offset + item.length) for item in results})
    assert (spans[0][0], spans[-1][1]) == (0, len(archive)) and all(
        a[1] == b[0] for a, b in pairwise(spans)
    )
    payloads = [item.payload for item in results if isinstance(item, Record)]
    return payloads, [item.fault for item in results if isinstance(item, CorruptRange)]


@pytest.fixture(params=[2**14, 2**22], ids=["streamed", "held"])
def plain(request, monkeypatch):
    monkeypatch.setattr(warc_records, "_WINDOW_BYTES", request.param)
    return b"".join(map(record, PAYLOADS))


def test_invalid_content_length_skips_only_affected_record(plain):
    assert scan(compress_gzip_member(plain, 6)) == (PAYLOADS, [])
    corrupted = plain.replace(b"Content-Length: 0\r", b"Content-Length: 200000\r")
    assert scan(compress_gzip_member(corrupted, 6)) == (PAYLOADS[1:], ["wrong_length"])


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_records_before_truncation_and_resumes_at_next_member(plain, level):
    member = compress_gzip_member(plain, level)
    end_offsets = list(accumulate(len(record(payload)) for payload in PAYLOADS))
    for truncate_at in random.Random(4).sample(range(20_000, len(member) - 20), 12):
        readable_bytes = len(zlib.decompressobj(31).decompress(member[:truncate_at]))
        expected = PAYLOADS[: sum(end < readable_bytes for end in end_offsets)]
        assert scan(member[:truncate_at]) == (expected, ["truncated_member"])

        (*recovered, last), faults = scan(
            member[:truncate_at] + compress_gzip_member(record(b"later"), 6)
        )
        assert (
            recovered
            and recovered == expected[: len(recovered)]
            and last == b"later"
            and len(faults) == 1
        )


def test_flipped_byte_does_not_yield_corrupt_payload(plain):
    member = bytearray(compress_gzip_member(plain, 6))
    member[len(member) // 2] ^= 0xFF
    payloads, faults = scan(bytes(member))
    assert (
        60 < len(payloads) < len(PAYLOADS)
        and payloads == PAYLOADS[: len(payloads)]
        and faults == ["corrupt_member"]
    )


def test_records_without_digest_require_valid_gzip_member(plain):
    member = compress_gzip_member(re.sub(rb"WARC-Block-Digest: \S+\r\n", b"", plain), 6)
    assert scan(member) == (PAYLOADS, [])
    assert scan(member[:-100]) == ([], ["truncated_member"])


def test_large_member_is_streamed_with_bounded_memory():
    archive = compress_gzip_member(record(bytes(2**19)) * 256, 1)
    tracemalloc.start()
    try:
        total_bytes = sum(
            len(item.payload)
            for item in scan_archive(pa.BufferReader(archive), MAX_RECORD_BYTES)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total_bytes == 2**27 and peak_bytes < total_bytes / 4
