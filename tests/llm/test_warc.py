"""WARC read and write tests. All pages and archive corruption are synthetic."""

import gzip
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from almoner.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from almoner.llm.warc_records import (
    CorruptRange,
    Record,
    compress_gzip_member,
    serialize_record,
    scan_archive,
    sha1_base32,
)
from tests.llm.support import HYPOTHESIS_SETTINGS, make_corpus_df
from tests.support import NOW, to_multiset, configured

SCHEMA = "page_id bigint, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2026-10-01T00:00:00Z",
}
PAYLOADS = [
    b"",
    b"looks like WARC/1.1\r\n\r\n",
    b"\x1f\x8b\x08 no member",
    random.Random(1).randbytes(20_000),
    b"last",
]
RECORDS = [serialize_record(FIELDS, payload) for payload in PAYLOADS]


def scan(content, max_record_bytes=2**20):
    return list(scan_archive(pa.BufferReader(content), max_record_bytes))


@HYPOTHESIS_SETTINGS
@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 1),
    st.integers(0, 300),
    st.binary(max_size=20),
)
def test_corruption_is_isolated_to_one_record_and_scan_covers_all_bytes(
    gzipped, corrupt_index, relative_offset, n_deleted, inserted_bytes
):
    parts = [
        compress_gzip_member(record, 1) if gzipped else record for record in RECORDS
    ]
    start = int(relative_offset * len(parts[corrupt_index]))
    parts[corrupt_index] = (
        parts[corrupt_index][:start]
        + inserted_bytes
        + parts[corrupt_index][start + n_deleted :]
    )
    results = scan(content := b"".join(parts))

    payloads = [item.payload for item in results if isinstance(item, Record)]
    assert payloads in (
        PAYLOADS,
        PAYLOADS[:corrupt_index] + PAYLOADS[corrupt_index + 1 :],
    )
    assert all(
        prev.offset + prev.length == curr.offset for prev, curr in pairwise(results)
    )
    assert sum(item.length for item in results) == len(content)


@pytest.mark.parametrize(
    ("fault", "damaged"),
    {
        "no_version_line": b"junk",
        "malformed_header": RECORDS[4].replace(b"WARC-Date", b"Date"),
        "wrong_length": RECORDS[4].replace(b"Length: 4", b"Length: 3"),
        "wrong_block_digest": RECORDS[4].replace(b"last", b"lost"),
        "wrong_payload_digest": serialize_record(
            {**FIELDS, "WARC-Payload-Digest": "sha1:AAAA"}, b"x"
        ),
        "truncated_record": RECORDS[4][:-3],
        "truncated_member": compress_gzip_member(RECORDS[4], 1)[:-3],
        "corrupt_member": compress_gzip_member(RECORDS[4], 1)[:-8] + bytes(8),
        "oversized": compress_gzip_member(serialize_record(FIELDS, bytes(2**21)), 1),
    }.items(),
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_failed_check(fault, damaged):
    assert scan(RECORDS[0] + damaged)[1:] == [
        CorruptRange(len(RECORDS[0]), len(damaged), fault)
    ]


def test_consecutive_false_version_lines_form_one_corrupt_range_without_reparsing():
    false_version_lines = b"x: WARC/1.1\r\n" * 30_000 + b"\r\n"
    corrupt_range, record = scan(false_version_lines + RECORDS[4])
    assert (
        corrupt_range == CorruptRange(0, len(false_version_lines), "no_version_line")
        and record.payload == b"last"
    )


def test_reads_archive_compressed_as_single_gzip_member():
    assert [
        record.payload for record in scan(gzip.compress(b"".join(RECORDS)))
    ] == PAYLOADS


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_pages_round_trip_and_revisits_refer_to_max_page_id(
    spark, tmp_path, min_revisit_bytes
):
    htmls = [
        None,
        "",
        "abc",
        "abc",
        "é\r\n\r\nWARC/1.1\r\n",
        "<p>long</p>" * 300_000,
        *["four"] * 200,
    ]
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[-1],
        (None, None, "four"),
        (None, "http://a.example/\r\nWARC-Type: x", "no id"),
    ]
    archives_df = write_archives(
        make_corpus_df(spark, rows, SCHEMA),
        str(tmp_path / "café 100%"),
        NOW,
        min_revisit_bytes,
    )
    result = read_archives(archives_df)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_page_id = max(
            (
                row[0]
                for row in rows
                if (row[2] or "") == (html or "") and row[0] is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", max_page_id)
            if page_id != max_page_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        expected.append((page_id, len(payload), sha1_base32(payload), *type_and_ref))
    assert to_multiset(resolve_revisits(result.records)) == to_multiset(expected)
    assert result.gaps.isEmpty()
    urls_df = result.records.where("page_id IS NULL").select("url")
    assert to_multiset(urls_df) == to_multiset(
        [[None], ["http://a.example/%0D%0AWARC-Type:%20x"]]
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("*/*.gz")
    )


def test_skewed_payloads_are_distributed_evenly_across_archives(spark, tmp_path):
    pages_df = make_corpus_df(
        spark, [(i, None, "hot" if i % 2 else str(i)) for i in range(2000)], SCHEMA
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_join_conf):
        archives_df = write_archives(pages_df, str(tmp_path), NOW)
    assert [row.n_records for row in archives_df.collect()] == [
        pytest.approx(250, rel=0.3)
    ] * 8
    resolved_df = resolve_revisits(read_archives(archives_df).records)
    assert to_multiset(resolved_df.select("record_type", "refers_to")) == {
        ("response", None): 1001,
        ("revisit", 1999): 999,
    }


def test_corrupt_response_is_reported_and_leaves_revisit_unresolved(spark, tmp_path):
    output_dir = tmp_path / "café 100%"
    archives_df = write_archives(
        make_corpus_df(spark, [(1, None, "a"), (2, None, "a"), (3, None, "b")], SCHEMA),
        str(output_dir),
        NOW,
    )
    response = read_archives(archives_df).records.where("page_id = 2").first()
    with open(output_dir / response.file.rpartition("/")[2], "r+b") as file:
        file.seek(response.offset + response.length - 8)
        file.write(bytes(4))

    result = read_archives(list_archives(spark, str(output_dir)))
    assert to_multiset(result.gaps) == to_multiset(
        [(response.file, response.offset, response.length, "corrupt_member")]
    )
    assert to_multiset(
        resolve_revisits(result.records).select("page_id", "payload_bytes")
    ) == to_multiset([(1, None), (3, 1)])


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = write_archives(make_corpus_df(spark, [], SCHEMA), str(tmp_path), NOW)
    assert resolve_revisits(read_archives(archives_df).records).isEmpty() and not list(
        tmp_path.iterdir()
    )
