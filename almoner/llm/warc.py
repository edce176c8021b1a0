"""Write web pages to deduplicated WARC archives, and read archives with recovery from corruption."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.llm import tasks
from almoner.llm.tasks import Batches
from almoner.llm.warc_records import (
    CorruptRange,
    Record,
    compress_gzip_member,
    serialize_record,
    scan_archive,
    sha1_base32,
)
from almoner.operators.joins import join_aggregate
from almoner.storage.scratch import ScratchFolder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholder target URI for pages without a URL, since response records require one.
NO_URL = "about:invalid"

# Approximate per-record overhead, excluding the payload.
_HEADER_BYTES = 512

_RECORD_KEY = ["page_id", "content"]
_COLUMN_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
}
_ROW = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **dict.fromkeys(["fault", *_COLUMN_FIELDS, "payload_digest"], pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to the empty ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response
    and the others as revisit records referencing it. A null ``html`` is an empty payload, null ids sort lowest, and
    rows with the same id and payload are treated identically. Returns ``file``, ``n_records`` and ``n_bytes`` for each
    archive. Empty input produces no archives.

    Duplicates are found using only digests and joined back by page, so repeated payloads do not cause task skew.
    Each task then writes its partition to one archive, so archive sizes follow Spark's partition sizes.
    Payloads are shuffled once for that join, or not at all if the revisits are small enough to broadcast.
    """
    folder = tasks.require_empty_folder(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    utc_time = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    write = partial(
        _write_partition,
        folder=folder,
        date=f"{utc_time:%Y-%m-%dT%H:%M:%S}Z",
        gzip_level=gzip_level,
    )
    with ScratchFolder(pages.sparkSession) as scratch:
        revisits = _find_duplicate_pages(
            hashed_df.where(length("payload") >= min_revisit_bytes), scratch
        )
        records = join_aggregate(hashed_df, revisits, _RECORD_KEY, "left")
        return tasks.store(
            tasks.map_batches(
                records, write, "file string, n_records bigint, n_bytes bigint"
            )
        )


@dataclass(frozen=True)
class ArchiveScanResult:
    """Result of scanning archives. ``rows`` has one row per valid record or corrupt byte range."""

    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        """The records that passed validation. ``payload_digest`` is recomputed from the ``payload`` that was read."""
        return self.rows.where(col("fault").isNull()).drop("fault")

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: ``file``, ``offset``, ``length`` and ``fault`` of each corrupt byte range."""
        return self.rows.where(col("fault").isNotNull()).select(
            "file", "offset", "length", "fault"
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the archives in ``folder``, returning their paths in a ``file`` column."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(col("path").alias("file"))


def read_archives(files: DataFrame, max_record_bytes: int = 2**28) -> ArchiveScanResult:
    """Stream each ``file`` through the fault-tolerant scanner, using one task per file and bounded memory."""
    partitioned_df = files.select("file").repartitionByRange(
        max(files.count(), 1), "file"
    )
    scanned_df = tasks.map_batches(
        partitioned_df,
        partial(_read_partition, max_record_bytes=max_record_bytes),
        from_arrow_schema(_ROW).toDDL(),
    )
    parsed_cols = {
        "page_id": col("page_id").try_cast("long"),
        "url": nullif("url", lit(NO_URL)),
    }
    return ArchiveScanResult(scanned_df.withColumns(parsed_cols))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve revisit records against the responses they reference.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each response and
    revisit. A revisit takes its size and digest from the referenced response, and that response's page id as
    ``refers_to``. All three are null if the response is missing.
    """
    sized_df = records.withColumn("payload_bytes", length("payload").cast("long"))
    page_cols = ["page_id", "payload_bytes", "payload_digest"]
    index = tasks.store(
        sized_df.select(*page_cols, "record_type", "record_id", "refers_to")
    )
    responses = index.where(col("record_type") == "response")
    originals = responses.groupBy(col("record_id").alias("refers_to")).agg(
        F.max(struct(*page_cols)).alias("original")
    )
    revisits = join_aggregate(
        index.where(col("record_type") == "revisit"), originals, ["refers_to"], "left"
    )
    original_payload_cols = ["original.payload_bytes", "original.payload_digest"]
    return responses.select(
        *page_cols, "record_type", lit(None).cast("long").alias("refers_to")
    ).union(
        revisits.select(
            "page_id", *original_payload_cols, "record_type", "original.page_id"
        )
    )


def _find_duplicate_pages(df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return the distinct ``page_id`` and ``content`` of pages that duplicate a page with a higher id.

    ``original`` is the highest page id with the same content hash.
    """
    digests = tasks.store(df.select(*_RECORD_KEY), scratch)
    content_stats = digests.groupBy("content").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = join_aggregate(
        digests, content_stats.where(col("copies") > 1).drop("copies"), ["content"]
    )
    return tasks.store(
        duplicates.where(~col("page_id").eqNullSafe(col("original"))).distinct(),
        scratch,
    )


def _write_partition(
    batches: Batches, folder: str, date: str, gzip_level: int
) -> Batches:
    pages = (
        page
        for batch in tasks.split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    n_records = 0
    with tasks.new_file(path) as file:
        for page in chain([first_page], pages):
            file.write(compress_gzip_member(_serialize_page(page, date), gzip_level))
            n_records += 1
        n_bytes = file.tell()
    yield pa.RecordBatch.from_pylist(
        [{"file": path, "n_records": n_records, "n_bytes": n_bytes}]
    )


def _serialize_page(page: dict, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['content'].hex()}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or NO_URL
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["original"]) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return serialize_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _read_partition(batches: Batches, max_record_bytes: int) -> Batches:
    rows, buffered_bytes = [], 0
    for row in _scan_files(batches, max_record_bytes):
        rows.append(row)
        buffered_bytes += _HEADER_BYTES + len(row.get("payload", b""))
        if buffered_bytes >= tasks.SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ROW)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ROW)


def _scan_files(batches: Batches, max_record_bytes: int) -> Iterator[dict]:
    for batch in batches:
        for path in batch["file"].to_pylist():
            with tasks.open_file(path) as file:
                for item in scan_archive(file, max_record_bytes):
                    yield {
                        "file": path,
                        "offset": item.offset,
                        "length": item.length,
                        **_to_row_fields(item),
                    }


def _to_row_fields(item: Record | CorruptRange) -> dict:
    if isinstance(item, CorruptRange):
        return {"fault": item.fault}
    header_values = {
        column: item.fields.get(field) for column, field in _COLUMN_FIELDS.items()
    }
    return {
        **header_values,
        "payload_digest": sha1_base32(item.payload),
        "payload": item.payload,
    }
