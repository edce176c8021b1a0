"""Write and read a tokenised corpus as Huffman-coded binary shards.

All shards share one Huffman code, built from corpus-wide token frequencies. Shard layout (little-endian):

=============  ====================================================================================
payload        encoded documents in ascending ``doc_id`` order, each byte-aligned
documents      per document, as int64: ``doc_id``, token count, payload size in bytes
checkpoints    per token block, as uint32: bit offset in its document, where decoding can start
code lengths   one byte per vocabulary id; these define the canonical Huffman code
footer         the four section sizes and the tokens per block as int64, then ``MAGIC``
=============  ====================================================================================

The Parquet table ``_shards`` is the shard manifest. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    posexplode,
    rand,
    regexp_extract,
)

from almoner.llm import tasks
from almoner.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from almoner.llm.huffman import HuffmanCode, count_blocks, code_lengths
from almoner.llm.tasks import Batches
from almoner.llm.tokens import ENCODE_SLICE_BYTES, Tokenization
from almoner.storage.files import Folder
from almoner.storage.scratch import ScratchFolder

MAGIC = b"HUFFTOK1"

_FOOTER = struct.Struct("<5q8s")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("n_bytes", "<i8")])
_CHECKPOINT = np.dtype("<u4")
_CODING_TOKENS = 2**18
_DECODING_TOKENS = 2**20
_SAMPLES_PER_SHARD = 32


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenization: Tokenization,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    shard_tokens: int = 2**27,
) -> DataFrame:
    """Tokenise all documents and write them to the empty ``folder`` in shards of about ``shard_tokens`` tokens.

    Texts are tokenised once and Huffman-encoded before the shuffle and sort. A null or empty text is stored as just
    the end-of-document token. No rows are dropped: duplicate ``doc_id`` values are adjacent, and nulls sort last.
    Empty input produces no shards. Returns the shard manifest: ``file``, ``start`` (total tokens in earlier shards),
    ``n_documents``, ``n_tokens`` and ``n_bytes``.
    """
    spark = docs.sparkSession
    folder = tasks.require_empty_folder(spark, folder)
    id_count = tokenization.id_count()
    id_type = tokenization.id_type()
    with ScratchFolder(spark) as scratch:
        tokenise = partial(
            _tokenise, tokenization=tokenization, id_count=id_count, id_type=id_type
        )
        schema = "doc_id array<bigint>, n_tokens array<bigint>, ids binary, counts array<bigint>"
        token_chunks = tasks.store(
            tasks.map_batches(tasks.select_id_and_text(docs), tokenise, schema), scratch
        )
        code = HuffmanCode(
            code_lengths(_global_counts(token_chunks, id_count), max_code_bits)
        )
        bounds = _shard_bounds(token_chunks, shard_tokens)
        encoded_df = tasks.map_batches(
            token_chunks.where(col("ids").isNotNull()).drop("counts"),
            partial(
                _encode,
                code=code,
                bounds=bounds,
                block_tokens=block_tokens,
                id_type=id_type,
            ),
            "shard int, doc_id bigint, n_tokens bigint, payload binary, checkpoints binary",
        )
        shard_stats = tasks.map_batches(
            encoded_df.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions(
                "shard", "doc_id", "payload"
            ),
            partial(
                _write_shards,
                folder=folder,
                lengths=code.lengths,
                block_tokens=block_tokens,
            ),
            "file string, n_documents bigint, n_tokens bigint, n_bytes bigint",
        )
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        tasks.store(shard_stats, scratch).withColumn("start", start).write.parquet(
            f"{folder}/_shards"
        )
    return _read_shard_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the shards in ``folder`` into ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, folder).path
    shards = _read_shard_manifest(spark, folder).select("file", "start")
    shard_id = regexp_extract("file", r"\d+", 0).cast("int")
    documents = tasks.map_batches(
        shards.repartitionById(max(shards.count(), 1), shard_id),
        partial(_read_shards, folder=folder),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
    return documents.withColumn("doc_id", tasks.original_id())


class TokenShard:
    """Random-access reader for the blocks of one shard, for use in training data loaders."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        *section_sizes, block_tokens, _ = _FOOTER.unpack(footer)
        documents, checkpoints, lengths = map(
            file.read_at, section_sizes[1:], np.cumsum(section_sizes)
        )
        self._file = file
        self._code = HuffmanCode(np.frombuffer(lengths, np.uint8))
        self.documents = np.frombuffer(documents, _DOCUMENT)
        n_blocks = count_blocks(self.documents["n_tokens"], block_tokens)
        self.first_blocks = lengths_to_offsets(n_blocks)
        doc_bit_offsets = np.repeat(
            8 * lengths_to_offsets(self.documents["n_bytes"])[:-1], n_blocks
        )
        self._bits = np.append(
            doc_bit_offsets + np.frombuffer(checkpoints, _CHECKPOINT),
            8 * section_sizes[0],
        )
        remaining_tokens = np.repeat(
            self.documents["n_tokens"], n_blocks
        ) - block_tokens * concat_ranges(0, n_blocks)
        self._sizes = np.minimum(remaining_tokens, block_tokens)

    def read_blocks(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in blocks ``[start, stop)`` without reading the rest of the payload."""
        start_byte = self._bits[start] // 8
        stop_byte = (self._bits[stop] + 7) // 8
        data = self._file.read_at(stop_byte - start_byte, start_byte)
        return self._code.decode(
            data, self._bits[start:stop] - 8 * start_byte, self._sizes[start:stop]
        )


def _read_shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    schema = (
        "file string, start bigint, n_documents bigint, n_tokens bigint, n_bytes bigint"
    )
    return spark.read.schema(schema).parquet(f"{folder}/_shards/*.parquet")


def _tokenise(
    batches: Batches, tokenization: Tokenization, id_count: int, id_type: np.dtype
) -> Batches:
    """Yield one row of compressed token ids per chunk of documents, then one row with the task's token frequencies."""
    int64_list = pa.list_(pa.int64())
    schema = pa.schema(
        {
            "doc_id": int64_list,
            "n_tokens": int64_list,
            "ids": pa.binary(),
            "counts": int64_list,
        }
    )
    counts = np.zeros(id_count, np.int64)
    for batch in tasks.split_batches(batches, limit=ENCODE_SLICE_BYTES):
        ids, offsets = tokenization.encode(batch["text"])
        counts += np.bincount(ids, minlength=id_count)
        doc_ids = batch["doc_id"].fill_null(tasks.NULL_ID).to_numpy()
        n_tokens = np.diff(offsets)
        for chunk in chunk_by_size(n_tokens, _CODING_TOKENS):
            compressed = zstandard.compress(
                ids[offsets[chunk.start] : offsets[chunk.stop]].astype(id_type).data, 1
            )
            yield pa.record_batch(
                [[doc_ids[chunk]], [n_tokens[chunk]], [compressed], [None]], schema
            )
    if counts.any():
        yield pa.record_batch([[None], [None], [None], [counts]], schema)


def _global_counts(token_chunks: DataFrame, id_count: int) -> np.ndarray:
    """Return the corpus-wide frequency of each token id. Collects at most one row per id to the driver."""
    totals = (
        token_chunks.select(posexplode("counts"))
        .where("col > 0")
        .groupBy("pos")
        .sum("col")
        .toArrow()
    )
    counts = np.zeros(id_count, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _shard_bounds(token_chunks: DataFrame, shard_tokens: int) -> np.ndarray:
    """Return the lower ``doc_id`` bound of each shard after the first, using a sample weighted by document length."""
    doc_lengths = token_chunks.select(inline(arrays_zip("doc_id", "n_tokens")))
    total_tokens = doc_lengths.agg(F.sum("n_tokens")).first()[0] or 1
    n_shards = tasks.task_count(token_chunks.sparkSession, total_tokens, shard_tokens)
    sampled_df = doc_lengths.where(
        rand(0) < col("n_tokens") * (n_shards * _SAMPLES_PER_SHARD / total_tokens)
    )
    sample = np.sort(sampled_df.select("doc_id").toArrow()[0].to_numpy())
    return (
        np.unique(sample[np.arange(1, n_shards) * len(sample) // n_shards])
        if len(sample)
        else sample
    )


def _encode(
    batches: Batches,
    code: HuffmanCode,
    bounds: np.ndarray,
    block_tokens: int,
    id_type: np.dtype,
) -> Batches:
    for batch in batches:
        for doc_ids, n_tokens, compressed in zip(*batch.columns, strict=True):
            doc_ids = doc_ids.values.to_numpy()
            n_tokens = n_tokens.values.to_numpy()
            ids = np.frombuffer(
                zstandard.decompress(compressed.as_buffer()), id_type
            ).astype(np.intp)
            payload, byte_offsets, checkpoints = code.encode(
                ids, lengths_to_offsets(n_tokens), block_tokens
            )
            checkpoints = pa.array(checkpoints, pa.uint32()).to_numpy()
            yield pa.record_batch(
                {
                    "shard": np.searchsorted(bounds, doc_ids, "right").astype(np.int32),
                    "doc_id": doc_ids,
                    "n_tokens": n_tokens,
                    "payload": to_binary_array(payload, byte_offsets),
                    "checkpoints": to_binary_array(
                        checkpoints,
                        lengths_to_offsets(count_blocks(n_tokens, block_tokens)),
                    ),
                }
            )


def _write_shards(
    batches: Batches, folder: str, lengths: np.ndarray, block_tokens: int
) -> Batches:
    for shard_id, shard_batches in tasks.iter_groups(batches, "shard"):
        filename = f"shard-{shard_id:08d}.tok"
        documents = bytearray()
        checkpoints = bytearray()
        with tasks.new_file(f"{folder}/{filename}") as file:
            for batch in shard_batches:
                payload, offsets = from_binary_array(batch["payload"])
                file.write(payload.data)
                documents += np.rec.fromarrays(
                    [batch["doc_id"], batch["n_tokens"], np.diff(offsets)], _DOCUMENT
                ).data
                checkpoints += from_binary_array(batch["checkpoints"])[0].data
            footer = _FOOTER.pack(
                file.tell(),
                len(documents),
                len(checkpoints),
                len(lengths),
                block_tokens,
                MAGIC,
            )
            file.writelines([documents, checkpoints, lengths.data, footer])
            n_bytes = file.tell()
        n_tokens = np.frombuffer(documents, _DOCUMENT)["n_tokens"]
        summary = {
            "file": filename,
            "n_documents": len(n_tokens),
            "n_tokens": n_tokens.sum(),
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _read_shards(batches: Batches, folder: str) -> Batches:
    for batch in batches:
        for shard in batch.to_pylist():
            with tasks.open_file(f"{folder}/{shard['file']}") as file:
                yield from _decode_documents(TokenShard(file), shard["start"])


def _decode_documents(shard: TokenShard, shard_offset: int) -> Iterator[pa.RecordBatch]:
    doc_ids = shard.documents["doc_id"]
    n_tokens = shard.documents["n_tokens"]
    doc_offsets = shard_offset + lengths_to_offsets(n_tokens)
    for chunk in chunk_by_size(n_tokens, _DECODING_TOKENS):
        ids = shard.read_blocks(
            shard.first_blocks[chunk.start], shard.first_blocks[chunk.stop]
        )
        binary_ids = to_binary_array(ids, lengths_to_offsets(n_tokens[chunk]))
        metadata = {
            "doc_id": doc_ids[chunk],
            "start": doc_offsets[chunk],
            "n_tokens": n_tokens[chunk],
        }
        yield pa.record_batch({**metadata, "ids": binary_ids})
