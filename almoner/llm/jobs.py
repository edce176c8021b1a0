"""Jobs that run each operator with production settings on a directory of ``documents`` and ``pages`` Parquet tables.

Each job returns a compact summary: counts, checksums and decisions rather than texts and token ids. Any output files
are written to scratch storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from almoner.jobs.context import RUN_AT
from almoner.llm import (
    exact_dedup,
    jaccard,
    language,
    mixing,
    packing,
    repetition,
    substrings,
    token_files,
    warc,
)
from almoner.llm.tokens import Tokenization, vocabulary_file
from almoner.storage.scratch import ScratchFolder

TRAINING_MIXTURE = mixing.Mixture(weights=(5, 2, 1), budget=1.5, max_epochs=2)
SEQUENCE_TOKENS = 2048


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language identifier training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE, append end token 0 to each, and pack them into training sequences."""
    return packing.pack_documents(
        docs,
        Tokenization(vocabulary_file("byte_bpe_50k.json"), end_id=0),
        SEQUENCE_TOKENS,
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token shards and read back each document's offset, length and checksum."""
    output_dir = ScratchFolder(spark).new_path()
    tokenization = Tokenization(vocabulary_file("word_bpe_49k.json"), end_id=1)
    token_files.write_token_files(read_table(spark, data_dir), output_dir, tokenization)
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at 75% Jaccard similarity over five-word shingles."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir)
    predictions = language.train_identifier(docs.where(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits",
        "rejected",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    return build_packed_pieces(read_table(spark, data_dir)).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 20 or more words and return word counts and a hash of the remaining text."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir), window_words=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1.5 times the corpus size by source weight and return the number of words sampled from each document."""
    return mixing.plan_mixture(read_table(spark, data_dir), TRAINING_MIXTURE).drop(
        "shards"
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and decide whether to keep it."""
    return repetition.repetition_report(read_table(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep in each group."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and resolve revisit records."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), ScratchFolder(spark).new_path(), RUN_AT
    )
    return warc.resolve_revisits(warc.read_archives(archives).records)
