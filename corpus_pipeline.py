"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is written to the shared checkpoint directory before the next starts.
All but the last preserve the input schema. The first stage drops texts that are null or contain no letters, and the
second drops duplicates. Rows are not dropped for a null ID, language or source, and empty input yields empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from almoner.llm import exact_dedup, jaccard, jobs, language, mixing, stages
from almoner.session import get_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus labels and drop documents that match no known language."""
    return language.train_identifier(docs.where(~jobs.is_held_out())).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the lowest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights."""
    return mixing.mix_documents(docs, jobs.TRAINING_MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including upsampled copies, and return the pieces with token IDs and sequence positions."""
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return stages.run_in_scratch(spark, STAGES, sf_dir)


def main() -> None:
    """Prepare a corpus and save each stage's output. A restarted run resumes after the last completed stage."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder for the results, which all executors share"
    )
    args = parser.parse_args()
    for checkpoint in stages.run_with_checkpoints(
        get_session(), STAGES, args.folder, args.output
    ):
        print(f"{checkpoint.stage}: {checkpoint.n_rows} rows in {checkpoint.result}")


if __name__ == "__main__":
    main()
