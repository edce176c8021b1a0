"""Small corpora. Every text is made up for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from almoner.llm.tokens import Tokenization
from almoner.operators.frames import create_small_df

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two joined   words \n",
    "12345 ... !!!",
    "ÉCOLE école école İstanbul ΟΔΟΣ. 漢字 😀 \x00 \x1f\x85   end",
    "it's <|endoftext|> 'll.\n\n\nx  \n y,z",
    "unbroken" * 400,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "_place",
    "digest",
    "key",
    "id",
    "size",
    "kept",
    "verdict",
    "text_key",
    "moment",
    "a.b",
]


def make_corpus_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that conflict with internal column names."""
    conflicting_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_small_df(spark, rows, schema)
        .select("*", *conflicting_cols)
        .repartition(3)
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> DataFrame:
    """Assert that the conflicting columns are unchanged, then drop them."""
    assert df.columns[-len(CONFLICTING_COLUMNS) :] == CONFLICTING_COLUMNS
    assert all(
        list(row[-len(CONFLICTING_COLUMNS) :]) == CONFLICTING_COLUMNS
        for row in df.take(1)
    )
    return df.select(df.columns[: -len(CONFLICTING_COLUMNS)])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a near-duplicate of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def reference_token_ids(tokenization: Tokenization, text: str | None) -> list[int]:
    """Encode the full text directly with the ``tokenizers`` library and append the end-of-text ID."""
    return [
        *_load_tokenizer(tokenization.path)
        .encode(text or "", add_special_tokens=False)
        .ids,
        tokenization.end_id,
    ]


@cache
def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer
