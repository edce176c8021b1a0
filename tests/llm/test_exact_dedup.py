import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from almoner.llm.exact_dedup import (
    MAX_FILTER_BYTES,
    DuplicateBloomFilter,
    drop_exact_duplicates,
    duplicate_groups,
    text_digest,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    check_and_drop_conflicting_columns,
)
from tests.support import to_multiset

LONG_TEXT = "long text " * 200_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a\t\r\n b",
    " a b",
    "a b ",
    "A b",
    "a b",
    " ",
    LONG_TEXT,
    LONG_TEXT + "!",
    LONG_TEXT,
    *["hot"] * 500,
]
ROWS = [
    *enumerate(TEXTS),
    (3, "one"),
    (3, "same id"),
    (None, "a b"),
    (None, "no id"),
    (None, "no id"),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    return groups


@pytest.mark.parametrize(
    ("rows", "filter_bytes"),
    [(ROWS, MAX_FILTER_BYTES), (ROWS, 8), ([], MAX_FILTER_BYTES)],
)
def test_keeps_one_row_per_text_regardless_of_bloom_filter_size(
    spark, rows, filter_bytes
):
    groups = brute_force(rows)
    docs = make_corpus_df(spark, rows)
    assert to_multiset(duplicate_groups(docs, filter_bytes)) == to_multiset(
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for rank, (doc_id, _) in enumerate(group)
    )
    assert to_multiset(
        check_and_drop_conflicting_columns(drop_exact_duplicates(docs, filter_bytes))
    ) == to_multiset(group[0] for group in groups.values())


@pytest.mark.parametrize(
    ("filter_bytes", "tolerated_share"), [(MAX_FILTER_BYTES, 0.01), (2**15, 0.06)]
)
def test_bloom_filter_flags_all_duplicates_with_few_false_positives(
    spark, filter_bytes, tolerated_share
):
    key = col("id") % 98_000
    df = spark.range(100_000, numPartitions=7).select(
        key.alias("n"), text_digest(F.hex(key)).alias("digest")
    )
    bloom_filter = DuplicateBloomFilter.of(df, filter_bytes)
    true_positives, false_positives = (
        bloom_filter.split(df)[1]
        .agg(count_if(col("n") < 2000), count_if(col("n") >= 2000))
        .first()
    )
    assert (
        true_positives == 4000
        and false_positives < tolerated_share * 96_000
        and bloom_filter.words.value.nbytes <= filter_bytes
    )


def test_unique_rows_are_not_shuffled(spark, data_root):
    deduplicated_df = drop_exact_duplicates(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    )
    unique_plan, candidate_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("FileScan")[:2]
    )
    assert "Exchange" not in unique_plan and re.search(
        "(?s)Exchange.*WindowGroupLimit.*Partial", candidate_plan
    )
