import random

import pytest

from almoner.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import to_multiset


def brute_force(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduplicated_text,
        )
    return [results[doc_id] for doc_id, _ in rows]


def make_edge_case_corpus():
    """Build rows with passages around the window size, many near-duplicates, in-document repeats and edge cases."""
    rng = random.Random(4)
    passage = generate_words(rng, 70)
    long_doc = generate_words(rng, 20_000)
    texts = [
        generate_words(rng, 9) + passage[: 18 + n % 5] + generate_words(rng, n % 3)
        for n in range(20)
    ]
    texts += [apply_random_edits(rng, passage, n % 3) for n in range(200)]
    texts += [
        long_doc + long_doc[500:900],
        long_doc[-30:],
        ["same"] * 20,
        ["other"] * 21,
        generate_words(rng, 7) * 9,
        generate_words(rng, 3000, 2),
    ]
    texts = [
        *(rng.choice([" ", "\n", " \t "]).join(words) for words in texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = [
        (7 * i - 900, text)
        for i, text in enumerate([" ".join(passage).upper(), *texts])
    ]
    return [*rows, *rows[:3], (None, " ".join(long_doc[:50]))]


@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(20, 2**23), (20, 2**11), (2, 2**23)]
)
def test_passage_deduplication_matches_brute_force(spark, width, bucket_bytes):
    rows = make_edge_case_corpus()
    assert to_multiset(
        remove_repeated_passages(make_corpus_df(spark, rows), width, bucket_bytes)
    ) == to_multiset(brute_force(rows, width))


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    deduplicated_df = remove_repeated_passages(
        make_corpus_df(spark, [(1, "x a b c"), (1, "a b c y")]), window_words=3
    )
    assert {row.text for row in deduplicated_df.collect()} in (
        {"x a b c", "y"},
        {"x", "a b c y"},
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert to_multiset(
        remove_repeated_passages(make_corpus_df(spark, rows))
    ) == to_multiset([(1, 0, 0, "")] * len(rows))
