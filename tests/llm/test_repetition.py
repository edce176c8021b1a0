import random
from collections import defaultdict

from almoner.llm.repetition import RepetitionRules, drop_repetitive, repetition_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    check_and_drop_conflicting_columns,
    generate_words,
    split_words,
)
from tests.support import to_multiset, index_by_key


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [
        line for index, line in enumerate(lines) if line in lines[:index]
    ]

    def find_repeated_ngrams(width):
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - width + 1):
            starts_by_ngram[tuple(words[start : start + width])].append(start)
        return [starts for starts in starts_by_ngram.values() if len(starts) > 1]

    def get_covered_positions(groups, width):
        return {
            pos
            for starts in groups
            for start in starts
            for pos in range(start, start + width)
        }

    def count_chars(positions):
        return sum(len(words[pos]) for pos in positions)

    return (
        len(words),
        count_chars(range(len(words))),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(duplicate_lines),
        len(get_covered_positions(find_repeated_ngrams(8), 8)),
        sum(len(word) for line in duplicate_lines for word in split_words(line)),
        *(
            max(
                (
                    count_chars(get_covered_positions([starts], width))
                    for starts in find_repeated_ngrams(width)
                ),
                default=0,
            )
            for width in (2, 3, 4)
        ),
        *(
            count_chars(
                get_covered_positions(
                    [starts[1:] for starts in find_repeated_ngrams(width)], width
                )
            )
            for width in range(5, 11)
        ),
    )


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(5)
    fragments = ["a ", "é😀 ", "#b|", " ", "\n", "\r\n", "a b c d e f g h "]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(300)),
    ]
    rows = [
        *enumerate([*texts, " ".join(generate_words(rng, 40_000, vocabulary=4))]),
        (None, "x " * 30),
        (3, texts[3]),
    ]
    metrics_df = repetition_report(make_corpus_df(spark, rows)).select(
        "doc_id", *RepetitionRules().measures()
    )
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_text_exactly_at_threshold_passes(spark):
    words = [f"w{i:03d}" for i in range(100)]
    repeated = [f"r{i:03d}" for i in range(15)]
    texts = {
        "twenty words": words[:20],
        "nineteen words": words[:19],
        "ten symbols": ["#" * 10, *words[1:]],
        "eleven symbols": ["#" * 11, *words[1:]],
        "a tenth again": repeated[:10] + words[:80] + repeated[:10],
        "thirty per cent in windows": repeated + words[:70] + repeated,
        "more in windows": repeated + words[:69] + repeated,
    }
    docs_df = make_corpus_df(
        spark,
        [(name, " ".join(text)) for name, text in texts.items()],
        "doc_id string, text string",
    )
    report_df = repetition_report(docs_df)
    assert to_multiset(report_df.where("base_failed").select("doc_id")) == to_multiset(
        [["nineteen words"], ["more in windows"]]
    )
    failed_rules = index_by_key(report_df, "doc_id", "failed_rules")
    assert failed_rules["eleven symbols"] == "n_symbols" and failed_rules[
        "thirty per cent in windows"
    ].startswith("dup_6gram")
    filtered_df = check_and_drop_conflicting_columns(drop_repetitive(docs_df)).select(
        "doc_id"
    )
    assert to_multiset(filtered_df) == to_multiset(
        [["twenty words"], ["ten symbols"], ["a tenth again"]]
    )


def test_empty_input_returns_empty_report(spark):
    assert repetition_report(make_corpus_df(spark, [])).collect() == []
