import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from almoner.llm.arrays import lengths_to_offsets
from almoner.llm.divide_skip import InvertedIndex, merge_skip, spanning_links
from almoner.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.llm.support import (
    HYPOTHESIS_SETTINGS,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    apply_random_edits,
    check_and_drop_conflicting_columns,
    generate_words,
    split_words,
)
from tests.support import to_multiset

VALUES = st.sets(st.integers(0, 20))


def shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def is_similar(left, right, min_percent):
    return bool(left) and 100 * len(left & right) >= min_percent * len(left | right)


def brute_force(rows, min_percent):
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and is_similar(
            shingle_sets[a], shingle_sets[b], min_percent
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels, strict=True):
        ids = [
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        ]
        yield doc_id, len(shingle_set), min(
            (member_id for member_id in ids if member_id is not None), default=None
        ), len(ids)


def make_edge_case_corpus():
    """Build a corpus with near-threshold clusters, a long similarity chain, shared boilerplate and edge-case rows."""
    rng, texts = random.Random(3), []
    for group_size, length, max_edits in [
        (150, 60, 4),
        (30, 200, 9),
        *[(3, 12 + 5 * n, 3) for n in range(30)],
    ]:
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(group_size)
        ]
    chain_words = generate_words(rng, 400)
    boilerplate = generate_words(rng, 60)
    long_doc = generate_words(rng, 20_000)
    texts += [chain_words[start : start + 74] for start in range(0, 300, 10)]
    texts += [
        boilerplate + generate_words(rng, rng.randrange(5, 30)) for _ in range(60)
    ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        *(generate_words(rng, 40, vocabulary=2) for _ in range(40)),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "École",
        "école",
    ]
    texts += ["a b c", "a b c d", "a a a a a a"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, " ".join(boilerplate)),
        (None, "no id"),
        (5, texts[5]),
        (5, "another text"),
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(VALUES, st.integers(1, 3))), st.integers(1, 8), VALUES)
def test_merge_skip_matches_naive_counting(weighted_lists, threshold, candidates):
    postings = [v for values, _ in weighted_lists for v in sorted(values)]
    offsets = lengths_to_offsets([len(v) for v, _ in weighted_lists])
    counts = Counter(
        value for values, weight in weighted_lists for value in [*values] * weight
    )
    matches = merge_skip(
        postings,
        list(zip(offsets, offsets[1:], (w for _, w in weighted_lists))),
        threshold,
        sorted(candidates),
    )
    assert list(matches) == [
        (value, counts[value])
        for value in sorted(candidates)
        if counts[value] >= threshold
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=25),
    st.sampled_from([30, 75, 100]),
)
def test_inverted_index_finds_all_earlier_similar_sets(token_sets, min_percent):
    index = InvertedIndex(
        np.array([token for tokens in token_sets for token in tokens]),
        lengths_to_offsets(list(map(len, token_sets))),
    )
    for query, tokens in enumerate(token_sets[1:], start=1):
        matches = dict(index.similar(query, np.arange(query), min_percent))
        assert matches == {
            n: len(tokens & other)
            for n, other in enumerate(token_sets[:query])
            if is_similar(tokens, other, min_percent)
        }


def test_near_duplicate_cluster_emits_only_spanning_tree_edges():
    tokens = np.array([[*range(20), 100 + member] for member in range(500)])
    assert (
        len(
            list(
                spanning_links(
                    tokens.ravel(),
                    21 * np.arange(501),
                    np.full(500, 21),
                    np.arange(500),
                    75,
                )
            )
        )
        == 499
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(block_shingles=400),
        SimilarityConfig(50, block_sets=9),
    ],
)
def test_clusters_match_brute_force(spark, similarity):
    rows = make_edge_case_corpus()
    assert to_multiset(
        cluster_near_duplicates(make_corpus_df(spark, rows), similarity)
    ) == to_multiset(brute_force(rows, similarity.min_percent))


def test_finds_each_similar_pair_of_distinct_sets_exactly_once(spark):
    rows = [
        (doc_id, text) for doc_id, text in make_edge_case_corpus() if doc_id is not None
    ]
    doc_shingles = sorted(
        (
            (doc_id, frozenset(shingles(text)))
            for doc_id, text in rows
            if split_words(text)
        ),
        reverse=True,
    )
    min_ids = {shingle_set: doc_id for doc_id, shingle_set in doc_shingles}
    pairs_df, members_df = find_similar_pairs(
        make_corpus_df(spark, rows), SimilarityConfig(block_sets=20)
    )
    expected_pairs = [
        (a, b) for a, b in combinations(min_ids, 2) if is_similar(a, b, 75)
    ]
    assert to_multiset(pairs_df) == to_multiset(
        (*sorted([min_ids[a], min_ids[b]]), len(a & b) / len(a | b))
        for a, b in expected_pairs
    )
    assert to_multiset(members_df) == to_multiset(
        (doc_id, min_ids[shingle_set]) for doc_id, shingle_set in doc_shingles
    )


def test_keeps_lowest_id_per_cluster_with_inclusive_threshold(spark):
    expected = [
        (1, "a b c d e f g"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
        (5, None),
        (6, None),
        (None, "alone"),
    ]
    duplicates = [(2, "A b c d e f g h"), (None, "a b c d e f g"), expected[0]]
    assert to_multiset(
        check_and_drop_conflicting_columns(
            drop_near_duplicates(make_corpus_df(spark, expected + duplicates))
        )
    ) == to_multiset(expected)


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).isEmpty()
