import random
from collections import Counter
from itertools import pairwise
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm.kneser_ney import CharacterModel, character_ngrams
from almoner.llm.language import TrainingConfig, train_identifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    check_and_drop_conflicting_columns,
)
from tests.support import to_multiset

SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages; the first two share an alphabet.
SYLLABLES = {"ka": "ka ti mo ne ra su", "ak": "ak it om en ar us", "el": "λο γος μα θη"}


def generate_text(rng, language, length):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 4)))
        for _ in range(length)
    )


def decode_ngrams(ngrams):
    return [ngram.tobytes().decode("utf-16-le") for ngram in ngrams]


def test_character_ngrams_are_padded_lowercase_letters():
    ngrams, offsets = character_ngrams(pa.array([" Ab, 1 É", None, "12 ́!", "x"]))
    expected = [["   a", "  ab", " ab ", "ab é", "b é "], [], [], ["   x", "  x "]]
    assert [
        decode_ngrams(ngrams[start:stop]) for start, stop in pairwise(offsets)
    ] == expected


def test_probabilities_match_reference_kneser_ney_and_sum_to_one():
    rng = random.Random(6)
    train_ngrams, _ = character_ngrams(pa.array([generate_text(rng, "ka", 60)]))
    model = CharacterModel.fit(*np.unique(train_ngrams, return_counts=True))
    counts_by_order = {4: Counter(decode_ngrams(train_ngrams))}
    for order in (3, 2, 1):
        counts_by_order[order] = Counter(
            ngram[1:] for ngram in counts_by_order[order + 1]
        )

    def probability(ngram):
        if not ngram:
            return 2**-16
        counts = counts_by_order[len(ngram)]
        n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    eval_ngrams, _ = character_ngrams(
        pa.array([generate_text(rng, language, 5) for language in SYLLABLES])
    )
    assert model.bits(eval_ngrams) == pytest.approx(
        [-log2(probability(ngram)) for ngram in decode_ngrams(eval_ngrams)], abs=1e-4
    )
    for ngram in eval_ngrams[::9]:
        continuations = ngram & (1 << 48) - 1 | np.arange(2**16, dtype=np.uint64) << 48
        assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1, abs=1e-5)


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark):
    rng = random.Random(7)
    languages = list(SYLLABLES) * 60
    train_rows = [
        (None, generate_text(rng, language, 40), language) for language in languages
    ]
    noisy_rows = [(1, None, "ka"), (2, "123", "digits"), (3, "unlabelled words", None)]
    identifier = train_identifier(
        make_corpus_df(spark, train_rows + noisy_rows + train_rows[:3], SCHEMA)
    )
    assert list(identifier.models) == sorted(SYLLABLES)

    lengths = [100_000, *(rng.randint(4, 80) for _ in languages)]
    known_lang_rows = [
        (doc_id, generate_text(rng, language, lengths[doc_id]), language)
        for doc_id, language in enumerate(languages)
    ]
    unknown_lang_row = (None, "съешь же ещё этих булок " * 5, None)
    non_alpha_rows = [(-1, None, None), (-2, "", "ka"), (-3, "1 😀", None)]
    docs = make_corpus_df(
        spark,
        [*known_lang_rows, known_lang_rows[1], unknown_lang_row, *non_alpha_rows],
        SCHEMA,
    )
    predictions = {row.doc_id: row for row in identifier.identify(docs).collect()}

    assert [
        predictions[doc_id].lang_pred for doc_id, _, _ in known_lang_rows
    ] == languages
    assert all(0.9 < predictions[doc_id].score <= 1 for doc_id, _, _ in known_lang_rows)
    assert predictions[None].rejected and predictions[None].lang_pred in SYLLABLES
    assert {tuple(predictions[doc_id][1:]) for doc_id, _, _ in non_alpha_rows} == {
        ("und", 0, None, True)
    }
    assert to_multiset(
        check_and_drop_conflicting_columns(identifier.accepted(docs))
    ) == to_multiset([*known_lang_rows, known_lang_rows[1]])


def test_identifier_respects_ngram_limit_and_breaks_ties_alphabetically(spark):
    text = generate_text(random.Random(8), "ka", 3000)
    docs = make_corpus_df(spark, [(1, text, "b"), (2, text, "a")], SCHEMA)
    identifier = train_identifier(docs, TrainingConfig(max_grams=100))
    assert (
        0
        < sum(len(model.levels[-1][0].hashes) for model in identifier.models.values())
        <= 100
    )
    assert to_multiset(
        identifier.identify(docs).select("lang_pred", "score")
    ) == to_multiset([("a", 0.5)] * 2)


def test_untrained_identifier_returns_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    identifier = train_identifier(make_corpus_df(spark, [], SCHEMA))
    predictions = identifier.identify(
        make_corpus_df(spark, enumerate(EDGE_CASE_TEXTS))
    ).drop("bits")
    expected = [
        (doc_id, "und", 0, not any(map(str.isalpha, text or "")))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert to_multiset(predictions) == to_multiset(expected)
    assert identifier.accepted(make_corpus_df(spark, [])).isEmpty()
