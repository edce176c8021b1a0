import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from almoner.llm.bin_search import best_fit_decreasing, improve_by_swaps
from almoner.llm.packing import pack_documents, assemble_sequences
from almoner.llm.tokens import Tokenization, vocabulary_file
from tests.llm.support import (
    HYPOTHESIS_SETTINGS,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    reference_token_ids,
    generate_words,
)
from tests.support import to_multiset


@pytest.fixture
def tokenization():
    return Tokenization(vocabulary_file("byte_bpe_50k.json"), 0)


@pytest.mark.parametrize(
    ("start", "capacity", "bins_left"),
    [
        ([[3], [4], [2]], 10, 1),
        ([[4, 4], [3, 3, 3], [3]], 10, 2),
        ([[12, 3, 4], [8, 9], [4]], 20, 2),
    ],
    ids=["moves", "one for one", "two for one"],
)
def test_each_local_search_move_type_reduces_bin_count(start, capacity, bins_left):
    lengths = np.concatenate(start)
    bins = np.repeat(range(len(start)), list(map(len, start)))
    assert improve_by_swaps(lengths, bins, capacity, 8).max() + 1 == bins_left


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_local_search_respects_capacity_and_never_worsens_packing(items):
    lengths = np.array(items)
    initial_bins = best_fit_decreasing(lengths, 30)
    before = np.bincount(initial_bins, lengths)
    after = np.bincount(improve_by_swaps(lengths, initial_bins, 30, 8), lengths)
    assert (
        0 < after.min()
        and after.max() <= 30
        and len(after) <= len(before)
        and after @ after >= before @ before
    )


def test_local_search_halves_best_fit_optimality_gap_on_hard_instance():
    lengths = np.random.default_rng(1).integers(300, 900, 2000)
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = lengths.sum() / 2048
    assert improve_by_swaps(
        lengths, initial_bins, 2048, 8
    ).max() - lower_bound < 0.5 * (initial_bins.max() - lower_bound)


def test_packing_preserves_all_tokens_and_places_pieces_contiguously(
    spark, tokenization
):
    rng, capacity = random.Random(1), 64
    boundary_texts = [" a" * (capacity + delta) for delta in (-2, -1, 0, capacity - 1)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        " ".join(generate_words(rng, 30_000)),
        *(" ".join(generate_words(rng, n % 40)) for n in range(400)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    packed_df = pack_documents(
        make_corpus_df(spark, rows), tokenization, capacity, group_pieces=150
    )

    expected = []
    for doc_id, text in rows:
        token_ids = reference_token_ids(tokenization, text)
        for piece_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            piece_tokens = token_ids[(start := max(stop - capacity, 0)) : stop]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(np.uint32(piece_tokens)),
                    np.uint16(piece_tokens).tobytes(),
                )
            )
    pieces = packed_df.sort("offset").collect()
    assert to_multiset(piece[:6] for piece in pieces) == to_multiset(expected)

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) <= sum(piece.length for piece in pieces) / capacity + 8
    for sequence in (row for row in sequences if len(row.lengths) > 1):
        piece_tokens = [
            piece for piece in pieces if piece.sequence_id == sequence.sequence_id
        ]
        assert [piece.offset for piece in piece_tokens] == [
            0,
            *accumulate(sequence.lengths[:-1]),
        ]
        assert (
            sequence.ids == b"".join(piece.ids for piece in piece_tokens)
            and sum(sequence.lengths) <= capacity
        )


def test_empty_input_produces_no_sequences(spark, tokenization):
    assert assemble_sequences(
        pack_documents(make_corpus_df(spark, []), tokenization)
    ).isEmpty()
