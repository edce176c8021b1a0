from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from almoner.llm.arrays import find_first_occurrences, chunk_by_size
from almoner.llm.words import TokenizedTexts
from tests.llm.support import HYPOTHESIS_SETTINGS, split_words


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.none() | st.text("ab\x00é😀 \n\t\x1f\x85", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_word_splits_lengths_and_hashes_are_consistent_with_python_strings(texts):
    words = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        bytes(words.data[start : stop - 1]).decode()
        for start, stop in pairwise(words.offsets)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.code_points().tolist() == list(map(len, expected))
    assert (
        len(set(zip(words.hashes(), expected, strict=True)))
        == len(set(words.hashes()))
        == len(set(expected))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 9)))
def test_find_first_occurrences_handles_hash_collisions(items):
    values = np.array(items, np.uint64)
    first_indices = find_first_occurrences(
        values % 2 << 63, lambda left, right: values[left] == values[right]
    )
    assert first_indices.tolist() == [items.index(item) for item in items]


def test_oversized_row_gets_its_own_chunk():
    assert list(chunk_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
