"""Tokenize a batch of texts into words stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from almoner.llm.arrays import (
    RollingHash,
    to_binary_array,
    find_first_occurrences,
    from_binary_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    row_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The UTF-8 encoded words of a batch of texts, each followed by a single space.

    Word ``i`` is ``data[offsets[i]:offsets[i + 1]]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        raw_bytes, text_offsets = from_binary_array(texts)
        delimited = np.insert(raw_bytes, text_offsets[1:], SPACE)
        delimited[delimited - 0x09 <= 0x0D - 0x09] = SPACE
        is_extra_space = delimited == SPACE
        is_extra_space[1:] &= is_extra_space[:-1]
        text_offsets = text_offsets + np.arange(len(text_offsets))
        text_offsets -= np.searchsorted(np.flatnonzero(is_extra_space), text_offsets)
        return cls.of_spaced(delimited[~is_extra_space], text_offsets)

    @classmethod
    def of_spaced(cls, data: np.ndarray, text_offsets: np.ndarray) -> TokenizedTexts:
        """Tokenize texts in which every word is already followed by exactly one space."""
        offsets = np.append(0, np.flatnonzero(data == SPACE) + 1)
        return cls(data, offsets, np.searchsorted(offsets, text_offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_row_indices(self.counts)

    @cached_property
    def numbers(self) -> np.ndarray:
        """The dictionary-encoded ID of each word. IDs are only comparable within this batch."""
        return (
            to_binary_array(self.data, self.offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches. Words are read in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        hashes = splitmix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        chunk_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = (
            chunks[starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_words] = splitmix64(
            hashes[long_words]
            + row_sums(
                splitmix64(tail_chunks ^ splitmix64(chunk_offsets)),
                lengths_to_offsets(tail_counts),
                np.uint64,
            )
        )
        return hashes

    def code_points(self) -> np.ndarray:
        """Return the length of each word in code points."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        continuation_counts = np.bincount(
            np.searchsorted(self.offsets, continuations) - 1, minlength=len(self)
        )
        return np.diff(self.offsets) - 1 - continuation_counts

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each n-gram of ``width`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def first_equal_windows(
        self, starts: np.ndarray, width: int, within_text: bool = False
    ) -> np.ndarray:
        """For each n-gram, return the index in ``starts`` of its first exact occurrence."""

        def windows_equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left, right = starts[left], starts[right]
            is_equal = (
                self.texts[left] == self.texts[right]
                if within_text
                else np.ones(len(left), bool)
            )
            for shift in range(width):
                is_equal &= self.numbers[shift:][left] == self.numbers[shift:][right]
            return is_equal

        hashes = self._rolling.at(starts, width)
        return find_first_occurrences(
            hashes + splitmix64(self.texts[starts]) if within_text else hashes,
            windows_equal,
        )

    @cached_property
    def _rolling(self) -> RollingHash:
        return RollingHash(splitmix64(self.numbers))
