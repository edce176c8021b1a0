"""Interpolated Kneser-Ney models of character 4-grams, stored as sorted arrays of hashes.

Text is normalized to lowercase letters and marks, with each run of other characters collapsed to one space. Symbols
are 16 bits wide, so an n-gram packs into one integer: first symbol in the lowest bits, predicted symbol in the highest.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almoner.llm.arrays import (
    from_binary_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

ORDER = 4
SYMBOL_BITS = 16

_SPACE = ord(" ")

# Code points wider than 16 bits are hashed into the surrogate range, which never occurs in valid text.
_FIRST_SURROGATE, _SURROGATES = 0xD800, 0x800


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, plus per-text offsets. Texts without letters produce no n-grams."""
    code_points = np.frombuffer(
        str(from_binary_array(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    symbol_table, is_letter = _build_alphabet()
    symbols = symbol_table.take(code_points)
    has_no_letters = row_sums(is_letter.take(code_points), offsets) == 0
    symbols[
        concat_ranges(offsets[:-1][has_no_letters], np.diff(offsets)[has_no_letters])
    ] = _SPACE

    symbols = np.insert(symbols, offsets[1:], _SPACE)
    offsets = offsets + np.arange(len(offsets))
    is_extra_space = symbols == _SPACE
    is_extra_space[1:] &= is_extra_space[:-1]
    offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)

    padded = np.insert(symbols[~is_extra_space], np.repeat(offsets, ORDER - 1), _SPACE)
    ngrams = np.ndarray(len(padded) - ORDER + 1, "<u8", padded, strides=padded.strides)
    ending_in_padding = concat_ranges(
        offsets[1:] + (ORDER - 1) * np.arange(len(texts)),
        np.full(len(texts), ORDER - 1),
    )
    return np.delete(ngrams.copy(), ending_in_padding), offsets


@dataclass(frozen=True)
class SortedHashMap:
    """A map from integer keys to floats, stored as parallel arrays sorted by key hash for binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SortedHashMap:
        """Build a map from distinct keys and their values."""
        hashes = splitmix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each key, returning ``default`` for missing keys."""
        hashes = splitmix64(keys)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    levels: list[tuple[SortedHashMap, SortedHashMap]]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a model to the counts of distinct 4-grams. Lower orders use continuation counts."""
        levels = []
        for order in range(ORDER if len(ngrams) else 0, 0, -1):
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = (
                n_singletons / (n_singletons + 2 * n_doubletons)
                if n_singletons and n_doubletons
                else 0.75
            )
            contexts, context_indices, successor_counts = np.unique(
                _contexts(ngrams, order), False, True, True
            )
            totals = np.bincount(context_indices, counts)
            discounted_probs = SortedHashMap.of(
                ngrams, (counts - discount) / totals[context_indices]
            )
            levels.insert(
                0,
                (
                    discounted_probs,
                    SortedHashMap.of(contexts, discount * successor_counts / totals),
                ),
            )
            ngrams, counts = np.unique(ngrams >> SYMBOL_BITS, return_counts=True)
        return cls(levels)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each 4-gram's last symbol given its context."""
        probs = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(self.levels, 1):
            suffixes = ngrams >> SYMBOL_BITS * (ORDER - order)
            probs = (
                discounted_probs.get(suffixes, 0)
                + backoff_weights.get(_contexts(suffixes, order), 1) * probs
            )
        return -np.log2(probs)


def _contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (1 << SYMBOL_BITS * (order - 1)) - 1


@cache
def _build_alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for each code point's symbol and whether it is a letter."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    letters_and_marks = np.flatnonzero((categories == "L") | (categories == "M"))
    lowercase = np.array(
        [ord(chr(code_point).lower()[0]) for code_point in letters_and_marks]
    )
    symbols = np.full(len(categories), _SPACE, "<u2")
    symbols[letters_and_marks] = np.where(
        lowercase >> SYMBOL_BITS, _FIRST_SURROGATE + lowercase % _SURROGATES, lowercase
    )
    return symbols, categories == "L"
