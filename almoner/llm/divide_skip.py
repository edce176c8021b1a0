"""T-occurrence search within a bounded block of sets, using DivideSkip.

Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008): to find the sets
that occur in at least T of a query's posting lists, split off the longest lists, merge the short ones with a heap
that skips entries unable to reach the reduced threshold, and binary-search the long lists for the remaining candidates.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from almoner.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    row_sums,
    run_offsets,
)

# The paper's coefficient for the number of long lists, T / (mu * log M + 1), where M is the longest list's length.
MU = 0.0085


def required_overlap(
    size: int, other_sizes: int | np.ndarray, min_percent: int
) -> int | np.ndarray:
    """Return the minimum overlap for two sets of these sizes to reach a Jaccard similarity of ``min_percent``."""
    return -(-min_percent * (size + other_sizes) // (100 + min_percent))


def spanning_links(
    tokens: np.ndarray,
    offsets: np.ndarray,
    reaches: np.ndarray,
    labels: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield a spanning forest of the ``every_link`` edges, treating sets with equal ``labels`` as already connected.

    Sets already in the query's connected component are skipped. A cluster of near-duplicates therefore costs one
    match per member, especially when its most representative member comes first.
    """
    index = InvertedIndex(tokens, offsets)
    labels = labels.copy()
    for query, candidates in index.possible_partners(reaches, min_percent):
        while len(candidates := candidates[labels[candidates] != labels[query]]):
            match, overlap = next(
                index.similar(query, candidates, min_percent), (None, 0)
            )
            if match is None:
                break
            yield query, match, overlap
            labels[labels == labels[query]] = labels[match]
            candidates = candidates[candidates > match]


def every_link(
    tokens: np.ndarray,
    offsets: np.ndarray,
    reaches: np.ndarray,
    labels: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(query, match, overlap)`` for each set and every similar earlier set with a different label."""
    index = InvertedIndex(tokens, offsets)
    for query, candidates in index.possible_partners(reaches, min_percent):
        for match, overlap in index.similar(
            query, candidates[labels[candidates] != labels[query]], min_percent
        ):
            yield query, match, overlap


class InvertedIndex:
    """Sorted posting lists of set ids, one per token. Identical lists are deduplicated and weighted by their count."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self._sizes = np.diff(offsets)
        order = np.argsort(tokens, kind="stable")
        set_ids = parent_row_indices(self._sizes)[order]
        token_offsets = run_offsets(tokens[order])
        lengths = np.diff(token_offsets)
        shared = np.flatnonzero(lengths > 1)
        signatures = row_sums(splitmix64(set_ids), token_offsets, np.uint64)[shared]
        _, distinct, self._weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        lengths = lengths[shared[distinct]]
        self._postings = set_ids[
            concat_ranges(token_offsets[shared[distinct]], lengths)
        ]
        self._list_starts = lengths_to_offsets(lengths)
        self._lists = parent_row_indices(lengths)
        # Encode all lists as one sorted key array, so a single searchsorted call can probe many of them.
        self._keys = self._lists * len(self._sizes) + self._postings
        self._places = np.argsort(self._postings, kind="stable")
        self._first_places = lengths_to_offsets(
            np.bincount(self._postings, minlength=len(self._sizes))
        )

    def possible_partners(
        self, reaches: np.ndarray, min_percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set with its earlier candidates, pruned by both sets' overlap upper bounds in ``reaches``."""
        reaches = np.minimum(
            reaches,
            np.bincount(self._postings, self._weights[self._lists], len(self._sizes)),
        )
        for query in range(1, len(self._sizes)):
            min_overlaps = required_overlap(
                self._sizes[query], self._sizes[:query], min_percent
            )
            yield query, np.flatnonzero(
                np.minimum(reaches[query], reaches[:query]) >= min_overlaps
            )

    def similar(
        self, query: int, candidates: np.ndarray, min_percent: int
    ) -> Iterator[tuple[int, int]]:
        """Yield each similar candidate with its overlap. ``candidates`` must be sorted and less than ``query``."""
        list_ids, stops = self._lists_before(query)
        if not len(list_ids) or not len(candidates):
            return
        lengths = stops - self._list_starts[list_ids]
        longest_first = np.argsort(-lengths)
        list_ids = list_ids[longest_first]
        stops = stops[longest_first]
        weights = self._weights[list_ids]
        key_bases = list_ids * len(self._sizes)
        threshold = int(
            required_overlap(
                self._sizes[query], self._sizes[candidates].min(), min_percent
            )
        )
        max_long_weight = min(threshold / (MU * log2(lengths.max()) + 1), threshold - 1)
        long_lists = slice(
            np.searchsorted(np.cumsum(weights), max_long_weight, "right")
        )
        short_lists = slice(long_lists.stop, None)

        starts = np.searchsorted(self._keys, key_bases[short_lists] + candidates[0])
        cursors = list(
            zip(
                starts.tolist(),
                stops[short_lists].tolist(),
                weights[short_lists].tolist(),
                strict=True,
            )
        )
        reduced_threshold = threshold - int(weights[long_lists].sum())
        for candidate, count in merge_skip(
            self._postings.data, cursors, reduced_threshold, candidates.data
        ):
            probes = key_bases[long_lists] + candidate
            overlap = count + weights[long_lists] @ (
                self._keys[self._keys.searchsorted(probes)] == probes
            )
            if overlap >= required_overlap(
                self._sizes[query], self._sizes[candidate], min_percent
            ):
                yield candidate, overlap

    def _lists_before(self, query: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the query's lists that contain an earlier set, and the query's posting offset in each."""
        positions = self._places[
            self._first_places[query] : self._first_places[query + 1]
        ]
        positions = positions[positions > self._list_starts[self._lists[positions]]]
        return self._lists[positions], positions


def merge_skip(
    postings: Sequence[int],
    cursors: Sequence[tuple[int, int, int]],
    threshold: int,
    candidates: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield ``(candidate, weight)`` in ascending order for candidates whose total list weight reaches ``threshold``.

    Each cursor describes one posting list: its start and stop offsets in ``postings``, and its weight.
    """
    heap = [
        (postings[start], start, stop, weight)
        for start, stop, weight in cursors
        if start < stop
    ]
    heapify(heap)
    while True:
        popped, total_weight = [], 0
        while heap and (total_weight < threshold or heap[0][0] == popped[-1][0]):
            popped.append(heappop(heap))
            total_weight += popped[-1][3]
        if total_weight < threshold:
            return
        # Smaller values occur only in lists whose total weight is below the threshold, so popped lists can skip them.
        value = popped[-1][0]
        position = bisect_left(candidates, value)
        if position < len(candidates) and candidates[position] == popped[0][0]:
            yield value, total_weight
            position += 1
        if position == len(candidates):
            return
        for _, start, stop, weight in popped:
            if (
                start := bisect_left(postings, candidates[position], start, stop)
            ) < stop:
                heappush(heap, (postings[start], start, stop, weight))
