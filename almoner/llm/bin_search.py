"""Bin packing for a bounded group of items: best-fit decreasing, refined by swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, assigning items longest first to the fullest bin they fit in."""
    bins = np.empty(len(lengths), np.int64)
    gaps: list[int] = []
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if (index := bisect_left(gaps, length)) < len(gaps):
            gap = gaps[index]
            bin_id = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del gaps[index]
        else:
            gap, bin_id, n_bins = capacity, n_bins, n_bins + 1
        bins[item] = bin_id
        if not bins_by_gap[gap - length]:
            insort(gaps, gap - length)
        bins_by_gap[gap - length].append(bin_id)
    return bins


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int, max_sweeps: int
) -> np.ndarray:
    """Apply moves, one-for-one swaps and two-for-one swaps while they increase the sum of squared bin loads.

    The objective increases when load shifts from an emptier bin to a fuller one, which concentrates free space in
    fewer bins until they are empty. The search stops at the lower bound on the bin count, at a local optimum, or
    after ``max_sweeps`` passes over the underfull bins. Returns the bin ids renumbered from 0.
    """
    search = _SwapSearch(lengths, bins, capacity)
    for _ in range(max_sweeps):
        if not search.sweep():
            break
    return np.unique(search.bins, return_inverse=True)[1]


class _SwapSearch:
    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int) -> None:
        self.bins = bins.copy()
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._fills = np.bincount(bins, lengths).astype(np.int64)
        self._members: list[list[int]] = [[] for _ in self._fills]
        for item, bin_id in enumerate(bins.tolist()):
            self._members[bin_id].append(item)
        min_bins = max(
            -(-int(self._lengths.sum()) // capacity),
            np.count_nonzero(2 * self._lengths > capacity),
        )
        self._spare_bins = np.count_nonzero(self._fills) - min_bins

    def sweep(self) -> bool:
        """Apply the best swap for each underfull bin, fullest first. Return whether any swap was applied."""
        movable = np.flatnonzero(self._fills[self.bins] < self._capacity)
        movable = movable[np.argsort(self._lengths[movable], kind="stable")]
        length_offsets = np.searchsorted(
            self._lengths[movable], np.arange(self._capacity + 2)
        )
        underfull = np.unique(self.bins[movable])
        max_gap = self._capacity - self._fills[underfull].min(initial=self._capacity)
        improved = False
        for bin_id in underfull[
            np.argsort(-self._fills[underfull], kind="stable")
        ].tolist():
            if self._spare_bins and 0 < self._fills[bin_id] < self._capacity:
                improved |= self._step(bin_id, movable, length_offsets, max_gap)
        return improved

    def _step(
        self, bin_id: int, movable: np.ndarray, length_offsets: np.ndarray, max_gap: int
    ) -> bool:
        """Apply the best improving swap, if any, of zero to two of this bin's items for one item from another bin."""
        load = self._fills[bin_id]
        best_gain = 0
        best_swap = None
        for outgoing_length, outgoing in self._offers(bin_id).items():
            min_length = max(outgoing_length - max_gap, 0)
            max_length = outgoing_length + self._capacity - load
            candidates = movable[
                length_offsets[min_length] : length_offsets[max_length + 1]
            ]
            if not len(candidates):
                continue
            other_bins = self.bins[candidates]
            deltas = self._lengths[candidates] - outgoing_length
            new_other_loads = self._fills[other_bins] - deltas
            gains = (
                deltas
                * (load - new_other_loads)
                * ((new_other_loads <= self._capacity) & (other_bins != bin_id))
            )
            if gains[index := gains.argmax()] > best_gain:
                best_gain = gains[index]
                best_swap = (outgoing, int(candidates[index]), int(other_bins[index]))
        if best_swap is None:
            return False
        outgoing, incoming, other_bin = best_swap
        for item in outgoing:
            self._move(item, other_bin)
        self._move(incoming, bin_id)
        self._spare_bins -= not self._members[other_bin]
        return True

    def _offers(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each total length attainable with at most two of the bin's items to one such subset."""
        items_by_length = defaultdict(list)
        for item in self._members[bin_id]:
            items_by_length[int(self._lengths[item])].append(item)
        item_lengths = {
            item: length
            for length, group in items_by_length.items()
            for item in group[:2]
        }
        return {
            sum(map(item_lengths.get, subset)): subset
            for size in (0, 1, 2)
            for subset in combinations(item_lengths, size)
        }

    def _move(self, item: int, target: int) -> None:
        source = self.bins[item]
        self._members[source].remove(item)
        self._members[target].append(item)
        self._fills[source] -= self._lengths[item]
        self._fills[target] += self._lengths[item]
        self.bins[item] = target
