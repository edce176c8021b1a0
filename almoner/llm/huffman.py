"""Canonical, length-limited Huffman codes over token ids, with vectorised encoding and decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from almoner.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Bounds the decoding table, which has one entry per bit pattern of the maximum code length.
LONGEST_SUPPORTED_CODE = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Unused ids get length 0 and no code. If only one id occurs, it gets a one-bit code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= LONGEST_SUPPORTED_CODE or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    weights, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(items, kind="stable")
        weights = items[order]
        leaf_masks.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


def count_blocks(n_tokens: np.ndarray, block_tokens: int) -> np.ndarray:
    """Return the number of blocks in each document, given its token count."""
    return -(-n_tokens // block_tokens)


class HuffmanCode:
    """A canonical Huffman code with the given ``lengths``. Codes are assigned in order of length, then token id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._width = max(int(lengths.max(initial=0)), 1)
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._patterns = 1 << (self._width - lengths[self._in_order].astype(np.int64))

    @cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = lengths_to_offsets(self._patterns)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each bit pattern to the token id whose code is its prefix."""
        return np.repeat(
            self._in_order.astype(np.min_scalar_type(len(self.lengths))), self._patterns
        )

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray, block_tokens: int
    ) -> tuple[np.ndarray, ...]:
        """Encode non-empty documents, each byte-aligned and written most significant bit first.

        Returns the encoded bytes, the documents' byte offsets, and the checkpoints: the bit offset of each
        block of ``block_tokens`` ids, relative to the start of its document.
        """
        n_tokens = np.diff(offsets)
        bit_offsets = lengths_to_offsets(self.lengths[ids])
        doc_bit_offsets = bit_offsets[offsets]
        byte_offsets = lengths_to_offsets((np.diff(doc_bit_offsets) + 7) // 8)
        n_blocks = count_blocks(n_tokens, block_tokens)
        block_starts = np.repeat(offsets[:-1], n_blocks) + block_tokens * concat_ranges(
            0, n_blocks
        )
        checkpoints = bit_offsets[block_starts] - np.repeat(
            doc_bit_offsets[:-1], n_blocks
        )

        positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - doc_bit_offsets[:-1], n_tokens
        )
        codes = self._left_aligned_codes[ids]
        word_indices = positions >> 6
        shifts = (positions & 63).view(np.uint64)
        runs = run_offsets(word_indices)
        first, last = runs[:-1], runs[1:] - 1
        words = np.zeros(byte_offsets[-1] // 8 + 2, np.uint64)
        words[word_indices[first]] = np.bitwise_or.reduceat(codes >> shifts, first)
        # Only the last code in a 64-bit word can overflow into the next word.
        words[word_indices[last] + 1] |= codes[last] << 1 << (63 - shifts[last])
        return (
            words.astype(">u8").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self, data: bytes, bit_offsets: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks starting at ``bit_offsets`` to token ids, in lockstep and with one table lookup per id."""
        padded = np.frombuffer(data + bytes(4), np.uint8)
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        longest_first = np.argsort(-block_sizes, kind="stable")
        cursors = bit_offsets[longest_first].astype(np.int64)
        steps = np.arange(block_sizes.max(initial=0))
        decoded = np.empty((len(steps), len(block_sizes)), self._table.dtype)
        for step, n_active in enumerate(
            np.searchsorted(-block_sizes[longest_first], -steps)
        ):
            positions = cursors[:n_active]
            ids = self._table.take(
                windows.take(positions >> 3)
                << (positions & 7).astype(np.uint32)
                >> (32 - self._width)
            )
            decoded[step, :n_active] = ids
            positions += self.lengths.take(ids)
        return decoded.T[np.argsort(longest_first)][
            steps < block_sizes[:, None]
        ].astype("<u4")
