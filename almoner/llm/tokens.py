"""Tokenise text with the ``tokenizers`` library, caching the token ids of repeated words."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from almoner.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)

# Size limit for each worker's cache of recently seen text pieces and their token ids.
MEMO_BYTES = 48 * 2**20

# Each encode call scans the cache once, so texts should be passed in batches of about this size.
ENCODE_SLICE_BYTES = 3 * 2**20

_LIBRARY_CALL_BYTES = 2**12

# UTF-8 lead bytes that never start a whitespace character in any script.
_IS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

_PROBE_TEXT = (
    "It's 12.5, said he.  Two\n\n lines,\tend.\nCafé  x  y. 'll ... 漢字 A,b.c \n"
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


@dataclass(frozen=True)
class Tokenization:
    """Tokenizer config: a ``tokenizers`` JSON file readable by every executor, and the end-of-document token id.

    Special token strings are encoded as ordinary text, so a document cannot inject special tokens.
    """

    path: str
    end_id: int

    def id_count(self) -> int:
        """Return the maximum possible token id plus one."""
        return (
            max(self.end_id, *_get_encoder(self.path).tokenizer.get_vocab().values())
            + 1
        )

    def id_type(self) -> np.dtype:
        """Return uint16 if it can hold every token id, otherwise uint32."""
        return np.dtype("<u2" if self.id_count() <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        ids, offsets = _get_encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _PieceEncoder:
    """Caching encoder that splits texts at common pre-tokenizer boundaries and tokenises only uncached pieces.

    Falls back to encoding whole texts if splitting changes the token ids of a probe text.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._is_reused = np.zeros(0, bool)
        probe = pa.array([_PROBE_TEXT.encode()])
        self._may_cut = (
            self._ask(_pre_tokenise(probe)[0]).flatten() == self._ask(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._may_cut:
            pieces, text_offsets = _pre_tokenise(texts)
        else:
            pieces = to_binary_array(*from_binary_array(texts))
            text_offsets = np.arange(len(texts) + 1)
        dict_encoded = pieces.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary)
        id_offsets = token_ids.offsets.to_numpy()
        indices = dict_encoded.indices.to_numpy()
        lengths = np.diff(id_offsets)[indices]
        return (
            token_ids.values.to_numpy()[concat_ranges(id_offsets[indices], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _look_up(self, unique_pieces: pa.Array) -> pa.ListArray:
        # Build the hash table from the batch, which is the smaller side, and probe it with the cached pieces.
        batch_indices = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        take_indices = np.full(len(unique_pieces), -1)
        take_indices[batch_indices[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))
        new_pieces = unique_pieces.take(misses)
        new_ids = self._ask(new_pieces)
        token_ids = pa.concat_arrays([self._ids.take(hits), new_ids]).take(take_indices)
        self._is_reused[hits] = True
        self._remember(new_pieces, new_ids)
        return token_ids

    def _remember(self, pieces: pa.Array, ids: pa.ListArray) -> None:
        """Cache the pieces and their token ids if they fit.

        A full cache first evicts entries with no hits since the last eviction, so it adapts when the language changes.
        """

        def has_capacity() -> bool:
            return (
                self._pieces.nbytes + self._ids.nbytes + pieces.nbytes + ids.nbytes
                <= MEMO_BYTES
            )

        if not has_capacity():
            self._pieces, self._ids = self._pieces.filter(
                self._is_reused
            ), self._ids.filter(self._is_reused)
            self._is_reused = np.zeros(len(self._pieces), bool)
        if has_capacity():
            self._pieces, self._ids = pa.concat_arrays(
                [self._pieces, pieces]
            ), pa.concat_arrays([self._ids, ids])
            self._is_reused = np.append(self._is_reused, np.zeros(len(pieces), bool))

    def _ask(self, pieces: pa.Array) -> pa.ListArray:
        def encode_chunks() -> Iterator[pa.ListArray]:
            for chunk in chunk_by_size(
                pc.binary_length(pieces).to_numpy(), _LIBRARY_CALL_BYTES
            ):
                strings = [
                    piece.decode(errors="replace")
                    for piece in pieces[chunk].to_numpy(zero_copy_only=False)
                ]
                encodings = self.tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
                yield pa.array([encoding.ids for encoding in encodings], self._ids.type)

        return pa.concat_arrays([self._ids[:0], *encode_chunks()])


def _pre_tokenise(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into pieces, returning the pieces and the index of each text's first piece.

    Splits before a space or newline followed by a visible character, and between an ASCII letter and ``.`` or ``,``.
    """
    data, offsets = from_binary_array(texts)
    current_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_indices = np.flatnonzero(
        (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
    )
    is_boundary[whitespace_indices] = _IS_VISIBLE[next_bytes[whitespace_indices]]
    # Ignore the lookahead at each text's last byte, since the next byte belongs to a different text.
    is_boundary[offsets - 1] = False
    before_punctuation = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[before_punctuation + 1] = (
        current_bytes[before_punctuation] | 0x20
    ) - ord("a") < 26
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _PieceEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _PieceEncoder(path)
