import random
from itertools import accumulate, pairwise, product
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from almoner.llm import tokens
from almoner.llm.arrays import lengths_to_offsets
from almoner.llm.huffman import HuffmanCode, code_lengths
from almoner.llm.token_files import TokenShard, read_token_files, write_token_files
from almoner.llm.tokens import Tokenization, vocabulary_file
from tests.llm.support import (
    HYPOTHESIS_SETTINGS,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    reference_token_ids,
    generate_words,
)

FRAGMENTS = [
    *"aB1.,' \n\t\r\x1c\x85\xa0 　é́Σ漢😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


def encode_texts(tokenization, texts):
    ids, offsets = tokenization.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("memo_bytes", [0, 2**20])
def test_piecewise_encoding_matches_full_text_encoding(name, memo_bytes, monkeypatch):
    monkeypatch.setattr("almoner.llm.tokens.MEMO_BYTES", memo_bytes)
    rng = random.Random(1)
    tokenization = Tokenization(vocabulary_file(name), 1)
    for _ in range(3):
        texts = [
            *EDGE_CASE_TEXTS,
            *(
                "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))
                for _ in range(3000)
            ),
        ]
        assert encode_texts(tokenization, texts) == [
            reference_token_ids(tokenization, text) for text in texts
        ]


def test_full_cache_evicts_entries_for_new_words(monkeypatch):
    tokenization = Tokenization(vocabulary_file("byte_bpe_50k.json"), 0)
    cache_miss_counts = []
    original_ask = tokens._PieceEncoder._ask

    def track_cache_misses(encoder, pieces):
        cache_miss_counts.append(len(pieces))
        return original_ask(encoder, pieces)

    monkeypatch.setattr(tokens, "MEMO_BYTES", 2**14)
    monkeypatch.setattr(tokens._PieceEncoder, "_ask", track_cache_misses)
    rng = random.Random(3)
    common_words = generate_words(rng, 50)
    new_words = generate_words(rng, 100)
    for words in [*(generate_words(rng, 100) for _ in range(30)), new_words, new_words]:
        text = " ".join(common_words + words)
        assert encode_texts(tokenization, [text]) == [
            reference_token_ids(tokenization, text)
        ]
    assert max(cache_miss_counts[-25:]) <= 100 and cache_miss_counts[-1] == 0


def test_falls_back_to_full_text_when_splitting_would_change_tokens(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    tokenization = Tokenization(str(tmp_path / "prefixed.json"), 0)
    assert encode_texts(tokenization, EDGE_CASE_TEXTS) == [
        reference_token_ids(tokenization, text) for text in EDGE_CASE_TEXTS
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(1, 6).map(lambda power: 3**power), min_size=2, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).tolist()
    valid_lengths = (
        c
        for c in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2.0**-bits for bits in c) <= 1
    )
    assert (
        lengths[0] == 0
        and max(lengths) <= max_bits
        and sum(2.0**-bits for bits in lengths[1:]) == 1
    )
    assert sum(map(mul, counts, lengths[1:])) == min(
        sum(map(mul, counts, candidate)) for candidate in valid_lengths
    )


def test_rejects_too_many_token_ids_for_max_bits():
    with pytest.raises(ValueError, match="at most 2 bits"):
        code_lengths(np.ones(5, int), 2)


def test_huffman_codes_are_assigned_in_canonical_order():
    payload, _, checkpoints = HuffmanCode(np.uint8([3, 1, 3, 2])).encode(
        np.arange(4), lengths_to_offsets([4]), 2
    )
    assert (
        "".join(f"{byte:08b}" for byte in payload)
        == "110" + "0" + "111" + "10" + "0" * 7
    )
    assert checkpoints.tolist() == [0, 4]


def test_rows_round_trip_in_doc_id_order_and_blocks_decode_independently(
    spark, tmp_path
):
    rng = random.Random(2)
    tokenization = Tokenization(vocabulary_file("word_bpe_49k.json"), 1)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 60_000)),
        *(" ".join(generate_words(rng, rng.randrange(200))) for _ in range(300)),
    ]
    rows = list(
        zip(
            sorted(rng.sample(range(-(10**12), 10**12), len(texts))), texts, strict=True
        )
    )
    rows += [rows[-1], (None, "no id")]
    output_dir = tmp_path / "café 100%"

    shards = write_token_files(
        make_corpus_df(spark, rows),
        str(output_dir),
        tokenization,
        9,
        16,
        shard_tokens=20_000,
    ).collect()

    token_ids = [reference_token_ids(tokenization, text) for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(doc_tokens), np.uint32(doc_tokens).tobytes())
        for row, start, doc_tokens in zip(rows, starts, token_ids)
    ]
    assert (
        list(
            map(tuple, read_token_files(spark, str(output_dir)).sort("start").collect())
        )
        == expected
    )
    assert len(shards) > 3 and sum(shard.n_documents for shard in shards) == len(rows)

    content = (output_dir / max(shards).file).read_bytes()
    last_shard = TokenShard(pa.BufferReader(content))
    blocks = [
        last_shard.read_blocks(block, block + 1)
        for block in reversed(range(last_shard.first_blocks[-1]))
    ]
    assert (
        np.concatenate(blocks[::-1]).tolist()
        == np.concatenate(token_ids)[max(shards).start :].tolist()
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(pa.BufferReader(content[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus_df(spark, rows), str(output_dir), tokenization)


@pytest.mark.parametrize("rows", [[], [(7, None)]])
def test_empty_corpus_and_null_text_round_trip(spark, tmp_path, rows):
    write_token_files(
        make_corpus_df(spark, rows),
        str(tmp_path),
        Tokenization(vocabulary_file("word_bpe_49k.json"), 1),
    )
    assert list(map(tuple, read_token_files(spark, str(tmp_path)).collect())) == [
        (7, 0, 1, b"\1\0\0\0")
    ] * len(rows)
