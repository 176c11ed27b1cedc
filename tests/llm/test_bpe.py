"""Test the backtracking BPE encoder against tiktoken and verify lossless round trips."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from edgewalk.llm.bpe import SPLIT_PATTERN, BytePairCodec
from edgewalk.llm.queries import VOCABULARY_FILE, load_multilingual_codec

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def multilingual_tiktoken():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_edge_case_rows_match_tiktoken_and_round_trip(docs):
    rng = random.Random(0)
    fragments = [*"aaeeinst ..!0123\n\t\r\0\x1c\x85\xa0 é語😀ßйا́"]
    fragments += ["'s", "'LL", "  ", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(200)]
    texts += [None, "", "same", "same", "a" * 20_001, " " * 5000]
    texts += ["".join(rng.choices("abcde", k=20_000)), "long text " * 100_000]
    corpus = docs(((None, text) for text in texts), "token_ids decoded")
    rows = load_multilingual_codec().round_trip(corpus).collect()
    encode = multilingual_tiktoken().encode_ordinary
    assert [row.token_ids for row in rows] == [encode(text or "") for text in texts]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


@pytest.mark.parametrize("seed", range(4))
def test_vocabularies_with_unreachable_tokens_and_ranks_out_of_order(docs, seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(500)]
    encoded = BytePairCodec(ranks).encode(docs(enumerate(texts))).collect()
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert [row.token_ids for row in encoded] == list(map(encode, texts))


def test_decode_handles_null_empty_and_invalid_token_ids(frame):
    token_id_lists = [[104, 300], None, [], [255], [256], [301], [-1], [104, None]]
    tokens_df = frame([(ids,) for ids in token_id_lists], "token_ids ARRAY<INT>")
    decoded = BytePairCodec(BYTE_RANKS | {b"ey": 300}).decode(tokens_df).collect()
    assert [row.decoded for row in decoded] == [
        b"hey",
        b"",
        b"",
        b"\xff",
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_input_and_rejects_invalid_vocabularies(docs):
    assert BytePairCodec(BYTE_RANKS).round_trip(docs([])).collect() == []
    for ranks in ({b"a": 0}, BYTE_RANKS | {b"ab": 1 << 30}):
        with pytest.raises(ValueError):
            BytePairCodec(ranks)
