"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import random
import string
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.errors import JobError
from panelrank.llm import byte_bpe
from panelrank.llm.jobs import BYTE_RANKS_FILE, get_tokenizer_path
from panelrank.llm.pretokens import BYTE_LEVEL_PATTERN
from panelrank.llm.unicode_classes import spelled_byte_level_pattern
from panelrank.operators.bounded import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DETERMINISTIC_SETTINGS,
    documents,
    keeps_clashing_columns,
    random_words,
    rows_of,
    with_clashing_columns,
)

FRAGMENTS = [
    *"aZ7 \n\t.'|é你🙂\u00a0\u2003\u0085\x1c\x00",
    "'s",
    "'ll",
    "  ",
    "aaa",
    "the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    min_size=8,
)


def load_codec(path):
    return byte_bpe.BpeCodec(*byte_bpe.read_ranks(path), spelled_byte_level_pattern())


def reference_encoder(path):
    vocabulary = byte_bpe.read_ranks(path)[0].to_pydict()
    ranks = dict(zip(vocabulary["spelling"], vocabulary["token"], strict=True))
    encoding = tiktoken.Encoding(
        "own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def write_ranks(path, tokens):
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def coders(request):
    path = get_tokenizer_path(request.param)
    return load_codec(path), reference_encoder(path)


@settings(DETERMINISTIC_SETTINGS, max_examples=60)
@given(TEXTS)
def test_token_ids_match_tiktoken_and_round_trip(coders, texts):
    codec, reference_encode = coders
    actual = codec.round_trip(pa.array(texts)).to_pylist()
    assert actual == [
        {"token_ids": reference_encode(text), "decoded": text.encode()}
        for text in texts
    ]


def test_encoding_matches_tiktoken_for_every_vocabulary_token():
    path = get_tokenizer_path(BYTE_RANKS_FILE)
    vocabulary, _ = byte_bpe.read_ranks(path)
    texts = [
        token_bytes.decode(errors="replace")
        for token_bytes in vocabulary["spelling"].to_pylist()
    ]
    encoded = load_codec(path).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(reference_encoder(path), texts))


def test_pretokenization_matches_tiktoken_for_recent_and_unassigned_code_points():
    """A contraction keeps its apostrophe only after a letter, digit or whitespace."""
    path = get_tokenizer_path(BYTE_RANKS_FILE)
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC00),
        *range(0xE000, sys.maxunicode + 1, 53),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert load_codec(path).encode(pa.array(texts)).to_pylist() == list(
        map(reference_encoder(path), texts)
    )


def test_encoding_matches_tiktoken_at_and_above_word_length_limit(coders, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_REMEMBERED_BYTES", 0)
    codec, reference_encode = coders
    rng = random.Random(7)
    limit = byte_bpe.MAX_QUERY_WORD_BYTES
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("a", "=", "ab", string.ascii_lowercase)
        for size in (limit, limit + 1, 20_001)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties(tmp_path):
    path = write_ranks(
        tmp_path / "ranks",
        [*(bytes([byte]) for byte in range(256)), b"bc", b"aa", b"ab"],
    )
    encoded = load_codec(path).encode(pa.array(["aaa", "abc", "aaaab"]))
    assert encoded.to_pylist() == [
        [257, ord("a")],
        [ord("a"), 256],
        [257, 257, ord("b")],
    ]
    with pytest.raises(JobError, match="every single byte"):
        byte_bpe.read_ranks(write_ranks(tmp_path / "short", [b"a", b"b"]))


def test_edge_case_rows_round_trip(spark):
    path = get_tokenizer_path(BYTE_RANKS_FILE)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(1, 400_000)),
        (None, "twice"),
        (None, "twice"),
    ]
    rows = rows_of(
        byte_bpe.decode(
            byte_bpe.encode(with_clashing_columns(documents(spark, texts)), path), path
        )
    )
    assert len(rows) == len(texts) and keeps_clashing_columns(
        rows, replaced=["token_ids"]
    )
    reference_encode = reference_encoder(path)
    for row in rows:
        assert (row["token_ids"], row["decoded"]) == (
            reference_encode(row["text"] or ""),
            (row["text"] or "").encode(),
        )


def test_null_and_unknown_token_ids_decode_to_null(spark):
    token_ids_df = create_small_dataframe(
        spark,
        enumerate([None, [], [64, 10**6], [64, None], [64, 65]]),
        "n int, token_ids array<int>",
    )
    decoded_df = byte_bpe.decode(
        token_ids_df.coalesce(1), get_tokenizer_path(BYTE_RANKS_FILE)
    )
    assert [row["decoded"] for row in rows_of(decoded_df, "n")] == [
        None,
        b"",
        None,
        None,
        b"ab",
    ]
