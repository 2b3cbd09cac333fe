"""Tests for token counting against the Hugging Face and SentencePiece tokenizers."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelrank.errors import JobError
from panelrank.llm.jobs import WORD_TOKENIZER_FILE, get_tokenizer_path
from panelrank.llm.token_counts import LengthTable, TokenCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DETERMINISTIC_SETTINGS,
    documents,
    keeps_clashing_columns,
    random_words,
    rows_of,
    with_clashing_columns,
)

PIECE_TOKENIZER = "piece_bpe_32k.model"
JSON_TOKENIZERS = [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aZ7 \n\t.'|<ßÉЯΣİ\u0301\u00a0\u2003\u2581\x1c",
    "'s",
    "'LL",
    "  ",
    "<|endoftext|>",
    "Word",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    min_size=1,
)


def read_tokenizer_definition(path):
    return Path(path).read_text() if path.endswith(".json") else Path(path).read_bytes()


@pytest.fixture(scope="module", params=[*JSON_TOKENIZERS, PIECE_TOKENIZER])
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library_count(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path):
    """Return a TokenCounter with a minimal cache to force frequent evictions."""
    return TokenCounter(
        read_tokenizer_definition(path), LengthTable.empty(0).slots, cache_bits=0
    )


@settings(DETERMINISTIC_SETTINGS, max_examples=500)
@given(TEXTS)
def test_summed_pretoken_counts_match_full_text_count(counter, library_count, texts):
    assert counter(pa.array(texts)).to_pylist() == list(map(library_count, texts))


def test_encodes_only_when_both_cache_tiers_miss(path):
    first = TokenCounter(
        read_tokenizer_definition(path), LengthTable.empty(0).slots, cache_bits=16
    )
    first.lengths(pa.array(["frequent", "frequent"]))
    second = TokenCounter(
        read_tokenizer_definition(path), first.cache.slots, cache_bits=16
    )
    for _ in range(2):
        second.lengths(pa.array(["frequent", "rare"]))
    assert first.encoded == second.encoded == 1


def test_length_table_hits_only_on_matching_fingerprint():
    table = LengthTable.empty(8)
    keys = np.array([0, 5, 5 + 256, 2**63 + 9, 11], np.uint64)
    table.put(keys[1:], np.array([3, 0, 254, 255]))
    assert table.get(keys).tolist() == [-1, -1, 0, 254, -1]


def test_counts_tokens_for_edge_case_rows_without_shuffle(
    spark, path, library_count, capsys
):
    texts = [
        *EDGE_CASE_TEXTS,
        ", ".join(random_words(1, 60_000)),
        (None, "twice"),
        (None, "twice"),
    ]
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, texts)),
        path,
        sample_documents=5,
        table_bits=10,
    )
    rows = rows_of(counts_df)
    assert len(rows) == len(texts) and keeps_clashing_columns(
        rows, replaced=["n_tokens"]
    )
    for row in rows:
        assert (row["n_tokens"], row["n_bytes"]) == (
            library_count(row["text"]),
            len((row["text"] or "").encode()),
        )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("name", JSON_TOKENIZERS)
def test_rejects_unsupported_pre_tokenizer(spark, name, tmp_path):
    path = get_tokenizer_path(name)
    unsupported_path = tmp_path / "other.json"
    unsupported_path.write_text(
        json.dumps(json.loads(Path(path).read_text()) | {"pre_tokenizer": None})
    )
    with pytest.raises(JobError, match="cannot be counted"):
        count_tokens(documents(spark, ["a"]), str(unsupported_path))
