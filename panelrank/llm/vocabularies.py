"""Wrappers around trained tokenizers that split texts into pre-tokens and count the tokens in each."""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelrank.llm.pretokens import (
    SPACE_MARKER,
    split_byte_level,
    split_with_leading_spaces,
    split_on_whitespace,
    split_trailing_punctuation,
)

# The normaliser and split pattern of lowercase BPE vocabularies with end-of-word markers.
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class PretokenizedBatch(NamedTuple):
    """The ``parts`` of each distinct piece, each occurrence's dictionary index (``places``), and per-text ``offsets``."""

    parts: tuple[pa.Array, ...]
    places: np.ndarray
    offsets: np.ndarray


class JsonVocabulary:
    """A Hugging Face ``tokenizers`` model: byte-level BPE, or lowercase BPE with end-of-word markers."""

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_lower_case = self._tokenizer.normalizer is not None

    def is_splittable(self) -> bool:
        """Return True if no token can span a boundary produced by ``split``."""
        return _has_supported_pretokenizer(json.loads(self._definition))

    def split(self, texts: pa.Array) -> PretokenizedBatch:
        pieces, offsets = (
            split_on_whitespace(texts)
            if self._is_lower_case
            else split_byte_level(texts)
        )
        parts = (
            split_trailing_punctuation(pieces.dictionary)
            if self._is_lower_case
            else (pieces.dictionary,)
        )
        return PretokenizedBatch(parts, pieces.indices.to_numpy(), offsets)

    def length(self, pretoken: str) -> int:
        return len(self._tokenizer.encode(pretoken, add_special_tokens=False))


class SentencePieceVocabulary:
    """A ``sentencepiece`` model that prepends a space to each text and applies no other normalisation."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)

    def is_splittable(self) -> bool:
        """Return True if no token can span a boundary produced by ``split``."""
        # Every built-in normalisation rule would change the full-width letter, the tab or the spaces.
        probe = " \uff21  b\t"
        preserves_text = self._model.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARKER
        )
        tokens = set(map(self._model.id_to_piece, range(self._model.vocab_size())))
        spans_words = any(
            SPACE_MARKER in token.lstrip(SPACE_MARKER) for token in tokens
        )
        return preserves_text and SPACE_MARKER in tokens and not spans_words

    def split(self, texts: pa.Array) -> PretokenizedBatch:
        pieces, offsets = split_with_leading_spaces(texts)
        return PretokenizedBatch(
            (pieces.dictionary,), pieces.indices.to_numpy(), offsets
        )

    def length(self, pretoken: str) -> int:
        """Count the tokens in a pre-token. The model re-adds the stripped leading space, except for empty input."""
        return len(self._model.encode(pretoken.removeprefix(" "))) or 1


def load_vocabulary(
    definition: str | bytes,
) -> JsonVocabulary | SentencePieceVocabulary:
    """Load a tokenizer from the text of a ``.json`` file or the bytes of a ``.model`` file."""
    return (
        JsonVocabulary(definition)
        if isinstance(definition, str)
        else SentencePieceVocabulary(definition)
    )


def _has_supported_pretokenizer(definition: dict) -> bool:
    """Return True if ``pretokens`` can reproduce this tokenizer's splits without breaking up a special token."""
    pretokenizer = definition["pre_tokenizer"] or {}
    normalizer = definition["normalizer"]
    special_tokens = [token["content"] for token in definition["added_tokens"]]
    if normalizer is None:
        is_supported = (
            pretokenizer.get("type") == "ByteLevel"
            and pretokenizer["use_regex"]
            and not pretokenizer["add_prefix_space"]
        )
        special_tokens = [f"\n\n{token}" for token in special_tokens]
        pieces, _ = split_byte_level(pa.array(special_tokens, pa.string()))
    else:
        pattern = pretokenizer.get("pretokenizers", [{}])[0].get("pattern")
        is_supported = normalizer.get(
            "normalizers"
        ) == _LOWER_CASE_STEPS and pattern == {"Regex": _WORD_PATTERN}
        pieces, _ = split_trailing_punctuation(
            split_on_whitespace(pa.array(special_tokens, pa.string()))[0].dictionary
        )
    return (
        is_supported
        and pieces.to_pylist() == special_tokens
        and not definition["model"].get("dropout")
    )
