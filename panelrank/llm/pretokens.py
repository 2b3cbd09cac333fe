"""Split batches of texts at boundaries that a tokenizer's pre-tokens never span.

Tokenizing the segments independently gives the same result as tokenizing the whole text. Nearly all
segments are single pre-tokens. Boundaries that would depend on Unicode tables are skipped, leaving the
tokenizer to split the longer segment by its own rules.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelrank.llm.arrays import (
    get_byte_buffer,
    to_binary_array,
    sizes_to_offsets,
    get_lengths,
)

# The split pattern of GPT-2-style byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SentencePiece encodes spaces as this character and also treats it as a space in its input.
SPACE_MARKER = "\u2581"

# Latin and Cyrillic letters that are unchanged by normalisation and lowercase to a single character.
_WORD_PUNCTUATION_PATTERN = "^(?P<word>[A-Za-zÀ-ÖØ-öø-ÿА-я]*)(?P<marks>[[:punct:]]*)$"
# The UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_SPACE = _byte_set(string.whitespace.encode())
_IS_ALPHANUMERIC = _byte_set((string.ascii_letters + string.digits).encode())
# Special tokens such as <|endoftext|> must not be split, nor must the whitespace before them.
_IS_DEFINITELY_NON_SPACE = ~_byte_set(
    string.whitespace.encode() + _UNICODE_SPACE_LEAD_BYTES + b"<"
)
_IS_PUNCTUATION = _byte_set(string.punctuation.replace("|", "").encode())
_MAY_END_SPACE = _byte_set(b" " + SPACE_MARKER.encode()[-1:])


def split_byte_level(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at ``BYTE_LEVEL_PATTERN`` boundaries and return the segments and per-text offsets.

    A match always starts at the last whitespace character before a visible character, and at a
    punctuation mark that follows a letter or digit.
    """
    data, offsets = get_byte_buffer(texts)
    current_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(current_bytes)] = (
        _IS_SPACE[current_bytes] & _IS_DEFINITELY_NON_SPACE[next_bytes]
    )
    is_boundary[1 : len(data)] |= (
        _IS_ALPHANUMERIC[current_bytes] & _IS_PUNCTUATION[next_bytes]
    )
    return _split_at_boundaries(data, offsets, is_boundary)


def split_with_leading_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each run of spaces and return the segments and per-text offsets.

    As in SentencePiece, a space is prepended to each non-empty text.
    """
    data, offsets = get_byte_buffer(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = ~_MAY_END_SPACE[data[:-1]] & (data[1:] == ord(" "))
    return _split_at_boundaries(data, offsets, is_boundary)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace, for tokenizers that discard it, and return the segments and per-text offsets."""
    segments = pc.ascii_split_whitespace(texts)
    return pc.dictionary_encode(segments.flatten()), sizes_to_offsets(
        get_lengths(segments)
    )


def split_trailing_punctuation(segments: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase plain words and split off trailing punctuation. Other segments are unchanged, with an empty suffix."""
    parts = pc.extract_regex(segments, _WORD_PUNCTUATION_PATTERN)
    words, punctuation = (pc.struct_field(parts, name) for name in ("word", "marks"))
    return pc.coalesce(pc.utf8_lower(words), segments), punctuation.fill_null("")


def _split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pc.dictionary_encode(
        to_binary_array(data, boundaries).view(pa.string())
    ), np.searchsorted(boundaries, offsets)
