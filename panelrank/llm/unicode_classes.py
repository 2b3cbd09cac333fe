"""The byte-level split pattern with its character classes expanded to explicit code point ranges.

Which characters count as letters or digits depends on the Unicode version a regex engine was built
with, and engines disagree on thousands of characters. Token ids must follow the same splits as at
serving time, so the classes are derived from ``tiktoken``, the engine that serves rank files.
"""

import sys
from functools import cache

import numpy as np
import tiktoken

_SURROGATES = range(0xD800, 0xE000)


@cache
def spelled_byte_level_pattern() -> str:
    """Return ``pretokens.BYTE_LEVEL_PATTERN`` with explicit code point ranges, which match identically in every engine."""
    letter, digit, space = map(_get_code_point_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _get_code_point_ranges(character_class: str) -> str:
    """Find the class's code point ranges by encoding every character; the encoder drops those that do not match."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoder = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_characters = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    code_points = np.frombuffer(
        bytes(encoder.encode_ordinary(all_characters)).decode().encode("utf-32-le"),
        "<u4",
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
