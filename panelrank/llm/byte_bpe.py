"""Byte-level BPE encoding and decoding as DuckDB queries inside each Spark partition.

No shuffle is needed. Each task keeps a small in-memory database with the vocabulary, the merge table
and a cache of encoded pre-tokens, so that the recursive query processes each distinct word once.
"""

import base64
import heapq
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from panelrank.errors import JobError
from panelrank.llm.arrays import (
    block_udf,
    get_byte_buffer,
    column,
    to_binary_array,
    sizes_to_offsets,
    get_lengths,
    clean_text_column,
)
from panelrank.llm.pretokens import split_byte_level
from panelrank.llm.unicode_classes import spelled_byte_level_pattern

# The query applies one merge per word per iteration, so its cost is quadratic in word length.
# Longer words use a heap-based encoder that applies the same merges in the same order.
MAX_QUERY_WORD_BYTES = 256
MAX_REMEMBERED_BYTES = 16 << 20

_BLOCK_BYTES = 2 << 20
_BATCH_ROWS = 1 << 18
_NO_TOKEN = -1

# Each row holds the token at bytes [start, stop) of a word and the next token. Merging a pair drops
# its left row, extends its right row, and updates `following` on the preceding row. A word with no
# merges left is emitted once more with `settled` set, then exits the recursion.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, settled) AS (
    SELECT *, false FROM single_bytes
    UNION ALL (
        WITH best_pair AS (
            SELECT word,
                   min(merged) AS merged,
                   (min((merged::BIGINT << 32) + start) & 4294967295)::INTEGER AS left_start,
                   (min((merged::BIGINT << 32) + stop) & 4294967295)::INTEGER AS right_start
            FROM tokens JOIN merges USING (token, following)
            WHERE NOT settled
            GROUP BY word
        )
        SELECT word,
               if(start = right_start, left_start, start),
               stop,
               if(start = right_start, merged, token),
               if(stop = left_start, merged, following),
               merged IS NULL
        FROM tokens LEFT JOIN best_pair USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM left_start
    )
)
SELECT start, token FROM tokens WHERE settled
"""

DECODE_TOKENS_SQL = """
SELECT document, list(spelling ORDER BY position) AS spellings
FROM placed_tokens JOIN vocabulary USING (token)
GROUP BY document
ORDER BY document
"""


class BpeCodec:
    """Per-task BPE codec backed by DuckDB. ``vocabulary`` has ``token`` (the id and rank) and ``spelling`` (its bytes)."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table, pattern: str):
        self._vocabulary = vocabulary
        self._split = re.compile(pattern).findall
        self._remembered = 0
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._database.from_arrow(merges).create("merges")
        self._database.execute("CREATE TABLE known (piece VARCHAR, tokens INTEGER[])")
        byte_tokens = self._query(
            "SELECT token FROM vocabulary WHERE octet_length(spelling) = 1 ORDER BY spelling"
        )
        self._byte_tokens = byte_tokens["token"].to_numpy()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        pretokens, offsets = split_byte_level(texts)
        return _concat_lists(
            self._encode_pieces(pretokens.dictionary).take(pretokens.indices), offsets
        )

    def decode(self, token_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or has an out-of-vocabulary id."""
        tokens = token_lists.flatten()
        token_counts = get_lengths(token_lists)
        doc_indices = np.repeat(
            np.arange(len(token_counts), dtype=np.int32), token_counts
        )
        token_rows = pa.table(
            {
                "document": doc_indices,
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        decoded_counts = np.zeros_like(token_counts)
        byte_lengths = np.zeros_like(token_counts)
        data = bytearray()
        for start in range(0, len(token_rows), _BATCH_ROWS):
            decoded_batch = self._query(
                DECODE_TOKENS_SQL, placed_tokens=token_rows.slice(start, _BATCH_ROWS)
            )
            doc_indices = decoded_batch["document"].to_numpy()
            token_bytes = decoded_batch["spellings"].combine_chunks()
            batch_bytes, offsets = get_byte_buffer(token_bytes.flatten())
            data += batch_bytes.data
            decoded_counts[doc_indices] += get_lengths(token_bytes)
            byte_lengths[doc_indices] += np.diff(
                offsets[sizes_to_offsets(get_lengths(token_bytes))]
            )
        is_fully_decoded = pc.and_(
            token_lists.is_valid(), pa.array(decoded_counts == token_counts)
        )
        return pc.if_else(
            is_fully_decoded,
            to_binary_array(
                np.frombuffer(data, np.uint8), sizes_to_offsets(byte_lengths)
            ),
            None,
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text and the bytes decoded from them."""
        token_ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, self.decode(token_ids)], ["token_ids", "decoded"]
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.Array:
        if self._remembered > MAX_REMEMBERED_BYTES:
            self._database.execute(
                "CREATE OR REPLACE TABLE known AS FROM known LIMIT 0"
            )
            self._remembered = 0
        lookup_keys = pa.table(
            {"number": np.arange(len(pretokens)), "piece": pretokens}
        )
        cache_hits = self._query(
            "SELECT number, tokens FROM wanted JOIN known USING (piece)",
            wanted=lookup_keys,
        )
        miss_indices = np.delete(
            np.arange(len(pretokens)), cache_hits["number"].to_numpy()
        )
        new_pretokens = pretokens.take(miss_indices)
        matches = list(map(self._split, new_pretokens.to_numpy(False)))
        words = pa.array(matches, pa.list_(pa.string()))
        new_tokens = _concat_lists(
            self._encode_words(words.flatten()), sizes_to_offsets(get_lengths(words))
        )
        self._database.from_arrow(
            pa.table({"piece": new_pretokens, "tokens": new_tokens})
        ).insert_into("known")
        self._remembered += new_pretokens.nbytes + new_tokens.nbytes
        tokens = pa.concat_arrays(
            [*cache_hits["tokens"].cast(new_tokens.type).chunks, new_tokens]
        )
        return tokens.take(
            np.argsort(np.append(cache_hits["number"].to_numpy(), miss_indices))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = get_byte_buffer(words)
        word_lengths = np.diff(offsets)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = _NO_TOKEN
        starts = np.arange(len(data), dtype=np.int32)
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), word_lengths)
        rows = pa.table(
            {
                "word": word_indices,
                "start": starts,
                "stop": starts + 1,
                "token": tokens,
                "following": next_tokens,
            }
        )
        is_long = word_lengths > MAX_QUERY_WORD_BYTES
        merged_tokens = self._query(
            BPE_MERGE_SQL, single_bytes=rows.filter(~is_long[word_indices])
        )
        token_by_offset = np.full(len(data), _NO_TOKEN, np.int32)
        token_by_offset[merged_tokens["start"].to_numpy()] = merged_tokens[
            "token"
        ].to_numpy()
        for start, stop in zip(
            offsets[:-1][is_long], offsets[1:][is_long], strict=True
        ):
            token_by_offset[start:stop] = encode_long_word(
                data[start:stop].tobytes(), self._ranks
            )
        token_starts = np.flatnonzero(token_by_offset != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets), token_by_offset[token_starts]
        )

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(sql).to_arrow_table()

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return dict(
            zip(
                self._vocabulary["spelling"].to_pylist(),
                self._vocabulary["token"].to_pylist(),
                strict=True,
            )
        )


def encode(
    docs: DataFrame,
    ranks_file: str,
    *,
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column that matches ``tiktoken`` output for the ranks in ``ranks_file``.

    Each match of the byte-level split pattern is encoded separately, and there are no special tokens.
    With ``with_decoded``, the same task also decodes the ids into a binary ``decoded`` column.
    Only the driver needs access to the file.

    Texts are never truncated, and null text is treated as empty. All rows and columns are preserved,
    including duplicate rows. Empty input produces empty output.
    """
    codec_factory = _make_codec_factory(docs.sparkSession, ranks_file)
    text = clean_text_column(docs, text_column)
    if not with_decoded:
        return docs.withColumn(
            "token_ids",
            block_udf(lambda: codec_factory().encode, "array<int>", _BLOCK_BYTES)(text),
        )
    round_trip = block_udf(
        lambda: codec_factory().round_trip,
        "token_ids array<int>, decoded binary",
        _BLOCK_BYTES,
    )(text)
    return docs.withColumns(
        {"token_ids": round_trip["token_ids"], "decoded": round_trip["decoded"]}
    )


def decode(
    rows: DataFrame, ranks_file: str, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is null for a null list or any null or unknown id."""
    codec_factory = _make_codec_factory(rows.sparkSession, ranks_file)
    return rows.withColumn(
        "decoded",
        block_udf(lambda: codec_factory().decode, "binary")(column(rows, ids_column)),
    )


def read_ranks(ranks_file: str) -> tuple[pa.Table, pa.Table]:
    """Read a ``.tiktoken`` file into a vocabulary and a merge table of all token pairs that concatenate to a token."""
    lines = map(
        bytes.split, filter(bytes.strip, Path(ranks_file).read_bytes().splitlines())
    )
    ranks = {base64.b64decode(token_b64): int(rank) for token_b64, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise JobError(f"{ranks_file} does not rank every single byte")
    merges = [
        (ranks[token_bytes[:split_at]], ranks[token_bytes[split_at:]], rank)
        for token_bytes, rank in ranks.items()
        for split_at in range(1, len(token_bytes))
        if token_bytes[:split_at] in ranks and token_bytes[split_at:] in ranks
    ]
    return (
        pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "spelling": pa.array(ranks.keys(), pa.binary()),
            }
        ),
        pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "following", "merged"],
        ),
    )


def encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word using a heap, returning the token that starts at each byte offset, or -1 if none does."""
    size, merge_heap = len(word), []
    stops = list(range(1, size + 1))
    prev_starts = list(range(-1, size))

    def push_merge_candidate(start: int) -> None:
        if (
            start >= 0
            and stops[start] < size
            and (pair := word[start : stops[stops[start]]]) in ranks
        ):
            heapq.heappush(merge_heap, (ranks[pair], start, start + len(pair)))

    for start in range(size):
        push_merge_candidate(start)
    while merge_heap:
        _, start, stop = heapq.heappop(merge_heap)
        middle = stops[start]
        if middle and middle < size and stops[middle] == stop:
            stops[start], stops[middle], prev_starts[stop] = stop, 0, start
            push_merge_candidate(prev_starts[start])
            push_merge_candidate(start)
    return [
        ranks[word[start:stop]] if stop else _NO_TOKEN
        for start, stop in enumerate(stops)
    ]


def _make_codec_factory(spark: SparkSession, ranks_file: str) -> Callable[[], BpeCodec]:
    broadcast_args = spark.sparkContext.broadcast(
        (*read_ranks(ranks_file), spelled_byte_level_pattern())
    )
    return lambda: BpeCodec(*broadcast_args.value)


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between consecutive offsets."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(get_lengths(lists))[offsets], lists.flatten()
    )
