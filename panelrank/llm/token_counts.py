"""Exact token counts from a map-side, two-tier lookup of pre-token lengths.

The first tier is a broadcast table of the most frequent pre-tokens in a sample of the documents.
The second is a cache in each Python worker. The tokenizer runs only when both tiers miss. The tables
affect performance, never the result, and no pre-token is ever shuffled.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from panelrank.errors import JobError
from panelrank.llm.arrays import (
    WorkerLocal,
    block_udf,
    iter_block_slices,
    get_lengths,
    segment_sums,
    clean_text_column,
)
from panelrank.llm.vocabularies import load_vocabulary

SAMPLE_TASKS = 4
_BLOCK_BYTES = 4 << 20
_LENGTH_BITS = 8


class LengthTable:
    """A fixed-size hash table from 64-bit fingerprints to lengths below 255, using eight bytes per slot.

    A fingerprint's low bits determine its slot, so the slot reuses those bits to store the length.
    On a collision, the new entry evicts the old one, so the table never grows.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def empty(cls, bits: int) -> "LengthTable":
        """Create an empty table with ``2 ** bits`` slots (at least 256)."""
        return cls(np.zeros(1 << max(bits, _LENGTH_BITS), np.uint64))

    def get(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the stored length for each fingerprint, or -1 on a miss."""
        entries = self.slots[fingerprints & (len(self.slots) - 1)]
        is_match = entries >> _LENGTH_BITS == fingerprints >> _LENGTH_BITS
        return np.where(is_match, entries.astype(np.uint8), 0).astype(np.int64) - 1

    def put(self, fingerprints: np.ndarray, lengths: np.ndarray) -> None:
        """Store the lengths, skipping any that are too large for a slot."""
        fits = lengths + 1 < 1 << _LENGTH_BITS
        fingerprints = fingerprints[fits]
        stored_lengths = (lengths[fits] + 1).astype(np.uint64)
        self.slots[fingerprints & (len(self.slots) - 1)] = (
            fingerprints >> _LENGTH_BITS << _LENGTH_BITS | stored_lengths
        )


class TokenCounter:
    """A per-worker tokenizer with both lookup tiers. ``encoded`` counts the pre-tokens that missed both."""

    def __init__(
        self, definition: str | bytes, frequent_slots: np.ndarray, cache_bits: int
    ):
        self.vocabulary = load_vocabulary(definition)
        self.frequent = LengthTable(frequent_slots)
        self.cache = LengthTable.empty(cache_bits)
        self.encoded = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        parts, piece_indices, offsets = self.vocabulary.split(texts)
        return pa.array(
            segment_sums(sum(map(self.lengths, parts))[piece_indices], offsets)
        )

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        dict_encoded = pc.dictionary_encode(pretokens)
        keys = _fingerprints(dict_encoded.dictionary)
        lengths = np.maximum(self.frequent.get(keys), self.cache.get(keys))
        miss_indices = np.flatnonzero(lengths < 0)
        lengths[miss_indices] = list(
            map(
                self.vocabulary.length,
                dict_encoded.dictionary.take(miss_indices).to_pylist(),
            )
        )
        self.cache.put(keys[miss_indices], lengths[miss_indices])
        self.encoded += len(miss_indices)
        return lengths[dict_encoded.indices.to_numpy()]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_column: str = "text",
    sample_documents: int = 20_000,
    table_bits: int = 20,
    cache_bits: int = 22,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens`` (matching the count from the tokenizer's own library).

    ``tokenizer_path`` points to a ``.json`` or ``.model`` file supported by ``vocabularies`` and is read
    only on the driver. No special tokens are added, and nothing is truncated or padded. A special token
    that appears literally in a text counts as one token with a ``.json`` file and as plain text with a
    ``.model`` file. The broadcast table uses ``8 * 2 ** table_bits`` bytes and is built from about
    ``sample_documents`` documents; each worker's cache uses ``8 * 2 ** cache_bits`` bytes.

    Texts of any length are counted in full, and null text is treated as empty. All rows and columns
    are preserved, including duplicate rows, and empty input produces empty output.
    """
    spark = docs.sparkSession
    path = Path(tokenizer_path)
    definition = (
        path.read_bytes()
        if path.suffix == ".model"
        else path.read_text(encoding="utf-8")
    )
    if not load_vocabulary(definition).is_splittable():
        raise JobError(
            f"{tokenizer_path} splits texts in a way that cannot be counted pre-token by pre-token"
        )
    text = clean_text_column(docs, text_column)
    sample_fraction = min(sample_documents / max(docs.count(), 1), 1.0)
    sample_df = docs.select(text.alias("text")).sample(sample_fraction, seed=0)
    counter = WorkerLocal(
        spark,
        TokenCounter,
        definition,
        _build_length_table(sample_df, definition, table_bits),
        cache_bits,
    )
    n_tokens = block_udf(counter, "bigint", _BLOCK_BYTES)(text)
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("bigint"), "n_tokens": n_tokens}
    )


def _build_length_table(
    sample_df: DataFrame, definition: str | bytes, bits: int
) -> np.ndarray:
    """Build the broadcast table's slots from the lengths of each sample partition's most frequent pre-tokens."""
    table = LengthTable.empty(bits)
    counter = WorkerLocal(
        sample_df.sparkSession, TokenCounter, definition, LengthTable.empty(0).slots, 0
    )
    top_k = len(table.slots) // SAMPLE_TASKS
    candidates = (
        sample_df.repartition(SAMPLE_TASKS)
        .mapInArrow(
            lambda batches: _select_frequent_pretokens(batches, counter(), top_k),
            "key bigint, length bigint, count bigint",
        )
        .toArrow()
    )
    ranked = (
        candidates.group_by(["key", "length"])
        .aggregate([("count", "sum")])
        .sort_by("count_sum")
    )
    table.put(ranked["key"].to_numpy().view(np.uint64), ranked["length"].to_numpy())
    return table.slots


def _select_frequent_pretokens(
    batches: Iterable[pa.RecordBatch], counter: TokenCounter, top_k: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"pretoken": pa.string(), "count": pa.int64()})
    top_pretokens = schema.empty_table()
    for batch in batches:
        for block in iter_block_slices(get_lengths(batch["text"]), _BLOCK_BYTES):
            parts, piece_indices, _ = counter.vocabulary.split(batch["text"][block])
            combined = pa.concat_tables(
                [
                    top_pretokens,
                    *(
                        pa.table([part, np.bincount(piece_indices)], schema)
                        for part in parts
                    ),
                ]
            )
            totals = combined.group_by("pretoken", use_threads=False).aggregate(
                [("count", "sum")]
            )
            top_pretokens = (
                totals.rename_columns(schema.names)
                .sort_by([("count", "descending")])
                .slice(0, top_k)
            )
    for top_batch in top_pretokens.to_batches():
        keys = _fingerprints(top_batch["pretoken"]).view(np.int64)
        yield pa.record_batch(
            {
                "key": keys,
                "length": counter.lengths(top_batch["pretoken"]),
                "count": top_batch["count"],
            }
        )


def _fingerprints(pretokens: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, pretokens.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
