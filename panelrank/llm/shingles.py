"""Convert documents to word shingle sets, ordered rarest first, for adaptive prefix filtering.

Shingles are 64-bit hashes. Their document frequencies are computed over the whole corpus without
exploding to one row per shingle: each block of documents shuffles its distinct shingles, packed and
pre-aggregated, to hash buckets, and each bucket returns one byte per shingle. Even a shingle that
occurs in every document therefore costs only one entry per block.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from panelrank.llm.arrays import get_byte_buffer, to_binary_array, sizes_to_offsets

# Approximate cost of reading one posting list entry, measured in shingle comparisons.
POSTING_COST = 64
_ROW_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ORDERED_SETS_SCHEMA = "id bigint, size bigint, fingerprint binary, shingles array<bigint>, prefix int, matches int, oddness bigint"
_ORDERED_SETS_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "shingles": pa.list_(pa.int64()),
        "prefix": pa.int32(),
        "matches": pa.int32(),
        "oddness": pa.int64(),
    }
)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles. A shorter text forms a single shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:num_shingles].copy()
    for shift in range(1, min(width, len(word_hashes))):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + num_shingles]
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def required_prefix_matches(
    frequencies: np.ndarray, size: int, least_overlap: int
) -> int:
    """Return the number of prefix matches to require of a set's candidates (Wang, Li and Feng 2012).

    ``frequencies`` are the document frequencies of the shingles shared with any other set, rarest first.
    Sets that overlap in ``least_overlap`` shingles have at least one match before their last
    ``least_overlap - 1``, and one more for each shingle added to that prefix. A longer prefix reads more
    postings, but leaves at most one candidate to verify per ``matches`` postings. The prefix length
    with the lowest estimated cost is chosen.
    """
    posting_counts = np.cumsum(frequencies - 1.0)[-least_overlap:]
    candidate_counts = posting_counts / np.arange(1, least_overlap + 1)
    return int(np.argmin(POSTING_COST * posting_counts + size * candidate_counts)) + 1


def build_ordered_sets(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Build shingle sets from ``id`` and ``text``, returning one row per id with the set's ``size``.

    The remaining columns are null if a document shares too few shingles with the corpus to reach
    ``threshold``. Otherwise they hold the set's ``fingerprint``, its shared ``shingles`` rarest first,
    the ``prefix`` length, the required prefix ``matches``, and an ``oddness`` score that is lowest for
    the most representative of similar documents. Among duplicate sets in a block, only the smallest id
    has all of these; the rest have just the ``fingerprint``.
    """
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + lit(_ROW_BYTES).cast("bigint"))).first()[
            0
        ]
        or 0
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    document_blocks = (
        texts.selectExpr("*", f"int(pmod(xxhash64(id), {num_blocks})) AS block")
        .repartition("block")
        .groupBy("block", "id")
        .agg(F.max("text").alias("text"))
        .groupBy("block")
    )
    partial_counts = document_blocks.applyInArrow(
        lambda block: _bucket_block_shingles(block, width, num_blocks),
        "bucket int, asker int, tags binary, counts binary",
    )
    frequencies = partial_counts.groupBy("bucket").applyInArrow(
        _count_bucket_frequencies, "bucket int, asker int, levels binary"
    )
    return document_blocks.cogroup(frequencies.groupBy("asker")).applyInArrow(
        lambda block, block_freqs: _order_block_shingles(
            block, block_freqs, width, threshold
        ),
        _ORDERED_SETS_SCHEMA,
    )


def _build_shingle_sets(block: pa.Table, width: int) -> list[np.ndarray]:
    return [
        shingle_set(text, width)
        for text in block["text"].cast(pa.large_binary()).to_pylist()
    ]


def _bucket_block_shingles(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Count a block's shingles and bucket them by their upper 32 hash bits. Only the lower 32 are shuffled.

    Hash collisions within a bucket overestimate frequencies, which does not affect the final result.
    """
    hashes, counts = np.unique(
        np.concatenate(_build_shingle_sets(block, width)), return_counts=True
    )
    bucket_ids, sizes = np.unique(
        (hashes >> 32) * num_buckets >> 32, return_counts=True
    )
    tags, counts = (
        to_binary_array(values.astype(np.uint32), 4 * sizes_to_offsets(sizes))
        for values in (hashes, counts)
    )
    block_ids = pa.repeat(block["block"][0], len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int32),
            "asker": block_ids,
            "tags": tags,
            "counts": counts,
        }
    )


def _count_bucket_frequencies(questions: pa.Table) -> pa.Table:
    """Sum the per-block counts and return ``ceil(log2(frequency))`` per hash tag: 0 if only one document has it."""
    (tags, offsets), (counts, _) = (
        get_byte_buffer(questions[name].combine_chunks()) for name in ("tags", "counts")
    )
    _, inverse = np.unique(tags.view(np.uint32), return_inverse=True)
    log_freqs = np.ceil(np.log2(np.bincount(inverse, counts.view(np.uint32)))).astype(
        np.uint8
    )
    return questions.select(["bucket", "asker"]).append_column(
        "levels", to_binary_array(log_freqs[inverse], offsets // 4)
    )


def _order_block_shingles(
    block: pa.Table, frequencies: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    block = block.sort_by("id")
    shingle_sets = _build_shingle_sets(block, width)
    seen = set()
    _, inverse = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    log_freqs = np.frombuffer(
        b"".join(frequencies.sort_by("bucket")["levels"].to_pylist()), np.uint8
    )[inverse]
    spans = pairwise(
        sizes_to_offsets(np.array([len(hashes) for hashes in shingle_sets]))
    )
    rows = [
        {
            "id": doc_id,
            "size": len(hashes),
            **_build_ordered_set(hashes, log_freqs[start:stop], threshold, seen),
        }
        for doc_id, hashes, (start, stop) in zip(
            block["id"].to_pylist(), shingle_sets, spans, strict=True
        )
    ]
    return pa.Table.from_pylist(rows, _ORDERED_SETS_ARROW_SCHEMA)


def _build_ordered_set(
    hashes: np.ndarray, log_freqs: np.ndarray, threshold: Fraction, seen: set[bytes]
) -> dict:
    """Build one document's ordered set.

    Shingles unique to the document would sort first and never match, so they are dropped, shortening the prefix.
    """
    min_overlap = math.ceil(threshold * len(hashes))
    num_shared = np.count_nonzero(log_freqs)
    if not 0 < min_overlap <= num_shared:
        return {}
    fingerprint = xxhash.xxh3_128_digest(hashes.tobytes())
    if fingerprint in seen:
        return {"fingerprint": fingerprint}
    seen.add(fingerprint)
    order = np.argsort(log_freqs, kind="stable")[-num_shared:]
    matches = required_prefix_matches(
        2.0 ** log_freqs[order].astype(np.float64), len(hashes), min_overlap
    )
    return {
        "fingerprint": fingerprint,
        "shingles": hashes[order].view(np.int64),
        "prefix": num_shared - min_overlap + matches,
        "matches": matches,
        "oddness": (-round(log_freqs.mean() * 2**20) << 32)
        + int.from_bytes(fingerprint[:4]),
    }
