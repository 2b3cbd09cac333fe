"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984).

Each language is modelled as a tree of byte contexts. A text is assigned the language whose tree would
compress it into the fewest bits. Spark counts the contexts over all labelled texts, and the trees are
not updated during scoring.

An n-gram of up to seven bytes is packed into one integer: a sentinel 1 followed by its bytes. Shifting
out the last byte gives that byte's context, and the empty context is encoded as 1.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from panelrank.llm.arrays import (
    WorkerLocal,
    block_udf,
    iter_block_slices,
    get_byte_buffer,
    column,
    get_lengths,
    segment_sums,
    clean_text_column,
)
from panelrank.llm.frequent import collect_most_frequent
from panelrank.llm.scratch import scratch_tables

UNDETERMINED_LANGUAGE = "und"
MAX_ORDER = 6
_BLOCK_BYTES = 2 << 20
_WINDOW_COUNTS_SCHEMA = "language string, window bigint, count bigint"


class ContextTree:
    """PPM code lengths for one language, using escape method C with exclusion.

    A context's escape weight is its number of distinct following bytes. After an escape, those bytes
    are excluded from the shorter context. Because the counts are static, the bits saved by exclusion
    are precomputed and subtracted from the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._order = order
        self._strings = pd.Index(ngrams)
        contexts, context_indices, distinct_counts = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        self._contexts = pd.Index(contexts)
        weights = np.bincount(context_indices, counts) + distinct_counts
        self._byte_bits = np.log2(weights[context_indices] / counts)
        excluded = np.bincount(
            context_indices, counts[self._strings.get_indexer(_drop_first_byte(ngrams))]
        )
        backoff_weights = weights[
            self._contexts.get_indexer(_drop_first_byte(contexts))
        ]
        # The empty context backs off to a uniform distribution over the bytes not yet excluded.
        self._escape_bits = np.log2(
            weights
            / distinct_counts
            * np.where(
                contexts == 1, 256 - distinct_counts, 1 - excluded / backoff_weights
            )
        )

    def bits(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length of each window's last byte, given the preceding bytes."""
        bits = np.zeros(len(windows))
        pending = np.arange(len(windows))
        for length in range(self._order + 1, 0, -1):
            ngrams = _last_bytes(windows[pending], length)
            nodes = self._strings.get_indexer(ngrams)
            seen = nodes >= 0
            bits[pending[seen]] += self._byte_bits[nodes[seen]]
            pending = pending[~seen]
            contexts = self._contexts.get_indexer(ngrams[~seen] >> 8)
            bits[pending] += np.where(contexts >= 0, self._escape_bits[contexts], 0)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier backed by per-language counts of n-grams of up to ``order + 1`` bytes."""

    counts: dict[str, tuple[np.ndarray, np.ndarray]]
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_column: str = "text",
        language_column: str = "lang",
        order: int = 4,
        max_nodes: int = 1_000_000,
    ) -> "LanguageModel":
        """Count contexts of up to ``order`` bytes over the full text of each row with a non-null language.

        ``max_nodes`` bounds the model size and is split equally across languages. A tree over its limit
        is pruned of its rarest n-grams and backs off to shorter contexts. Duplicate rows are all counted.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
        labelled = docs.select(
            column(docs, language_column).cast("string").alias("language"),
            clean_text_column(docs, text_column).alias("text"),
        ).filter("language IS NOT NULL")
        suffixes = array(
            *(_last_bytes(col("window"), length) for length in range(1, order + 2))
        )
        ngram_counts = (
            labelled.mapInArrow(
                lambda batches: _count_windows(batches, order), _WINDOW_COUNTS_SCHEMA
            )
            .groupBy("language", "window")
            .agg(F.sum("count").alias("count"))
            .select("language", explode(suffixes).alias("string"), "count")
            .groupBy("language", "string")
            .agg(F.sum("count").alias("count"))
        )
        with scratch_tables(docs.sparkSession) as store:
            nodes = collect_most_frequent(
                store(ngram_counts), max_nodes, per="language"
            ).sort_by("string")
        trees = {
            lang: nodes.filter(pc.field("language") == lang)
            for lang in nodes["language"].unique().to_pylist()
        }
        return cls(
            {
                lang: (
                    trees[lang]["string"].to_numpy(),
                    trees[lang]["count"].to_numpy(),
                )
                for lang in trees
            },
            order,
        )

    def predict(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, its posterior probability ``score`` under equal priors, and ``bits_per_byte``.

        Predictions use only the text, which is never truncated. If the text is null or has no letters,
        or the model has no languages, the result is ``und`` with score 0 and null bits. Ties go to the
        language whose name sorts first. All rows and columns are preserved; empty input gives empty output.
        """
        classifier = WorkerLocal(
            docs.sparkSession, _Classifier, self.counts, self.order
        )
        classify = block_udf(
            classifier,
            "lang_pred string, score double, bits_per_byte double",
            _BLOCK_BYTES,
        )
        prediction = classify(clean_text_column(docs, text_column))
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
        )


def byte_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed window of ``order + 1`` bytes ending at each byte, and the text offsets.

    Windows are zero-padded at the start of each text.
    """
    data, offsets = get_byte_buffer(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data, np.zeros(1, np.uint8)])
    windows = np.ndarray(len(data), ">i8", padded, strides=(1,)) & (
        256 ** (order + 1) - 1
    )
    for position in range(order):
        windows[offsets[:-1][np.diff(offsets) > position] + position] &= (
            256 ** (position + 1) - 1
        )
    return windows, offsets


class _Classifier:
    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int):
        self._order = order
        self._names = pa.array([*sorted(counts), UNDETERMINED_LANGUAGE])
        self._trees = [ContextTree(*counts[lang], order) for lang in sorted(counts)]

    def __call__(self, texts: pa.Array) -> pa.Array:
        windows, offsets = byte_windows(texts, self._order)
        encoded = pc.dictionary_encode(pa.array(windows))
        unique_windows = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        code_lengths = [
            segment_sums(tree.bits(unique_windows)[indices], offsets)
            for tree in self._trees
        ]
        bits = np.array(code_lengths or [np.zeros(len(texts))])
        min_bits = bits.min(axis=0)
        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self._trees)
        columns = {
            "lang_pred": self._names.take(
                np.where(is_classifiable, bits.argmin(axis=0), len(self._trees))
            ),
            "score": pa.array(
                np.where(is_classifiable, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0)
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(np.diff(offsets), 1), mask=~is_classifiable
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _count_windows(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            block_counts = (
                np.unique(byte_windows(texts[block], order)[0], return_counts=True)
                for block in iter_block_slices(get_lengths(texts), _BLOCK_BYTES)
            )
            windows, counts = map(np.concatenate, zip(*block_counts, strict=True))
            windows, indices = np.unique(windows, return_inverse=True)
            counts = np.bincount(indices, counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(windows)),
                    "window": windows,
                    "count": counts,
                }
            )


def _last_bytes(window, length: int):
    """Return a window's last ``length`` bytes as a packed n-gram; accepts Spark columns and NumPy arrays."""
    return window % 256**length + 256**length


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    sentinels = 256 ** np.arange(MAX_ORDER + 2)
    sentinel = sentinels[np.maximum(np.searchsorted(sentinels, ngrams, "right") - 2, 0)]
    return ngrams % sentinel + sentinel
