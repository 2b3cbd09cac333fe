"""Toxicity scoring by the log-likelihood ratio of two Kneser-Ney models, trained on toxic and ordinary text.

Each class interpolates bigrams with unigrams, and both back off to a shared unigram distribution.
All counts are continuation counts (Kneser and Ney 1995): a bigram counts once per distinct context
(the two words on either side of it), so duplicate documents and boilerplate count only once.

Per-class counts are used only for *discriminative* n-grams (flagged in the ``telling`` column), whose
rates differ significantly between the classes. All others, especially rare ones, pass their full count
to the next lower order (as in Siivola, Hirsimäki and Virpioja 2007) and end up in the shared counts.
There they are equally likely under both classes, so sampling noise and the language mix of the labelled
data do not outweigh a few insults.

Insults are inflected, and in a small labelled set each form is too rare to be significant. Words that
are not discriminative on their own are therefore pooled by prefix. A discriminative pool is treated as
a single word, its *stem*, which also covers forms not seen in training.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from panelrank.llm.arrays import (
    WorkerLocal,
    block_udf,
    iter_block_slices,
    column,
    sizes_to_offsets,
    get_lengths,
    segment_sums,
    clean_text_column,
)
from panelrank.llm.frequent import collect_most_frequent
from panelrank.llm.scratch import Store, scratch_tables

CLASSES = ("toxic", "ordinary")
DISCOUNT = 0.75
# An n-gram is discriminative if a likelihood-ratio test shows that its rate in one class is more than this
# many times its rate in the other. The significance level is 1% for words, and 0.01% for bigrams, which are
# far more numerous, and for stems, to which one document can contribute several words.
DISCRIMINATIVE_RATIO = 2.0
WORD_STATISTIC, STRICT_STATISTIC = 6.63, 15.14
STEM_LENGTH = 5
# The log-odds of a long text are normalised to this many words.
REFERENCE_WORDS = 100

_WORD_RE = re.compile(r"\w+")
_NUM_WORD_IDS = 2**31
_OCCURRENCES_SCHEMA = "is_toxic boolean, key bigint, stem int, context int, new_pair boolean, new_word boolean"
_DOC_FREQUENCY_COLUMNS = tuple(f"{name}_with_word" for name in CLASSES)
_SCORE_COLUMNS = ("score", "toxic_log_likelihood", "ordinary_log_likelihood")


@dataclass(frozen=True)
class ToxicityModel:
    """Columnar counts of discriminative bigrams (``pairs``) and unigrams (``words``), plus the prior odds of toxicity."""

    pairs: dict[str, np.ndarray]
    words: dict[str, np.ndarray]
    prior_odds: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        max_documents: int = 10_000,
        max_entries: int = 1_000_000,
    ) -> "ToxicityModel":
        """Fit on the full texts of a hash-based sample of at most ``max_documents`` labelled ids per class.

        Label 1 is toxic and 0 is ordinary. Other labels and null ids are ignored, and an id with both
        labels is toxic. The model keeps up to ``max_entries`` of the most frequent bigrams and as many words.
        If either class has no text, no n-gram is discriminative and every text is predicted ordinary.
        """
        labels_df = labels.select(
            column(labels, id_column).alias("id"),
            column(labels, label_column).alias("label"),
        )
        texts_df = docs.select(
            column(docs, id_column).alias("id"),
            clean_text_column(docs, text_column).alias("text"),
        )
        with scratch_tables(docs.sparkSession) as store:
            classes_df = store(
                labels_df.filter("int(label) IN (0, 1)")
                .groupBy("id")
                .agg(F.expr("max(int(label)) = 1 AS is_toxic"))
                .join(texts_df, "id", "left_semi")
            )
            class_counts = classes_df.agg(
                F.expr("count_if(is_toxic)"), F.expr("count_if(NOT is_toxic)")
            ).first()
            sample_df = texts_df.join(
                broadcast(_sample_per_class(classes_df, class_counts, max_documents)),
                "id",
            )
            tables = [
                collect_most_frequent(table, max_entries).sort_by("key")
                for table in _count_ngrams(sample_df, store)
            ]
        columns = [
            {name: table[name].to_numpy() for name in table.column_names}
            for table in tables
        ]
        # Cap the prior odds below one so that a text with no evidence is predicted ordinary.
        return cls(
            *columns, prior_odds=min((class_counts[0] + 1) / (class_counts[1] + 1), 0.5)
        )

    def score(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and each class's per-word log-likelihood.

        The score is ``sigmoid(log_odds / (1 + words / 100))``. It depends only on the text, which is never
        truncated. A text that is null or has no words gets the prior as its score and log-likelihoods
        of 0. All rows and columns are preserved, and empty input produces empty output.
        """
        scores = self._scores(docs, text_column)
        return docs.withColumns(
            {name: scores[name] for name in _SCORE_COLUMNS}
            | {"predicted": (scores["score"] >= 0.5).cast("int")}
        )

    def drop_toxic(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Keep only the rows that ``score`` predicts to be ordinary, leaving the schema unchanged."""
        return docs.filter(self._scores(docs, text_column)["score"] < 0.5)

    def _scores(self, docs: DataFrame, text_column: str) -> Column:
        models = WorkerLocal(
            docs.sparkSession, ClassModels, self.pairs, self.words, self.prior_odds
        )
        return block_udf(
            models, ", ".join(f"{name} double" for name in _SCORE_COLUMNS)
        )(clean_text_column(docs, text_column))


class ClassModels:
    """Probability tables for both classes, with one row per class and a final column for unknown entries."""

    def __init__(
        self,
        bigrams: dict[str, np.ndarray],
        words: dict[str, np.ndarray],
        prior_odds: float,
    ):
        self._prior = math.log(prior_odds)
        self._words = pd.Index(words["key"])
        self._pairs = pd.Index(bigrams["key"])

        counts = np.array([np.append(words[name], 0) for name in CLASSES], float)
        discounted_counts = np.maximum(counts - DISCOUNT, 0) * np.append(
            words["telling"], False
        )
        backoff_counts = (counts - discounted_counts).sum(axis=0)
        shared_probs = (backoff_counts + DISCOUNT) / (backoff_counts + DISCOUNT).sum()
        class_probs = discounted_counts / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        )
        self._word_probability = (
            class_probs + (1 - class_probs.sum(axis=1, keepdims=True)) * shared_probs
        )

        histories, history_indices = np.unique(
            bigrams["key"] // _NUM_WORD_IDS, return_inverse=True
        )
        class_probs = [
            np.maximum(bigrams[name] - DISCOUNT, 0)
            / np.maximum(bigrams[f"{name}_history"], 1)
            for name in CLASSES
        ]
        self._histories = pd.Index(histories)
        self._pair_probability = np.array(
            [np.append(probs, 0) for probs in class_probs]
        )
        self._backoff = np.array(
            [
                1 - np.bincount(history_indices, probs, len(histories) + 1)
                for probs in class_probs
            ]
        )

    def probabilities(
        self, previous_words: np.ndarray, words: np.ndarray, stems: np.ndarray
    ) -> np.ndarray:
        """Return P(word | previous word) for each class. Out-of-vocabulary words fall back to their stems."""
        word_indices = self._words.get_indexer(words)
        word_indices[word_indices < 0] = self._words.get_indexer(
            stems[word_indices < 0]
        )
        bigram_probs = self._pair_probability[
            :, self._pairs.get_indexer(previous_words * _NUM_WORD_IDS + words)
        ]
        backoff = self._backoff[:, self._histories.get_indexer(previous_words)]
        return bigram_probs + backoff * self._word_probability[:, word_indices]

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, stems, offsets = word_ids(texts)
        log_probs = np.log(
            self.probabilities(_shift_words(words, offsets, -1), words, stems)
        )
        (toxic, ordinary), lengths = (
            segment_sums(row, offsets) for row in log_probs
        ), np.diff(offsets)
        log_odds = (toxic - ordinary + self._prior) / (1 + lengths / REFERENCE_WORDS)
        score = np.exp(-np.logaddexp(0, -log_odds))
        mean_log_probs = [total / np.maximum(lengths, 1) for total in (toxic, ordinary)]
        return pa.StructArray.from_arrays([score, *mean_log_probs], _SCORE_COLUMNS)


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into lowercase alphanumeric words and return the word hashes, stem hashes and per-text offsets."""
    word_lists = pa.array(
        (_WORD_RE.findall(text.lower()) for text in texts.to_pylist()),
        pa.list_(pa.string()),
    )
    words = pc.dictionary_encode(word_lists.flatten())
    prefixes = pc.utf8_slice_codeunits(words.dictionary, 0, STEM_LENGTH)
    indices = words.indices.to_numpy()
    return (
        _hash_words(words.dictionary, seed=0)[indices],
        _hash_words(prefixes, seed=1)[indices],
        sizes_to_offsets(get_lengths(word_lists)),
    )


def _hash_words(words: pa.Array, seed: int) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(False)
    return (
        np.fromiter(map(xxhash.xxh32_intdigest, word_bytes, repeat(seed)), np.int64)
        % _NUM_WORD_IDS
    )


def _shift_words(words: np.ndarray, offsets: np.ndarray, distance: int) -> np.ndarray:
    """Return the word ``distance`` positions after each word, or 0 if that position is outside its text."""
    positions = np.arange(len(words)) + distance
    lengths = np.diff(offsets)
    in_bounds = (positions >= np.repeat(offsets[:-1], lengths)) & (
        positions < np.repeat(offsets[1:], lengths)
    )
    return np.where(in_bounds, np.roll(words, -distance), 0)


def _sample_per_class(
    classes_df: DataFrame, class_counts: tuple[int, int], limit: int
) -> DataFrame:
    """Select the ``limit`` ids with the lowest hashes in each class. A loose hash pre-filter keeps the sort small."""
    hashed_df = classes_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("id"), 11) / float(1 << 53)
    )
    toxic_df, ordinary_df = (
        hashed_df.filter(
            (col("is_toxic") == is_toxic) & (col("draw") * count < 2 * limit + 100)
        )
        .orderBy("draw", "id")
        .limit(limit)
        for is_toxic, count in zip((True, False), class_counts, strict=True)
    )
    return toxic_df.union(ordinary_df).drop("draw")


def _extract_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per word with its bigram key, stem, context hash and per-document first-occurrence flags."""
    for batch in batches:
        for block in iter_block_slices(get_lengths(batch["text"])):
            words, stems, offsets = word_ids(batch["text"][block])
            doc_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            bigrams, context = _shift_words(
                words, offsets, -1
            ) * _NUM_WORD_IDS + words, np.zeros_like(words)
            for distance in (-3, -2, 1, 2):
                context = (
                    context * 1_000_003 + _shift_words(words, offsets, distance)
                ) % _NUM_WORD_IDS
            is_first_occurrence = {
                f"new_{name}": ~pd.DataFrame({"document": doc_indices, "key": keys})
                .duplicated()
                .to_numpy()
                for name, keys in (("pair", bigrams), ("word", words))
            }
            keys = {
                "key": bigrams,
                "stem": stems.astype(np.int32),
                "context": context.astype(np.int32),
            }
            yield pa.record_batch(
                {"is_toxic": batch["is_toxic"][block].take(doc_indices)}
                | keys
                | is_first_occurrence
            )


def _count_ngrams(sample_df: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Return the counts of discriminative bigrams, with their history (first word) totals, and of all unigrams."""
    count_exprs = {
        f"{name}{suffix}": f"count_if({class_filter} AND {condition})"
        for name, class_filter in zip(
            CLASSES, ("is_toxic", "NOT is_toxic"), strict=True
        )
        for suffix, condition in (
            ("", "true"),
            ("_with_pair", "new_pair"),
            ("_with_word", "new_word"),
        )
    }
    bigrams_df = store(
        sample_df.mapInArrow(_extract_occurrences, _OCCURRENCES_SCHEMA)
        .groupBy("is_toxic", "key", "context")
        .agg(*(F.max(name).alias(name) for name in ("stem", "new_pair", "new_word")))
        .groupBy("key")
        .agg(
            F.max("stem").alias("stem"),
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
        )
    )
    class_totals = bigrams_df.agg(*map(F.sum, _DOC_FREQUENCY_COLUMNS)).first()
    bigrams_df = bigrams_df.select(
        "*",
        _is_discriminative(
            [col(f"{name}_with_pair") for name in CLASSES],
            class_totals,
            STRICT_STATISTIC,
        ),
    )
    history = F.expr(f"key DIV {_NUM_WORD_IDS} AS history")
    history_totals_df = bigrams_df.groupBy(history).agg(
        *(F.sum(name).alias(f"{name}_history") for name in CLASSES)
    )
    discriminative_df = (
        bigrams_df.filter("telling")
        .select("key", *CLASSES, history)
        .join(history_totals_df, "history")
        .drop("history")
    )
    words_df = bigrams_df.groupBy(F.expr(f"key % {_NUM_WORD_IDS} AS key")).agg(
        *(
            F.expr(f"sum(if(telling, least({name}, 1), {name})) AS {name}")
            for name in CLASSES
        ),
        *(F.sum(name).alias(name) for name in _DOC_FREQUENCY_COLUMNS),
        F.max("stem").alias("stem"),
    )
    words_df = _pool_by_stem(store(words_df), class_totals)
    return tuple(
        store(df.withColumn("count", F.expr("toxic + ordinary")))
        for df in (discriminative_df, words_df)
    )


def _pool_by_stem(words_df: DataFrame, class_totals: tuple[int, int]) -> DataFrame:
    """Flag discriminative words, and replace the others with their stem if their pooled counts are discriminative."""
    words_df = words_df.select(
        "*",
        _is_discriminative(
            list(map(col, _DOC_FREQUENCY_COLUMNS)), class_totals, WORD_STATISTIC
        ),
    )
    is_discriminative_stem = _is_discriminative(
        list(map(F.sum, _DOC_FREQUENCY_COLUMNS)), class_totals, STRICT_STATISTIC
    )
    candidates_df = words_df.filter("NOT telling")
    columns = ["key", *CLASSES, "telling"]
    stems_df = (
        candidates_df.groupBy("stem")
        .agg(*(F.sum(name).alias(name) for name in CLASSES), is_discriminative_stem)
        .filter("telling")
    )
    unpooled_df = (
        words_df.filter("telling")
        .select(columns)
        .union(candidates_df.join(stems_df, "stem", "left_anti").select(columns))
    )
    return unpooled_df.unionByName(stems_df.withColumnRenamed("stem", "key"))


def _is_discriminative(
    doc_freqs: list[Column], class_totals: tuple[int, int], critical_value: float
) -> Column:
    """Apply a likelihood-ratio test to an n-gram's per-class document frequencies, relative to each class's text volume."""
    is_significant = lit(False)
    for target, other in ((0, 1), (1, 0)) if all(class_totals) else ():
        expected_share = (
            DISCRIMINATIVE_RATIO
            * class_totals[target]
            / (DISCRIMINATIVE_RATIO * class_totals[target] + class_totals[other])
        )
        total = doc_freqs[target] + doc_freqs[other]
        statistic = 2 * sum(
            when(observed > 0, observed * log(observed / expected)).otherwise(0)
            for observed, expected in (
                (doc_freqs[target], total * expected_share),
                (doc_freqs[other], total * (1 - expected_share)),
            )
        )
        is_significant |= (
            doc_freqs[target] > greatest(total * expected_share, lit(1))
        ) & (statistic > critical_value)
    return is_significant.alias("telling")
