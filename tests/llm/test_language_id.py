"""Tests for language identification: code lengths against a reference PPM coder, and edge-case predictions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelrank.llm.language_id import ContextTree, LanguageModel
from panelrank.operators.bounded import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    rows_of,
    with_clashing_columns,
)

ORDER = 3
TRAINING = [
    ("en", "the cat sat on the mat and then the other cat went there"),
    ("en", "this is the thing that they thought"),
    ("en", "this is the thing that they thought"),
    (
        "de",
        "die Katze saß auf der Matte und dann ging die andere Katze über die Straße",
    ),
    ("de", None),
    ("fr", ""),
    (None, "zzz zzz zzz"),
]


def ngram_contexts(text):
    padded = b"\0" * ORDER + text.encode()
    for end in range(ORDER, len(padded)):
        yield [padded[end - length : end] for length in range(ORDER, -1, -1)], padded[
            end
        ]


def reference_bits(language, text):
    context_counts = defaultdict(Counter)
    for training_text in (
        sample for lang, sample in TRAINING if lang == language and sample
    ):
        for contexts, byte in ngram_contexts(training_text):
            for context in contexts:
                context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in ngram_contexts(text):
        excluded = set()
        for counts in filter(None, (context_counts[context] for context in contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def fit_language_model(spark, rows=TRAINING, **options):
    return LanguageModel.fit(
        with_clashing_columns(
            create_small_dataframe(spark, rows, "lang string, text string")
        ),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(spark, order=ORDER)


def test_predictions_match_reference_code_lengths(spark, model):
    texts = [
        "the other thing",
        "über die Matte",
        "t",
        "zebra",
        "and then " * 30_000,
        *EDGE_CASE_TEXTS[3:],
    ]
    rows = rows_of(model.predict(documents(spark, texts)))
    assert [row["lang_pred"] for row in rows[:2]] == ["en", "de"]
    for row in rows:
        (min_bits, expected_lang), (max_bits, _) = sorted(
            (reference_bits(lang, row["text"]), lang) for lang in ("de", "en")
        )
        assert row["lang_pred"] == expected_lang
        assert row["bits_per_byte"] * len(row["text"].encode()) == pytest.approx(
            min_bits
        )
        assert row["score"] == pytest.approx(1 / (1 + 2 ** (min_bits - max_bits)))


def test_pruned_tree_respects_max_nodes_and_probabilities_sum_to_one(spark, model):
    pruned = fit_language_model(spark, order=ORDER, max_nodes=100)
    assert (
        sum(len(ngrams) for ngrams, _ in pruned.counts.values())
        <= 100
        < len(model.counts["en"][0])
    )
    for counts in (model.counts["en"], pruned.counts["en"]):
        for context in (b"the", b"e c", b"qqt", b"\0\0\0"):
            windows = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(
                -ContextTree(*counts, ORDER).bits(windows)
            ).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined_and_all_rows_are_preserved(
    spark, model
):
    docs_df = with_clashing_columns(
        documents(
            spark, [None, "", "12 + 3 = 15 🙂", (7, "你"), (7, "你"), (None, "the")]
        )
    )
    rows = rows_of(model.predict(docs_df))
    assert [
        (row["lang_pred"], row["score"], row["bits_per_byte"]) for row in rows[:3]
    ] == [("und", 0, None)] * 3
    assert (
        rows[3] == rows[4]
        and rows[3]["lang_pred"] != "und"
        and rows[5]["lang_pred"] == "en"
    )
    assert keeps_clashing_columns(rows, replaced=["score"])


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark, model):
    docs_df = documents(spark, ["the cat"])
    tied_model = LanguageModel(dict.fromkeys(("zz", "aa"), model.counts["en"]), ORDER)
    assert tuple(tied_model.predict(docs_df).first()[2:4]) == ("aa", 0.5)
    assert tuple(fit_language_model(spark, rows=[]).predict(docs_df).first()[2:4]) == (
        "und",
        0,
    )
