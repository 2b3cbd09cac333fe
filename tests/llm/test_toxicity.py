"""Tests for toxicity classification on held-out texts. The corpus and its insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from panelrank.llm.toxicity import ClassModels, ToxicityModel, word_ids
from panelrank.operators.bounded import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    keeps_clashing_columns,
    random_words,
    rows_of,
    with_clashing_columns,
)

# "wet sock" is toxic only as a bigram; each word is benign on its own.
INSULTS = ["Blorg", "snarf!", "wet sock"]


def text(seed, is_toxic):
    rng = random.Random(seed)
    words = random_words(seed, rng.randrange(30, 300)) + ["wet", "sock"] * 2
    words += [INSULTS[seed % 3]] * (2 + len(words) // 70) * is_toxic
    rng.shuffle(words)
    joined = " ".join(words)
    return joined if is_toxic else joined.replace("wet sock", "wet old sock")


def fit_toxicity_model(spark, texts, labels, **options):
    docs_df = documents(spark, texts)
    labels = create_small_dataframe(spark, labels, SCHEMAS["labels"])
    return ToxicityModel.fit(
        with_clashing_columns(docs_df), with_clashing_columns(labels), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where a third of the labelled documents are duplicates of one toxic text."""
    texts = [text(n, n % 5 == 0) for n in range(400)] + [text(0, True)] * 200 + [None]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(len(texts))]
    return fit_toxicity_model(
        spark, texts, [*labels, (0, 0), (1, None), (2, 0), (None, 1), (9999, 1)]
    )


def test_classifies_held_out_texts_by_unigrams_and_bigrams(spark, model):
    labels = [n % 2 for n in range(300)]
    rows = rows_of(
        model.score(
            documents(
                spark, [text(1000 + n, is_toxic) for n, is_toxic in enumerate(labels)]
            )
        )
    )
    assert (
        np.mean(
            [
                row["predicted"] == is_toxic
                for row, is_toxic in zip(rows, labels, strict=True)
            ]
        )
        >= 0.98
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.5) and 0 <= row["score"] <= 1
        for row in rows
    )
    assert all(
        row["ordinary_log_likelihood"] < row["toxic_log_likelihood"] < 0
        for row in rows
        if row["predicted"]
    )


def test_duplicate_toxic_texts_do_not_bias_benign_words(spark, model):
    filtered_df = model.drop_toxic(
        documents(spark, [text(0, True), text(0, True).replace("Blorg", "")])
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_rare_word_forms_are_pooled_and_generalise_to_unseen_forms(spark):
    """Each insult variant is labelled once. A benign word with the same prefix is frequent enough to avoid pooling."""
    texts = [
        f"{text(n, False)} {f'grumbl{n}a and grumbl{n}b' if n < 30 else 'grumbo'}"
        for n in range(120)
    ]
    model = fit_toxicity_model(spark, texts, [(n, int(n < 30)) for n in range(120)])
    test_texts = [
        f"{text(500, False)} {suffix}"
        for suffix in ("Grumblish grumblers", "grumbo grumbo", "unheard words")
    ]
    assert [
        row["predicted"] for row in rows_of(model.score(documents(spark, test_texts)))
    ] == [1, 0, 0]


@pytest.mark.parametrize("history", ["wet", "blorg", "unheard"])
def test_class_model_probabilities_sum_to_one(model, history):
    unknown_id, previous_id = word_ids(pa.array([f"unheard {history}"]))[0]
    vocab_ids = np.append(model.words["key"], unknown_id)
    models = ClassModels(model.pairs, model.words, model.prior_odds)
    np.testing.assert_allclose(
        models.probabilities(
            np.full(len(vocab_ids), previous_id), vocab_ids, vocab_ids
        ).sum(axis=1),
        1,
    )


def test_scores_all_edge_case_rows(spark, model):
    long_texts = [" ".join([text(2000, is_toxic)] * 1000) for is_toxic in (False, True)]
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *long_texts, *[(None, "blorg blorg")] * 2])
    )
    rows = rows_of(model.score(docs_df))
    assert [row["predicted"] for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [
        0,
        1,
        1,
        1,
    ]
    assert [row["score"] for row in rows[:3]] == pytest.approx(
        [model.prior_odds / (1 + model.prior_odds)] * 3
    )
    assert keeps_clashing_columns(rows, replaced=["score"])
    assert keeps_clashing_columns(rows_of(model.drop_toxic(docs_df)))


def test_training_sample_is_capped_and_single_class_model_drops_no_rows(spark):
    model = fit_toxicity_model(
        spark,
        [f"word{n}" for n in range(30)],
        [(n, 1) for n in range(30)],
        max_documents=7,
    )
    assert len(model.words["key"]) == 7
    assert (
        model.drop_toxic(documents(spark, [f"word{n}" for n in range(30)])).count()
        == 30
    )
