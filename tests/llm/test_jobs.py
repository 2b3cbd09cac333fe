"""Tests for the corpus jobs on sample tables and empty tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest

from panelrank.errors import MissingInputError
from panelrank.llm import definitions, jobs
from panelrank.llm.pii_formats import find_spans_by_format
from tests.helpers import as_pandas, assert_same_rows, run_parametrised_cases
from tests.llm.corpora import run_corpus_sql, write_tables
from tests.llm.test_byte_bpe import reference_encoder

JOBS = [
    jobs.nearest_embeddings,
    jobs.embedding_duplicates,
    jobs.personal_data,
    jobs.languages,
    jobs.formatted_conversations,
    jobs.toxicity_scores,
    jobs.token_lengths,
    jobs.token_round_trip,
    jobs.source_mix,
    jobs.text_duplicates,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def run_and_join_documents(job, spark, data_dir):
    docs_pdf = pd.read_parquet(f"{data_dir}/documents.parquet")
    result_pdf = as_pandas(job(spark, data_dir))
    assert sorted(result_pdf.doc_id) == sorted(docs_pdf.doc_id)
    return docs_pdf.merge(result_pdf)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.nearest_embeddings, definitions.NEAREST_EMBEDDINGS),
        (jobs.embedding_duplicates, definitions.EMBEDDING_DUPLICATES),
        (jobs.text_duplicates, definitions.TEXT_DUPLICATES),
    ],
    ids=["nearest_embeddings", "embedding_duplicates", "text_duplicates"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, sql):
    actual = job(spark, medium_dir).toArrow()
    expected = run_corpus_sql(medium_dir, sql)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_pii_spans_are_counted_and_hashed(spark, medium_dir):
    result_pdf = run_and_join_documents(jobs.personal_data, spark, medium_dir)
    expected_spans = result_pdf.text.map(
        lambda text: ",".join(
            ":".join(map(str, span)) for span in find_spans_by_format(text)
        )
    )
    assert list(result_pdf.base_sha256) == list(expected_spans.map(sha256)) and list(
        result_pdf.spans
    ) == list(expected_spans)
    for kind in ("email", "ip", "card", "phone"):
        assert (
            list(result_pdf[f"n_{kind}"]) == list(expected_spans.str.count(kind))
            and result_pdf[f"n_{kind}"].any()
        )


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir):
    result_pdf = run_and_join_documents(jobs.languages, spark, medium_dir)
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.98


def test_toxicity_accuracy_and_recall_on_held_out_documents(spark, medium_dir):
    result_pdf = run_and_join_documents(jobs.toxicity_scores, spark, medium_dir)
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    held_out_pdf = result_pdf[result_pdf.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.95
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.6


def test_token_lengths_flags_documents_over_context_limit(spark, small_dir):
    result_pdf = run_and_join_documents(jobs.token_lengths, spark, small_dir)
    assert (
        list(result_pdf.over_limit) == list(result_pdf.n_tokens > 2048)
        and 0 < result_pdf.over_limit.mean() < 1
    )


def test_token_digests_match_tiktoken(spark, small_dir):
    result_pdf = run_and_join_documents(jobs.token_round_trip, spark, small_dir)
    expected_ids = result_pdf.text.map(
        reference_encoder(jobs.get_tokenizer_path(jobs.BYTE_RANKS_FILE))
    )
    assert list(result_pdf.n_tokens) == list(expected_ids.map(len))
    assert list(result_pdf.ids_sha256) == [
        sha256(" ".join(map(str, token_ids))) for token_ids in expected_ids
    ]
    assert list(result_pdf.decoded_sha256) == list(result_pdf.text.map(sha256))


def test_source_mix_preserves_corpus_size(spark, medium_dir):
    result_pdf = run_and_join_documents(jobs.source_mix, spark, medium_dir)
    source_stats_pdf = result_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert list(result_pdf["size"]) == [
        len(text.encode().split()) for text in result_pdf.text
    ]
    assert source_stats_pdf.target.sum() == pytest.approx(result_pdf["size"].sum())
    assert (
        np.abs(source_stats_pdf.taken - source_stats_pdf.target)
        <= source_stats_pdf["size"] / 2
    ).all()
    assert (result_pdf.taken <= 3 * result_pdf["size"]).all()


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("no_rows"))
    return run_parametrised_cases(
        request, test_job_runs_without_rows, lambda job: job(spark, data_dir).collect()
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_without_rows(outcomes, job):
    assert outcomes[frozenset([job])].result() == []


def test_error_message_names_missing_input(spark, small_dir, tmp_path):
    with pytest.raises(MissingInputError, match="documents"):
        jobs.languages(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        jobs.token_lengths(spark, small_dir, tokenizer_dir=str(tmp_path))
