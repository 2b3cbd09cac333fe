"""End-to-end tests for the corpus pipeline on known cases. The texts, insult and email address are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CLASHING_COLUMNS,
    keeps_clashing_columns,
    random_words,
    rows_of,
    write_tables,
)

CLEAN = range(100)
TOXIC = range(100, 120)
COPY = 200
NEAR_COPY = 201
PRIVATE = 202
SOURCES = ("a", "b", None)
EDGE_CASE_IDS = range(300, 300 + len(EDGE_CASE_TEXTS))


def make_text(seed, *extra_words):
    return " ".join([*random_words(seed, 60), *extra_words])


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    texts = {n: make_text(n) for n in CLEAN} | {
        n: f"blorg {make_text(n, 'blorg')}" for n in TOXIC
    }
    texts |= {
        COPY: make_text(1),
        NEAR_COPY: make_text(2, "more"),
        PRIVATE: make_text(PRIVATE, "pat@example.org"),
    }
    texts |= dict(zip(EDGE_CASE_IDS, EDGE_CASE_TEXTS, strict=True))
    docs = [
        (n, text, None, SOURCES[n % 3], text and len(text) or None)
        for n, text in texts.items()
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in TOXIC)) for n in range(115)]
    write_tables(data_dir, documents=[*docs, docs[0], (None, "no id")], labels=labels)
    input_table = pq.read_table(data_dir / "documents.parquet")
    for name in CLASHING_COLUMNS:
        input_table = input_table.append_column(name, [["mine"] * len(input_table)])
    pq.write_table(input_table, data_dir / "documents.parquet")
    result = rows_of(corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out")))
    stages = [
        pq.read_table(data_dir / "out" / f"{name}.parquet").sort_by("doc_id")
        for name, _ in corpus_pipeline.STAGES
    ]
    return data_dir, input_table, stages, result


def test_intermediate_stages_preserve_input_schema(finished):
    _, input_table, stages, _ = finished
    for stage in stages[:-1]:
        assert (stage.schema.names, stage.schema.types) == (
            input_table.schema.names,
            input_table.schema.types,
        )
        assert keeps_clashing_columns(stage.to_pylist())


def test_removes_only_toxic_and_duplicate_documents(finished):
    filtered, deduplicated, *_ = finished[2]
    assert filtered["doc_id"].to_pylist() == [
        0,
        *CLEAN,
        COPY,
        NEAR_COPY,
        PRIVATE,
        *EDGE_CASE_IDS,
        None,
    ]
    assert deduplicated["doc_id"].to_pylist() == [*CLEAN, PRIVATE, *EDGE_CASE_IDS, None]


def test_redaction_changes_only_pii(finished):
    before, after = (stage.to_pylist() for stage in finished[2][1:3])
    (changed,) = [new for old, new in zip(before, after, strict=True) if old != new]
    assert (changed["text"], changed["n_chars"]) == (
        make_text(PRIVATE, "[EMAIL]"),
        len(make_text(PRIVATE, "[EMAIL]")),
    )


def test_source_mix_matches_weights_and_is_fully_tokenized(finished):
    _, _, stages, result = finished
    mixed_rows = stages[3].to_pylist()
    word_counts = [
        sum(
            len((row["text"] or "").split())
            for row in mixed_rows
            if row["source"] == source
        )
        for source in SOURCES
    ]
    assert [count / sum(word_counts) for count in word_counts] == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=0.01
    )
    assert [row["doc_id"] for row in result] == [row["doc_id"] for row in mixed_rows]
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["token_ids"])
        for row in result
    )


def test_rerun_reuses_saved_stage_outputs(spark, finished):
    data_dir, _, _, result = finished
    original_mtimes = {path: path.stat().st_mtime_ns for path in data_dir.rglob("*")}
    assert (
        rows_of(corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out")))
        == result
    )
    assert {
        path: path.stat().st_mtime_ns for path in data_dir.rglob("*")
    } == original_mtimes


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).count() == 0
