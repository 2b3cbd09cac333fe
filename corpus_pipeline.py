"""Build a tokenized training mix from raw documents: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrank.llm import byte_bpe
from panelrank.llm.jaccard_join import drop_near_duplicates
from panelrank.llm.jobs import (
    BYTE_RANKS_FILE,
    SOURCE_WEIGHTS,
    fit_toxicity_model,
    read_corpus_table,
    get_tokenizer_path,
)
from panelrank.llm.mixing import mix_sources, word_count
from panelrank.llm.pii import redact_pii
from panelrank.runtime import build_session, resolve_output_dir
from panelrank.sources import files


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Nothing is dropped if the labels are missing a class. Duplicate rows
    are either all kept or all dropped.
    """
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping a single row with the smallest id in each group.

    Texts without words and rows without an id are kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. All rows are kept, and null text stays null."""
    return redact_pii(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source's share of words matches its weight.

    Repeated documents keep their ``doc_id``. A null source is a separate source, and null text has no words.
    """
    return mix_sources(docs, word_count(col("text")), SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and round-trip decoding check. Null text is treated as empty."""
    encoded_df = byte_bpe.encode(
        docs, get_tokenizer_path(BYTE_RANKS_FILE), with_decoded=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS decodes_to_text",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", redact),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, with each stage reading the previous stage's Parquet output.

    Tables are written to ``output_dir``, which defaults to a new subdirectory of the shared directory. Each
    write is atomic, and a rerun with the same ``output_dir`` resumes after the last completed stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    for name, stage in STAGES:
        path = f"{base_dir}/{name}.parquet"
        files.create_table_if_not_exists(
            spark, path, partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "sf_dir",
        metavar="TABLES",
        help="the folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "output_dir", metavar="OUT", help="the folder for each stage's table"
    )
    run(build_session(), **vars(parser.parse_args()))
