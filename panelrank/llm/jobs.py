"""Jobs that run each operator with its production settings on a directory of tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text). Jobs with large outputs
return counts and hashes instead, which can be used to compare runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from panelrank.errors import MissingInputError
from panelrank.llm import byte_bpe
from panelrank.llm.arrays import is_finite_vector
from panelrank.llm.chat import format_conversations
from panelrank.llm.embedding_dedup import find_near_duplicate_vectors
from panelrank.llm.jaccard_join import cluster_by_jaccard
from panelrank.llm.language_id import LanguageModel
from panelrank.llm.mixing import plan_mix, word_count
from panelrank.llm.pii import find_pii
from panelrank.llm.pii_formats import PII_KINDS
from panelrank.llm.pivot_search import top_inner_products
from panelrank.llm.token_counts import count_tokens
from panelrank.llm.toxicity import ToxicityModel
from panelrank.runtime import checkpoint_frame
from panelrank.sources import files
from panelrank.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find each query vector's top ``k`` neighbours by inner product, excluding itself.

    Queries are the vectors whose id is a multiple of ``query_every``. Components are scaled by 1024
    and floored, so that scores are exact integers on any machine.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    vectors = embeddings.selectExpr(
        "vec_id", "transform(embedding, x -> floor(1024 * double(x))) AS embedding"
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its connected component and a keep flag."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a hash of the format-matched spans, plus all spans as a string."""

    def serialise_spans_sql(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs_with_pii = find_pii(read_corpus_table(spark, data_dir, "documents"))
    return docs_with_pii.withColumn(
        "base", expr("filter(pii, span -> NOT span.learned)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({serialise_spans_sql('base')}, 256) AS base_sha256",
        f"{serialise_spans_sql('pii')} AS spans",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents from training."""
    scored = fit_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    context_length: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed ``context_length``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = count_tokens(
        docs, get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > context_length).alias("over_limit"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.encode(
        docs, get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str, max_epochs: int = 3) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = checkpoint_frame(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    mix_plan = plan_mix(doc_sizes, col("size"), SOURCE_WEIGHTS, max_epochs=max_epochs)
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def text_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's five-word shingle count, near-duplicate cluster and link count."""
    return cluster_by_jaccard(
        read_corpus_table(spark, data_dir, "documents"), threshold
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as tagged text, with a loss mask that selects the assistant's messages."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def fit_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the documents in ``folder``, using four fifths of their labels."""
    train_labels = read_corpus_table(spark, folder, "labels").filter(
        _assign_fold(5) != 0
    )
    return ToxicityModel.fit(
        read_corpus_table(spark, folder, "documents"), train_labels
    )


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(files.require_path(spark, table_path(folder, name), name))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    path = os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if not os.path.isfile(path):
        raise MissingInputError(
            f"the vocabulary was not found at {path}; name its folder or set TOKENIZER_DIR"
        )
    return path


def _assign_fold(count: int) -> Column:
    return crc32(col("doc_id").cast("string")) % count
