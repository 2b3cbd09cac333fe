"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrank.operators.bounded import create_small_dataframe

DETERMINISTIC_SETTINGS = settings(
    derandomize=True, deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Names that the operators use for their own columns.
CLASHING_COLUMNS = (
    "id",
    "size",
    "count",
    "key",
    "row",
    "block",
    "draw",
    "col",
    "score",
    "copies",
    "fingerprint",
    "digest",
    "spans",
    "pii",
    "learned_pii",
    "mix_plan",
    "stretch",
    "vector",
    "shard",
    "token_ids",
    "n_tokens",
    "component_id",
    "odd.name",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "It's 12:30 -- isn't it?!  They'RE \"late\"...\n\n\tAgain,\r\n'tis so. ",
    "ΟΔΟΣ İstanbul straße ẞ J\u030c e\u0301 Привет, мир! 你好，世界。 🙂👩\u200d👩\u200d👧",
    "no\u00a0break \u2003 em\u3000wide \u0085next \x1c\x00\x7f ½ Ⅷ ٣",
    "before<|endoftext|>after\n\n<|endoftext|> <|startoftext|> <|ENDOFTEXT|> endoftext|>",
    "a" * 3000 + " " * 700 + "!?" * 400 + "7" * 500,
]


def random_words(seed, count, vocab_size=5000):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def documents(spark, texts):
    """Build a DataFrame of ``doc_id`` and ``text`` from strings or (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def keeps_clashing_columns(rows, replaced=()):
    return all(
        row[name] == "mine"
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in replaced
    )


def rows_of(df, order_by="doc_id"):
    """Collect the rows as dictionaries, sorted by ``order_by`` with nulls last."""
    return df.toArrow().sort_by(order_by).to_pylist()


def write_tables(folder, **tables):
    """Write every corpus table to ``folder``, leaving a table empty if no rows are given for it."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def run_corpus_sql(folder, sql):
    """Run a DuckDB query against the corpus tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(folder) / f"{name}.parquet")).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
