"""Input table schemas, and readers that raise descriptive errors."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelrank.errors import MissingInputError
from panelrank.functions.scalars import quoted
from panelrank.operators.columns import KEYS, LABEL, require_columns
from panelrank.sources import files
from panelrank.sources.csv_files import csv_header, scan_csv

# The two feature pipelines. They share column names, but the columns have different semantics.
FEED = "feature_rows"
TRAINING_TABLE = "training_table"
PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*PRICES, "adj_close", "volume", "dividends", "stock_splits")
FEED_FEATURES = (
    "volume",
    "market_cap",
    "pe_ratio",
    "eps",
    "beta",
    "sentiment",
    "momentum_rsi",
    "momentum_roc",
    "trend_macd",
    "trend_trix",
    "trend_aroon_ind",
    "volatility_atr",
    "volatility_kcw",
    "volatility_bbhi",
)


def _schema_ddl(columns: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{column} {data_type}" for column in columns)


BAR_VALUES_SCHEMA = _schema_ddl(BAR_VALUES, "double")
SCHEMAS = {
    "price_bars": f"bar_id bigint, ticker string, trade_date date, {BAR_VALUES_SCHEMA}, fetched_at timestamp",
    "quote_batches": f"batch_id bigint, trade_date date, tickers array<string>, {_schema_ddl(BAR_VALUES, 'array<double>')}",
    "ticker_lists": "ticker string, list_name string",
    "company_info": "ticker string, info_json string",
    "news_responses": "response_id bigint, ticker string, as_of_date date, response_json string, fetched_at timestamp",
    "sentiment_lexicon": "term string, term_kind string, strength double",
    "feature_rows": (
        f"ticker string, trade_date date, {_schema_ddl(FEED_FEATURES, 'double')}, return_7d double, landed_at timestamp"
    ),
    "score_log": "ticker string, trade_date date, score double, return_7d double",
    "ranker_inputs": "feature string, input_order int, center double, spread double",
    "ranker_trees": (
        "tree_id bigint, model_name string, split_features array<string>, thresholds array<double>, "
        "split_gains array<double>, leaf_values array<double>, leaf_counts array<bigint>, "
        # IDs of the internal nodes; null for a complete tree.
        "split_nodes array<bigint>"
    ),
    "stored_recommendations": (
        "recommendation_id bigint, ticker string, recommendation_date date, model_score double, "
        "rank_position int, holding_period_days int, created_at timestamp"
    ),
    "recommendation_docs": "document_id bigint, published_at timestamp, document_json string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, require: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema.

    Columns missing from the files are read as null, or raise an error if listed in ``require``.
    """
    path = files.require_path(spark, table_path(data_dir, name), name)
    if require:
        require_columns(_read_with_inferred_schema(spark, path), require, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def landed_bar_count(spark: SparkSession, data_dir: str) -> int:
    """Return the row count of ``price_bars``, an upper bound on the size of any panel built from it."""
    return read_table(spark, data_dir, "price_bars").count()


def detect_feature_pipeline(spark: SparkSession, data_dir: str) -> str:
    """Detect whether ``data_dir`` holds the prepared feed (preferred) or the output of ``build_training_table``."""
    has_feed = files.exists(spark, table_path(data_dir, FEED))
    return (
        TRAINING_TABLE
        if not has_feed and files.exists(spark, f"{data_dir}/{TRAINING_TABLE}")
        else FEED
    )


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table in ``data_dir``, with all feature columns present in its files."""
    if detect_feature_pipeline(spark, data_dir) == TRAINING_TABLE:
        return read_training_table(spark, f"{data_dir}/{TRAINING_TABLE}")
    return require_columns(
        _read_with_inferred_schema(
            spark, files.require_path(spark, table_path(data_dir, FEED), FEED)
        ),
        KEYS,
        FEED,
    )


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a training table from CSV. Feature names come from the header; features and the label are doubles."""
    columns = require_columns(
        csv_header(spark, path), [*KEYS, LABEL], "the training table"
    ).columns
    key_types = {"ticker": "string", "trade_date": "date"}
    schema = ", ".join(
        f"{quoted(column)} {key_types.get(column, 'double')}" for column in columns
    )
    return scan_csv(spark, path, StructType.fromDDL(schema))


def _read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise MissingInputError(f"{path} holds no data files") from None
        raise
