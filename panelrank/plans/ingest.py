"""Jobs that ingest raw price downloads, company snapshots and news into clean tables."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators.columns import KEYS
from panelrank.operators.sentiment import (
    daily_mean_sentiment,
    score_articles,
    score_distinct_articles,
)
from panelrank.runtime import keeps_state, resolve_output_dir
from panelrank.sources import files
from panelrank.sources.bars import first_complete_bars, missing_bars, stack_quote_lists
from panelrank.sources.csv_files import read_csv, write_csv
from panelrank.sources.fundamentals import attach_fundamentals, fundamentals
from panelrank.sources.news import recent_articles, unreadable_responses
from panelrank.sources.reports import report_rejects
from panelrank.sources.tables import BAR_VALUES, BAR_VALUES_SCHEMA, read_table

BAR_PANEL_SCHEMA = (
    f"ticker string, trade_date date, {BAR_VALUES_SCHEMA}, batch_id bigint"
)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the first loaded bar that has all four OHLC prices."""
    return first_complete_bars(read_table(spark, data_dir, "price_bars"))


def stack_quote_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide multi-ticker quote batches to one row per batch, date and position."""
    return stack_quote_lists(
        read_table(spark, data_dir, "quote_batches").dropDuplicates(
            ["batch_id", "trade_date"]
        )
    )


@keeps_state
def merge_quote_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append bars from the quote batches whose ticker and date are not yet in the stored bar panel.

    The table ``bar_panel`` is created from the clean bars if it does not exist. Only missing bars
    are appended, so reruns are idempotent, even after a partial failure.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'merge_quote_batches')}/bar_panel"
    files.create_table_if_not_exists(
        spark,
        path,
        lambda: clean_bars(spark, data_dir).selectExpr(
            *KEYS, *BAR_VALUES, "bigint(NULL) AS batch_id"
        ),
    )
    reader = spark.read.schema(BAR_PANEL_SCHEMA)
    missing_bars(
        reader.parquet(path), read_table(spark, data_dir, "quote_batches")
    ).write.mode("append").parquet(path)
    return reader.parquet(path)


def parse_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the company name, sector, industry, market cap, P/E and EPS of each listed ticker."""
    return fundamentals(
        read_table(spark, data_dir, "ticker_lists"),
        read_table(spark, data_dir, "company_info"),
    )


def panel_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the bars with fundamentals, export the result to the CSV dataset ``panel`` and read it back."""
    path = f"{resolve_output_dir(spark, output_dir, 'panel_csv')}/panel"
    panel = attach_fundamentals(
        clean_bars(spark, data_dir).drop("bar_id"), parse_fundamentals(spark, data_dir)
    )
    write_csv(panel.orderBy(*KEYS), path)
    return read_csv(spark, path, panel.schema)


def parse_news_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the 20 most relevant articles of the last 30 days from each news response.

    Responses that cannot be parsed are reported in the CSV dataset ``unreadable_responses``.
    """
    responses = read_table(spark, data_dir, "news_responses")
    rejects_path = f"{resolve_output_dir(spark, output_dir, 'parse_news_articles')}/unreadable_responses"
    report_rejects(
        unreadable_responses(responses), rejects_path, "unreadable news responses"
    )
    return recent_articles(responses.dropDuplicates(["response_id"])).drop("as_of_date")


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lexicon-based sentiment score from -1 to 1 for each extracted article."""
    articles = recent_articles(
        read_table(spark, data_dir, "news_responses").dropDuplicates(["response_id"])
    )
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return score_articles(
        articles, lexicon, ["response_id", "article_no", "ticker", "news_date"]
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment per ticker and publication date, deduplicating re-fetched articles."""
    articles = recent_articles(read_table(spark, data_dir, "news_responses"))
    scored_df = score_distinct_articles(
        articles, read_table(spark, data_dir, "sentiment_lexicon")
    )
    return daily_mean_sentiment(scored_df).drop("first_seen")
