"""Streaming job that computes daily sentiment from news responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from panelrank.operators.sentiment import (
    ARTICLE_IDENTITY,
    daily_mean_sentiment,
    score_distinct_articles,
)
from panelrank.runtime import keeps_state, resolve_output_dir
from panelrank.sources.news import recent_articles
from panelrank.sources.tables import read_table
from panelrank.streaming.batch_table import BatchTable, keep_latest_by
from panelrank.streaming.landing import process_batches, read_landed

_DAY = ("ticker", "news_date")
_ARTICLE_SCHEMA = "ticker string, news_date date, text_digest binary, first_seen date, sentiment double"
_DAILY_SCHEMA = "ticker string, news_date date, article_count bigint, sentiment double, first_seen date, batch_id bigint"


@keeps_state
def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the mean sentiment per ticker and date in the ``daily`` table as news responses arrive.

    Responses can overlap, so the ``articles`` table deduplicates articles by a digest of their text.
    Each batch recomputes only the affected ticker-dates. Malformed responses are skipped.
    """
    folder = resolve_output_dir(spark, output_dir, "stream_daily_sentiment")
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    articles = BatchTable(spark, f"{folder}/articles", _ARTICLE_SCHEMA, _merge_articles)
    daily = daily_sentiment_table(spark, folder)

    def compute_daily_updates(new_articles: DataFrame, batch_id: int) -> DataFrame:
        # The date filter lets the scan skip the stored segments that hold only older news.
        min_date = new_articles.selectExpr("min(news_date)").collect()[0][0]
        stored_articles = articles.read(
            batch_id, new_articles.select(*_DAY).distinct()
        ).filter(col("news_date") >= min_date)
        return daily_mean_sentiment(stored_articles).selectExpr(
            "*", f"{batch_id}L AS batch_id"
        )

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        articles.forget_before(batch_id - 1)
        daily.forget_before(batch_id - 1)
        new_articles = articles.commit(
            batch_id,
            lambda: score_distinct_articles(recent_articles(responses), lexicon),
        )
        daily.commit(batch_id, lambda: compute_daily_updates(new_articles, batch_id))

    process_batches(
        read_landed(spark, data_dir, "news_responses", files_per_batch),
        process_batch,
        f"{folder}/progress",
        every,
    )
    return daily.read().drop("batch_id")


def daily_sentiment_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the daily sentiment table in the stream's output folder."""
    return BatchTable(spark, f"{folder}/daily", _DAILY_SCHEMA, keep_latest_by(*_DAY))


def _merge_articles(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ARTICLE_IDENTITY).agg(
        expr("min(first_seen) AS first_seen"),
        expr("min_by(sentiment, first_seen) AS sentiment"),
    )
