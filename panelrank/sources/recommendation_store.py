"""Daily recommendation store: an append-only Parquet table in which each date is written once."""

import logging

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators.bounded import broadcast_per_date, create_small_dataframe
from panelrank.operators.calendar import get_latest_date, filter_by_date
from panelrank.operators.columns import KEYS
from panelrank.runtime import cached
from panelrank.sources import files
from panelrank.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

HOLDING_PERIOD_DAYS = 5
_MODEL_COLUMNS = ("model_name", "model_version")
_SCHEMA = f"{SCHEMAS['stored_recommendations']}, model_name string, model_version int"


class RecommendationStore:
    """Stores a few recommendations per date. Concurrent writers are not supported."""

    def __init__(self, path: str, seed: DataFrame):
        """Open the store at ``path``, initialising it from ``seed`` if it does not exist."""
        self.spark, self.path = seed.sparkSession, path
        files.create_table_if_not_exists(self.spark, path, lambda: seed)

    def read(self) -> DataFrame:
        """Read all stored recommendations. The model columns are null for seed rows."""
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def without_stored_dates(self, panel: DataFrame) -> DataFrame:
        """Return the rows of ``panel`` whose dates are not in the store yet."""
        stored_dates = (
            self.read().selectExpr("recommendation_date AS trade_date").distinct()
        )
        return panel.join(broadcast_per_date(stored_dates), "trade_date", "left_anti")

    def append(self, picks: DataFrame, holding_days: int = HOLDING_PERIOD_DAYS) -> int:
        """Append the ranked picks for dates not yet stored, and return the number of rows written.

        There are only a few rows per date, so they are written to a single file, which makes the append atomic.
        """
        picks = picks.select(*KEYS, "score", "rank_position", *_MODEL_COLUMNS)
        with cached(self.without_stored_dates(picks).repartition(1)) as new_picks:
            row_count = new_picks.count()
            if row_count:
                max_id = (
                    self.read()
                    .selectExpr("coalesce(max(recommendation_id), 0)")
                    .collect()[0][0]
                )
                new_picks.selectExpr(
                    f"{max_id}L + row_number() OVER (ORDER BY trade_date, rank_position) AS recommendation_id",
                    "ticker",
                    "trade_date AS recommendation_date",
                    "score AS model_score",
                    "rank_position",
                    f"{holding_days} AS holding_period_days",
                    "current_timestamp() AS created_at",
                    *_MODEL_COLUMNS,
                ).write.mode("append").option("maxRecordsPerFile", 0).parquet(self.path)
        return row_count


def empty_recommendations(spark: SparkSession) -> DataFrame:
    """Return an empty recommendations DataFrame for seeding a new store."""
    return create_small_dataframe(spark, [], SCHEMAS["stored_recommendations"])


def latest_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return the recommendations for the latest date, ordered by rank."""
    latest_date = get_latest_date(recommendations, "recommendation_date")
    if latest_date is None:
        log.warning("no recommendations found: the store is empty")
    latest = filter_by_date(recommendations, latest_date, "recommendation_date").drop(
        "recommendation_id", "created_at"
    )
    return latest.orderBy("rank_position", "ticker")


def flag_new_recommendations(recommendations: DataFrame, seed: DataFrame) -> DataFrame:
    """Return the recommendations with an ``is_new`` flag that is true for those not in ``seed``."""
    join_keys = ["ticker", "recommendation_date"]
    seed_keys = seed.selectExpr(*join_keys, "false AS is_new").distinct()
    return recommendations.join(seed_keys, join_keys, "left").selectExpr(
        *join_keys,
        "model_score",
        "rank_position",
        "holding_period_days",
        "coalesce(is_new, true) AS is_new",
    )
