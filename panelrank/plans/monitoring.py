"""Jobs that monitor a deployed ranker and its inputs."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators.calendar import Calendar
from panelrank.operators.cleaning import dedup_panel
from panelrank.operators.columns import KEYS, feature_columns
from panelrank.operators.features import screen_by_average_volume
from panelrank.operators.metrics import monthly_quality
from panelrank.operators.monitoring import monthly_sharpe, population_stability
from panelrank.operators.portfolio import equity_curves
from panelrank.plans.evaluation import daily_ranking_metrics
from panelrank.plans.ingest import clean_bars
from panelrank.runtime import checkpoint_frame
from panelrank.sources.score_log import read_labelled_scores
from panelrank.sources.tables import read_features


def average_volume_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker-date pairs liquid enough to score: those with a 20-bar mean volume above 100,000."""
    return screen_by_average_volume(clean_bars(spark, data_dir)).selectExpr(
        *KEYS, "average_volume", "volume_count"
    )


def retrain_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logged portfolio's monthly Sharpe ratio; flag retraining after two consecutive months below 5."""
    return monthly_sharpe(
        equity_curves(dedup_panel(read_labelled_scores(spark, data_dir)))
    ).drop("scenario")


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly mean NDCG@5 of the logged scores with a baseline of the first three months."""
    return monthly_quality(daily_ranking_metrics(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) for each month after the training period."""
    panel = checkpoint_frame(dedup_panel(read_features(spark, data_dir)))
    calendar = Calendar.of(panel)
    baseline_dates = calendar.train
    monitoring_dates = calendar[len(calendar.train) :]
    return population_stability(
        panel, feature_columns(panel), baseline_dates, monitoring_dates
    )
