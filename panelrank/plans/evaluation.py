"""Jobs that score historical data with the saved rankers and evaluate ranking quality."""

import datetime as dt
from functools import partial
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators.calendar import Calendar
from panelrank.operators.cleaning import dedup_panel, filter_labelled
from panelrank.operators.columns import KEYS, LABEL
from panelrank.operators.metrics import (
    compare_models,
    compute_ranking_metrics,
    single_list_ndcg,
)
from panelrank.operators.ordering import top_k
from panelrank.operators.ranking_sets import (
    add_relevance,
    evaluation_blocks,
    labelled_panel,
    labelled_panel_on,
)
from panelrank.plans.training import REPORTED_TICKERS
from panelrank.ranker.evaluation import block_metrics
from panelrank.ranker.importance import rank_features
from panelrank.ranker.model import load_scaler, score_with_each
from panelrank.ranker.registry import ModelRegistry, load_compatible_rankers
from panelrank.runtime import checkpoint_frame, resolve_output_dir
from panelrank.sources.reports import write_reports
from panelrank.sources.score_log import read_labelled_scores
from panelrank.sources.tables import read_features, read_table


def score_history(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Score all feature rows, labelled or not, with each saved ranker."""
    rankers = load_compatible_rankers(spark, data_dir, artifact_dir)
    return score_with_each(dedup_panel(read_features(spark, data_dir)), rankers, KEYS)


def last_day_top_ten(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifact_dir: str | None = None,
    date: dt.date | None = None,
) -> DataFrame:
    """Return each saved ranker's top ten tickers, with realised returns, on ``date`` or the latest labelled date.

    Each ranking is also written to the CSV dataset ``top_ten_<model>``. An unknown date returns no rows.
    """
    features_df = read_features(spark, data_dir)
    rankers = load_compatible_rankers(spark, data_dir, artifact_dir)
    day_df = labelled_panel_on(
        features_df,
        (
            Calendar((date,))
            if date
            else Calendar.of(filter_labelled(features_df)).last(1)
        ),
    )
    top_df = top_k(
        score_with_each(day_df, rankers, [*KEYS, LABEL]),
        REPORTED_TICKERS,
        ["model_name"],
    )
    top_df = checkpoint_frame(
        top_df.selectExpr(
            "model_name", "rank_position", "trade_date", "ticker", "score", LABEL
        )
    )
    reports = {
        f"top_ten_{quote_plus(r.name)}": partial(
            top_df.filter, top_df.model_name == r.name
        )
        for r in rankers
    }
    write_reports(
        spark, resolve_output_dir(spark, output_dir, "last_day_top_ten"), **reports
    )
    return top_df


def walk_forward_saved_rankers(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Compute each saved ranker's mean NDCG@5 and precision@5 on five walk-forward folds and the test set."""
    rankers = load_compatible_rankers(spark, data_dir, artifact_dir)
    panel = checkpoint_frame(labelled_panel(read_features(spark, data_dir)))
    return block_metrics(
        add_relevance(panel), rankers, evaluation_blocks(Calendar.of(panel))
    )


def compare_saved_rankers(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Compare the saved rankers for deployment; the winner has the highest NDCG on both the folds and the test set."""
    return compare_models(walk_forward_saved_rankers(spark, data_dir, artifact_dir))


def feature_importance(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Return each saved ranker's top 20 features by split gain and by prediction change."""
    registry = ModelRegistry(spark, artifact_dir or data_dir)
    model_dir = registry.tables_of(registry.current())
    return rank_features(
        read_table(spark, model_dir, "ranker_trees"),
        load_scaler(spark, model_dir).features,
    )


def daily_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@5 and precision@5 of the logged scores for each date."""
    return compute_ranking_metrics(_scores_with_relevance(spark, data_dir))


def global_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG of the logged scores with all test dates in a single query group and no rank cut-off."""
    relevance_df = _scores_with_relevance(spark, data_dir)
    return single_list_ndcg(Calendar.of(relevance_df).test.rows_of(relevance_df))


def _scores_with_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_relevance(
        checkpoint_frame(dedup_panel(read_labelled_scores(spark, data_dir)))
    )
