"""Job that evaluates the deployed ranker monthly and retrains it when its returns degrade."""

import bisect
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, last_day, lit

from panelrank.operators.calendar import Calendar, get_latest_date
from panelrank.operators.cleaning import dedup_panel, forward_fill, filter_labelled
from panelrank.operators.columns import KEYS, LABEL, LABEL_HORIZON, feature_columns
from panelrank.operators.monitoring import SHARPE_FLOOR, monthly_sharpe
from panelrank.operators.portfolio import equity_curves
from panelrank.plans.serving import daily_picks
from panelrank.plans.training import fit_on_dates
from panelrank.ranker.registry import ModelRegistry, Release, load_compatible_ranker
from panelrank.ranker.settings import BINS, YETIRANK
from panelrank.runtime import checkpoint_frame, keeps_state, resolve_output_dir
from panelrank.sources import files
from panelrank.sources.recommendation_store import (
    RecommendationStore,
    empty_recommendations,
)
from panelrank.sources.tables import detect_feature_pipeline, read_features

log = logging.getLogger(__name__)


@keeps_state
def retrain_on_trigger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifact_dir: str | None = None,
    sharpe_floor: float = SHARPE_FLOOR,
    max_trees: int = YETIRANK.max_trees,
    bins: int = BINS,
) -> DataFrame:
    """Select the daily top five, retraining the ranker after two consecutive months below ``sharpe_floor``.

    Dates are processed chronologically. A month is reviewed once labels extend past its end. After a
    trigger, a new ranker is trained on the labels available at that point, serves from the next date without
    picks and is reviewed in the same way. Rankers are published to the registry ``models``, which any scoring
    job can use as its ``artifact_dir``; it is seeded with the currently saved ranker. Picks are appended to
    the store ``recommendations`` and reviews to the table ``monthly_review``, so a later run resumes where
    this one ended. Returns all stored picks with the ``model_version`` that produced them.
    """
    settings = YETIRANK.limited_to(max_trees, bins)
    pipeline = detect_feature_pipeline(spark, data_dir)
    features_df = read_features(spark, data_dir)
    job_dir = resolve_output_dir(spark, output_dir, "retrain_on_trigger")
    panel = checkpoint_frame(
        forward_fill(
            dedup_panel(features_df), feature_columns(features_df), default=0.0
        )
    )
    calendar = Calendar.of(panel)
    last_label_date = get_latest_date(filter_labelled(panel))
    registry = ModelRegistry(spark, f"{job_dir}/models")
    if not registry.published():
        registry.publish(
            load_compatible_ranker(spark, data_dir, artifact_dir), pipeline
        )
    store = RecommendationStore(
        f"{job_dir}/recommendations", empty_recommendations(spark)
    )

    while True:
        release = registry.published()[-1]
        serving_df = calendar[
            bisect.bisect_left(calendar.dates, release.start.date()) :
        ].rows_of(panel)
        scored_df = checkpoint_frame(
            registry.load(release, pipeline)
            .score(serving_df)
            .select(*KEYS, "score", LABEL)
        )
        trigger_date = _review_release(
            scored_df,
            release,
            last_label_date,
            sharpe_floor,
            f"{job_dir}/monthly_review",
        )
        last_pick_date = (
            get_latest_date(store.read(), "recommendation_date") or dt.date.min
        )
        cutover_index = bisect.bisect_right(
            calendar.dates, max(trigger_date or dt.date.max, last_pick_date)
        )
        store.append(daily_picks(calendar[:cutover_index].rows_of(scored_df), release))
        if not trigger_date:
            break
        # Avoid look-ahead bias: a label is available only after LABEL_HORIZON trading days have elapsed.
        training_dates = calendar[: max(cutover_index - LABEL_HORIZON, 0)]
        new_ranker, _ = fit_on_dates(filter_labelled(panel), training_dates, settings)
        effective_date = calendar.dates[cutover_index - 1] + dt.timedelta(days=1)
        registry.publish(new_ranker, pipeline, effective_date.isoformat())
        log.warning(
            "version %d fell below the Sharpe floor twice and is replaced on %s",
            release.version,
            effective_date,
        )

    return store.read().selectExpr(
        "recommendation_date AS trade_date",
        "rank_position",
        "ticker",
        "model_score AS score",
        "model_version",
    )


def _review_release(
    scored_df: DataFrame,
    release: Release,
    last_label_date: dt.date | None,
    sharpe_floor: float,
    path: str,
) -> dt.date | None:
    """Append a release's Sharpe ratios for completed months, up to and including its first retraining trigger.

    Returns the last day of the trigger month, or ``None`` if retraining was not triggered.
    """
    spark = scored_df.sparkSession
    reviews = checkpoint_frame(
        monthly_sharpe(equity_curves(filter_labelled(scored_df)), sharpe_floor)
        .filter(last_day("month_start") < lit(last_label_date))
        .withColumn(
            "trigger",
            expr(
                "min(if(must_retrain, month_start, NULL)) OVER (PARTITION BY scenario)"
            ),
        )
        .filter("trigger IS NULL OR month_start <= trigger")
        .selectExpr(
            f"{release.version} AS model_version", "* EXCEPT (scenario, trigger)"
        )
    )
    files.create_table_if_not_exists(spark, path, lambda: reviews.limit(0))
    new_reviews = reviews.join(
        spark.read.schema(reviews.schema).parquet(path),
        ["model_version", "month_start"],
        "left_anti",
    )
    if not new_reviews.isEmpty():
        new_reviews.repartition(1).write.mode("append").parquet(path)
    return (
        reviews.filter("must_retrain")
        .selectExpr("last_day(min(month_start))")
        .collect()[0][0]
    )
