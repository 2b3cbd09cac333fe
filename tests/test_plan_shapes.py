"""Test that physical plans are suitable for large, skewed tables."""

import re

import pytest

from panelrank.operators.ordering import top_n
from panelrank.plans import (
    evaluation,
    features,
    indicators,
    ingest,
    monitoring,
    portfolio,
    profiling,
)
from panelrank.sources.score_log import read_scores
from tests.helpers import session_settings


@pytest.fixture(autouse=True)
def as_if_tables_were_large(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain_plan(df, mode="simple"):
        df.explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain_plan


def shuffle_keys(plan):
    return re.findall(r"Exchange \w+partitioning\((.*?), \d+\)", plan)


def test_all_indicators_share_one_shuffle_sort_and_python_step(
    spark, small_dir, plan_of
):
    plan = plan_of(indicators.all_indicators_filled(spark, small_dir))
    assert shuffle_keys(plan) == ["ticker", "ticker, trade_date"]
    assert plan.count("Sort [") == plan.count("MapInArrow") == 1


def test_bar_deduplication_uses_partial_hash_aggregation_before_shuffle(
    spark, small_dir, plan_of
):
    before_shuffle = plan_of(ingest.clean_bars(spark, small_dir)).split("Exchange")[1]
    assert "HashAggregate" in before_shuffle and "partial_min_by" in before_shuffle


def test_scans_prune_columns_and_push_down_date_filters(spark, small_dir, plan_of):
    assert "volume" not in plan_of(
        features.forward_return_labels(spark, small_dir), "formatted"
    )
    assert "GreaterThanOrEqual(trade_date," in plan_of(
        portfolio.equity_curve(spark, small_dir), "formatted"
    )


def test_top_n_applies_limit_before_shuffle(spark, small_dir, plan_of):
    assert "TakeOrderedAndProject(limit=10" in plan_of(
        top_n(read_scores(spark, small_dir), 10)
    )


@pytest.mark.parametrize(
    "job",
    [
        features.rolling_beta,
        features.market_correlation,
        evaluation.daily_ranking_metrics,
        evaluation.walk_forward_saved_rankers,
        portfolio.top_picks_per_date,
        portfolio.liquid_top_picks,
        portfolio.screened_top_picks,
        portfolio.trade_ledger,
        portfolio.best_trades,
        portfolio.equity_curve,
        portfolio.sensitivity_report,
        monitoring.retrain_trigger,
    ],
)
def test_partial_aggregation_or_limit_precedes_shuffle_by_date(
    spark, small_dir, plan_of, job
):
    lines = plan_of(job(spark, small_dir)).splitlines()
    date_shuffle_indices = [
        i
        for i, line in enumerate(lines)
        for keys in shuffle_keys(line)
        if "date" in keys and "ticker" not in keys
    ]
    assert date_shuffle_indices
    for index in date_shuffle_indices:
        assert re.search(r"partial_|WindowGroupLimit .*Partial", lines[index + 1])


@pytest.mark.parametrize(
    "job",
    [
        ingest.daily_sentiment,
        ingest.parse_fundamentals,
        indicators.bollinger_bands,
        features.interpolate_features,
        profiling.correlation_matrix,
        profiling.feature_density,
        profiling.normality_test,
        portfolio.trade_ledger,
        portfolio.paper_trading_returns,
        monitoring.feature_drift,
    ],
)
def test_no_python_udfs_or_cross_joins(spark, small_dir, plan_of, job):
    assert not re.search(
        r"Python|InArrow|Cartesian|NestedLoop", plan_of(job(spark, small_dir))
    )


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (features.power_transform, "feature_rows", 1),
        (profiling.describe_features, "feature_rows", 1),
        (profiling.correlation_matrix, "feature_rows", 1),
        (evaluation.daily_ranking_metrics, "score_log", 1),
    ],
)
def test_input_is_deduplicated_once_per_job(spark, small_dir, job, table, scans):
    def get_executed_plans():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(store.executionsCount() - 50, 0), 50)
        return {
            run.executionId(): run.physicalPlanDescription()
            for run in map(recent.apply, range(recent.size()))
        }

    last_id = max(get_executed_plans(), default=-1)
    job(spark, small_dir).collect()
    plans = [
        plan
        for exec_id, plan in get_executed_plans().items()
        if exec_id > last_id and f"{table}.parquet" in plan
    ]
    assert [plan.count(f"{table}.parquet") for plan in plans] == [1] * scans
    assert (
        sum(
            bool(re.search(r"hashpartitioning\(ticker#\d+, trade_date", plan))
            for plan in plans
        )
        == 1
    )


def test_tokens_are_not_shuffled(spark, small_dir, plan_of):
    assert shuffle_keys(plan_of(ingest.article_sentiment(spark, small_dir))) == [
        "response_id"
    ]
