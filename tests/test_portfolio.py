"""Test metrics, portfolios and report formatting against hand-computed values."""

import pytest

from panelrank.functions.formatting import format_compact_number, format_fixed_decimals
from panelrank.functions.scalars import number
from panelrank.operators.metrics import compare_models, compute_ranking_metrics
from panelrank.plans import portfolio
from tests.helpers import column, day, read_csv_dataset

SCORED_SCHEMA = "ticker string, trade_date date, score double, return_7d double"


@pytest.mark.parametrize(
    ("scores", "ndcg"),
    [
        ([0.9, 0.5, 0.1], 0.703918),
        ([0.9, 0.5, 0.5], 0.851959),
        ([0.9, 0.0, -0.0], 0.851959),
    ],
)
def test_ndcg_averages_gain_for_ties_at_cutoff(spark, scores, ndcg):
    rows = [
        (ticker, day(0), score, grade)
        for ticker, score, grade in zip("ABC", scores, [3, 0, 2], strict=True)
    ]
    result = compute_ranking_metrics(
        spark.createDataFrame(
            rows, "ticker string, trade_date date, score double, relevance int"
        ),
        k=2,
    )
    assert tuple(result.first())[1:] == (3, pytest.approx(ndcg, abs=1e-6), 0.5)


@pytest.mark.parametrize(
    ("ndcgs", "verdicts"),
    [
        ([(0.7, 0.7), (0.6, 0.6), (0.5, 0.65)], ["winner", "loser", "loser"]),
        ([(0.7, 0.6), (0.6, 0.7)], ["close", "close"]),
        ([(0.7, 0.6), (0.6, 0.6)], ["close", "close"]),
        ([(0.7, 0.7), (0.6, None)], ["close", "close"]),
        ([(0.7, 0.7)], ["winner"]),
    ],
)
def test_winner_must_lead_on_both_fold_and_test_ndcg(spark, ndcgs, verdicts):
    rows = [
        (str(i), block_name, ndcg, 0.5)
        for i, pair in enumerate(ndcgs)
        for block_name, ndcg in zip(["fold_1", "test"], pair, strict=True)
    ]
    metrics_df = spark.createDataFrame(
        rows,
        "model_name string, block_name string, mean_ndcg double, mean_precision double",
    )
    assert column(compare_models(metrics_df), "verdict", "model_name") == verdicts


def test_backtest_and_fee_sweep_write_detail_reports(spark, small_dir, tmp_path):
    summary = portfolio.backtest_saved_ranker(spark, small_dir, str(tmp_path)).first()
    curve = read_csv_dataset(tmp_path / "equity_curve")
    assert (len(curve), 100 * curve.drawdown.min()) == (
        summary.trading_days,
        pytest.approx(summary.max_drawdown_pct),
    )
    assert list(curve.peak) == list(curve.capital.cummax())
    portfolio.fee_sweep(spark, small_dir, str(tmp_path))
    trades = read_csv_dataset(tmp_path / "best_trades")
    assert (
        list(trades.gain_rank) == [1, 2, 3, 4, 5]
        and trades.net_gain.is_monotonic_decreasing
    )


def test_report_number_formatting(spark):
    compact_cases = {
        999_999_000: "1000M",
        2.4e15: "2400T",
        -1e-6: "0",
        -1500: "-1.5K",
        100: "100",
        1_005_000: "1.01M",
        None: None,
    }
    assert list(
        spark.range(1)
        .selectExpr(*(format_compact_number(number(x)) for x in compact_cases))
        .first()
    ) == list(compact_cases.values())
    fixed_cases = {
        1234567.891: "1234567.89%",
        -2.675: "-2.68%",
        -0.0: "0.00%",
        None: None,
    }
    assert list(
        spark.range(1)
        .selectExpr(*(format_fixed_decimals(number(x), 2, "%") for x in fixed_cases))
        .first()
    ) == list(fixed_cases.values())
