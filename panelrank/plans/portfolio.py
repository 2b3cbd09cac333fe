"""Jobs that select the top-ranked tickers per date and backtest the resulting portfolios."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelrank.functions.formatting import format_fixed_decimals
from panelrank.operators import portfolio
from panelrank.operators.bounded import broadcast_per_date
from panelrank.operators.calendar import Calendar
from panelrank.operators.cleaning import dedup_panel, filter_labelled
from panelrank.operators.columns import KEYS, LABEL
from panelrank.operators.features import MIN_VOLUME, screen_by_average_volume
from panelrank.operators.metrics import TOP_K
from panelrank.operators.monitoring import SHARPE_FLOOR, monthly_trade_sharpe
from panelrank.operators.ordering import top_k
from panelrank.operators.ranking_sets import labelled_panel_on
from panelrank.plans.ingest import clean_bars
from panelrank.ranker.model import SERVING_MODEL
from panelrank.ranker.registry import load_compatible_ranker
from panelrank.runtime import checkpoint_frame, run_concurrently, resolve_output_dir
from panelrank.sources.bars import first_complete_bars
from panelrank.sources.csv_files import write_and_reload_csv, write_csv
from panelrank.sources.recommendation_store import HOLDING_PERIOD_DAYS
from panelrank.sources.score_log import read_labelled_scores, read_scores
from panelrank.sources.tables import read_features, read_table


def top_picks_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest logged scores per date, breaking ties by ticker in ascending order."""
    picks = top_k(dedup_panel(read_scores(spark, data_dir)), TOP_K)
    return picks.selectExpr("trade_date", "rank_position", "ticker", "score")


def liquid_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top five among tickers with volume above 100,000, skipping dates with fewer than five."""
    liquid_df = _read_volumes(spark, data_dir).filter(f"volume > {MIN_VOLUME}")
    candidates = dedup_panel(read_scores(spark, data_dir)).join(liquid_df, list(KEYS))
    counts = candidates.groupBy("trade_date").agg(
        expr("count(score) AS candidate_count")
    )
    eligible_dates = broadcast_per_date(counts.filter(f"candidate_count >= {TOP_K}"))
    picks = top_k(candidates, TOP_K).join(eligible_dates, "trade_date")
    return picks.selectExpr(
        "trade_date", "rank_position", "ticker", "score", "volume", "candidate_count"
    )


def screened_top_picks(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Return the saved ranker's daily top five, scoring only tickers whose 20-bar mean volume is above 100,000."""
    ranker = load_compatible_ranker(spark, data_dir, artifact_dir)
    liquid_df = screen_by_average_volume(_read_volumes(spark, data_dir))
    candidates = dedup_panel(read_features(spark, data_dir)).join(
        liquid_df, list(KEYS), "left_semi"
    )
    return top_k(ranker.score(candidates), TOP_K).selectExpr(
        "trade_date", "rank_position", "ticker", "score"
    )


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exit date, costs and proceeds of each logged pick in the last 20% of dates, per scenario."""
    scored_df = read_labelled_scores(spark, data_dir)
    dates = Calendar.of(scored_df).backtest
    return portfolio.ledger(
        portfolio.full_picks(dedup_panel(dates.rows_of(scored_df))), dates
    )


def best_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable logged picks of the last ten dates, compounded at the lowest fee."""
    scored_df = read_labelled_scores(spark, data_dir)
    recent_df = dedup_panel(
        Calendar.of(scored_df).last(portfolio.SWEEP_DATES).rows_of(scored_df)
    )
    return portfolio.most_profitable(portfolio.compound_picks(top_k(recent_df, TOP_K)))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capital, daily return and drawdown for the top five logged picks over the last 20% of dates."""
    scored_df = read_labelled_scores(spark, data_dir)
    return portfolio.equity_curves(
        dedup_panel(Calendar.of(scored_df).backtest.rows_of(scored_df))
    ).drop("scenario")


def fee_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifact_dir: str | None = None,
) -> DataFrame:
    """Compute closing capital at three fee levels by compounding the saved ranker's picks over the last ten dates.

    The five most profitable trades at the lowest fee are written to the CSV dataset ``best_trades``.
    """
    scored_df, _ = _score_labelled_dates(
        spark,
        data_dir,
        artifact_dir,
        lambda calendar: calendar.last(portfolio.SWEEP_DATES),
    )
    trades = checkpoint_frame(portfolio.compound_picks(top_k(scored_df, TOP_K)))
    write_csv(
        portfolio.most_profitable(trades),
        f"{resolve_output_dir(spark, output_dir, 'fee_sweep')}/best_trades",
    )
    return portfolio.closing_capital(trades)


def backtest_saved_ranker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifact_dir: str | None = None,
) -> DataFrame:
    """Compute the saved ranker's total return, Sharpe ratio and maximum drawdown over the last 20% of dates.

    The daily capital, peak and drawdown are written to the CSV dataset ``equity_curve``.
    """
    scored_df, _ = _score_labelled_dates(
        spark, data_dir, artifact_dir, lambda calendar: calendar.backtest
    )
    curve = portfolio.equity_curves(scored_df, [portfolio.Scenario(SERVING_MODEL)])
    reloaded_curve = write_and_reload_csv(
        curve, f"{resolve_output_dir(spark, output_dir, 'backtest')}/equity_curve"
    )
    return portfolio.performance(reloaded_curve).withColumnRenamed(
        "scenario", "model_name"
    )


def sensitivity_report(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Backtest the saved ranker under six fee, liquidity and holding-period scenarios."""
    volumes = _read_volumes(spark, data_dir)
    scored_df, dates = _score_labelled_dates(
        spark, data_dir, artifact_dir, lambda calendar: calendar.backtest
    )
    candidates = scored_df.join(dates.rows_of(volumes), list(KEYS), "left")
    return portfolio.performance(
        portfolio.equity_curves(candidates, portfolio.ALL_SCENARIOS)
    ).selectExpr(
        "scenario",
        "total_return_pct",
        "sharpe_ratio",
        "max_drawdown_pct",
        f"{format_fixed_decimals('total_return_pct', 2, '%')} AS total_return_text",
        f"{format_fixed_decimals('sharpe_ratio', 2)} AS sharpe_text",
        f"{format_fixed_decimals('max_drawdown_pct', 2, '%')} AS max_drawdown_text",
    )


def paper_trading_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored recommendation's realised return over its holding period, gross and net of costs."""
    return _paper_trades(spark, data_dir).drop("period")


def paper_trading_sharpe(
    spark: SparkSession, data_dir: str, sharpe_floor: float = SHARPE_FLOOR
) -> DataFrame:
    """Compute the realised Sharpe ratio of the stored recommendations by exit month, net of costs.

    ``must_retrain`` flags the second of two consecutive calendar months below ``sharpe_floor``.
    """
    return monthly_trade_sharpe(_paper_trades(spark, data_dir), sharpe_floor)


def _paper_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    recommendations = read_table(spark, data_dir, "stored_recommendations")
    return portfolio.realised_returns(
        recommendations, clean_bars(spark, data_dir), HOLDING_PERIOD_DAYS
    )


def _score_labelled_dates(
    spark: SparkSession,
    data_dir: str,
    artifact_dir: str | None,
    select_dates: Callable[[Calendar], Calendar],
) -> tuple[DataFrame, Calendar]:
    """Score the selected labelled dates with the serving ranker, and return the scores and the dates."""
    features_df = read_features(spark, data_dir)
    ranker, dates = run_concurrently(
        spark,
        lambda: load_compatible_ranker(spark, data_dir, artifact_dir),
        lambda: select_dates(Calendar.of(filter_labelled(features_df))),
    )
    return (
        ranker.score(labelled_panel_on(features_df, dates)).selectExpr(
            *KEYS, "score", LABEL
        ),
        dates,
    )


def _read_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_bars = read_table(spark, data_dir, "price_bars", require=["volume"])
    return first_complete_bars(raw_bars).selectExpr(*KEYS, "volume")
