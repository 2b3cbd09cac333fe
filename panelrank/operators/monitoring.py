"""Monitoring for a deployed ranker: performance degradation and feature drift."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelrank.functions.aggregates import (
    RISK_FREE_RATE,
    TRADING_DAYS_PER_YEAR,
    sharpe_ratio,
)
from panelrank.functions.scalars import array
from panelrank.operators.bounded import create_small_dataframe
from panelrank.operators.calendar import Calendar
from panelrank.operators.columns import derive_columns, unpivot_values
from panelrank.operators.quantiles import find_quantiles, quantile_bin

SHARPE_FLOOR = 5.0
# Lower bound on bin proportions, to avoid ln(0) for empty bins.
MIN_SHARE = "0.0001D"


def monthly_sharpe(
    equity_curves_df: DataFrame, min_sharpe: float = SHARPE_FLOOR
) -> DataFrame:
    """Compute monthly Sharpe ratios, setting ``must_retrain`` after two consecutive months below ``min_sharpe``."""
    monthly_df = equity_curves_df.groupBy(
        "scenario", expr("trunc(trade_date, 'month') AS month_start")
    ).agg(
        expr("int(count(daily_return)) AS return_count"),
        expr(f"{sharpe_ratio('daily_return')} AS sharpe_ratio"),
    )
    return _add_retrain_flags(monthly_df, min_sharpe, "PARTITION BY scenario")


def monthly_trade_sharpe(
    trades_df: DataFrame, min_sharpe: float = SHARPE_FLOOR
) -> DataFrame:
    """Compute monthly Sharpe ratios and retrain flags from closed trades.

    Each trade's ``net_return`` in excess of the risk-free rate is scaled to one day by the square
    root of its holding ``period``, then averaged per ``exit_date``.
    """
    excess_return = f"(net_return - {RISK_FREE_RATE}D * period / {TRADING_DAYS_PER_YEAR}) / sqrt(period)"
    monthly_df = (
        trades_df.filter("net_return IS NOT NULL")
        .groupBy("exit_date")
        .agg(
            expr("count(*) AS trades"),
            expr("sum(net_return) AS earned"),
            expr(f"avg({excess_return}) AS excess"),
        )
        .groupBy(expr("trunc(exit_date, 'month') AS month_start"))
        .agg(
            expr("int(count(*)) AS day_count"),
            expr("sum(trades) AS trade_count"),
            expr("sum(earned) / sum(trades) AS mean_net_return"),
            expr(f"{sharpe_ratio('excess', risk_free_rate=0)} AS sharpe_ratio"),
        )
    )
    return _add_retrain_flags(monthly_df, min_sharpe)


def _add_retrain_flags(
    monthly_df: DataFrame, min_sharpe: float, partition_clause: str = ""
) -> DataFrame:
    previous_breach_month = f"lag(if(below_floor, month_start, NULL)) OVER ({partition_clause} ORDER BY month_start)"
    return derive_columns(
        monthly_df,
        {"below_floor": f"coalesce(sharpe_ratio < {min_sharpe}D, false)"},
        {
            "must_retrain": f"below_floor AND {previous_breach_month} <=> add_months(month_start, -1)"
        },
    )


def population_stability(
    panel: DataFrame,
    columns: Sequence[str],
    baseline_period: Calendar,
    monitoring_period: Calendar,
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) per column and monitored month, using baseline quantile bins."""
    baseline_quantiles = find_quantiles(
        baseline_period.rows_of(panel), columns, num_bins
    )
    # Baseline rows get a null month so they can be aggregated in the same pass.
    month_expr = f"if({baseline_period.condition}, NULL, trunc(trade_date, 'month')) AS month_start"
    bin_shares = array(
        f"greatest(count_if(bin = {i}) / count(*), {MIN_SHARE})"
        for i in range(num_bins)
    )
    distributions_df = (
        unpivot_values(
            panel.filter(
                f"{baseline_period.condition} OR {monitoring_period.condition}"
            ),
            columns,
            keep=[month_expr],
        )
        .selectExpr(
            "column_no",
            "month_start",
            f"{quantile_bin(baseline_quantiles, columns, num_bins)} AS bin",
        )
        .groupBy("column_no", "month_start")
        .agg(expr("count(*) AS value_count"), expr(f"{bin_shares} AS shares"))
    )
    psi_df = derive_columns(
        distributions_df,
        {
            "expected": "max(if(month_start IS NULL, shares, NULL)) OVER (PARTITION BY column_no)"
        },
        {
            "terms": "zip_with(shares, expected, (now, usual) -> (now - usual) * ln(now / usual))"
        },
        {"stability_index": "aggregate(terms, 0D, (total, term) -> total + term)"},
    )
    months = sorted({date.replace(day=1) for date in monitoring_period.dates})
    feature_months_df = create_small_dataframe(
        panel.sparkSession,
        (
            (*column, month_start)
            for column, month_start in product(enumerate(columns), months)
        ),
        "column_no int, feature string, month_start date",
    )
    return feature_months_df.join(
        broadcast(psi_df), ["column_no", "month_start"], "left"
    ).selectExpr(
        "feature",
        "month_start",
        "coalesce(value_count, 0) AS value_count",
        "stability_index",
    )
