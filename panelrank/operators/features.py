"""Label and feature engineering for panel data. Only the labels use future rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelrank.functions.aggregates import pearson
from panelrank.functions.scalars import relative_change, safe_divide
from panelrank.functions.windows import earlier, lead, over_rolling_window
from panelrank.operators.bounded import broadcast_per_date
from panelrank.operators.columns import LABEL_HORIZON, derive_columns

LAGS = (1, 3, 5)
# Added to denominators to avoid division by zero.
EPSILON = "1e-6"
MIN_VOLUME = 100_000


def add_forward_returns(
    panel: DataFrame, horizons: Sequence[int] = (LABEL_HORIZON,)
) -> DataFrame:
    """Add ``return_<h>d``, the relative change in adjusted close over the ticker's next h rows."""
    return derive_columns(
        panel,
        {
            f"return_{horizon}d": relative_change(
                lead("adj_close", horizon), "adj_close"
            )
            for horizon in horizons
        },
    )


def add_trailing_return(
    panel: DataFrame, price_col: str = "adj_close", rows: int = LABEL_HORIZON
) -> DataFrame:
    """Add ``trailing_return``, the return over the last ``rows`` rows. Unlike the label, it has no look-ahead."""
    return derive_columns(
        panel, {"trailing_return": relative_change(price_col, earlier(price_col, rows))}
    )


def add_lags(
    panel: DataFrame, column: str, name: str | None = None, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add ``<name>_lag_<n>``, the column lagged by n rows, for each n in ``lags``."""
    return derive_columns(
        panel, {f"{name or column}_lag_{lag}": earlier(column, lag) for lag in lags}
    )


def add_calendar_fields(panel: DataFrame) -> DataFrame:
    """Add the day of the week (0 for Monday), the month and the quarter."""
    return derive_columns(
        panel,
        {
            "day_of_week": "weekday(trade_date)",
            "month_of_year": "month(trade_date)",
            "quarter_of_year": "quarter(trade_date)",
        },
    )


def add_rolling_std(panel: DataFrame, rows: int = 10) -> DataFrame:
    """Add ``rolling_std``, the rolling sample standard deviation of the adjusted close."""
    return derive_columns(
        panel, {"rolling_std": over_rolling_window("stddev_samp(adj_close)", rows)}
    )


def add_return_to_risk(panel: DataFrame) -> DataFrame:
    """Add ``return_to_risk``, the ratio of ``trailing_return`` to ``rolling_std``."""
    return derive_columns(
        panel, {"return_to_risk": f"trailing_return / (rolling_std + {EPSILON})"}
    )


def add_financial_ratios(panel: DataFrame) -> DataFrame:
    """Add valuation, turnover and momentum ratios; division by zero returns null."""
    return derive_columns(
        panel,
        {
            "pe_to_eps": safe_divide("pe_ratio", "eps"),
            "volume_to_market_cap": safe_divide("volume", "market_cap"),
            "rsi_macd_ratio": safe_divide(
                "momentum_rsi", f"if(trend_macd = 0, {EPSILON}, trend_macd) + {EPSILON}"
            ),
        },
    )


def add_market_level(
    panel: DataFrame, constituents_df: DataFrame | None = None
) -> DataFrame:
    """Add ``market_level``, the mean adjusted close per date over all tickers or those in ``constituents_df``."""
    market_df = (
        panel
        if constituents_df is None
        else panel.join(constituents_df, "ticker", "left_semi")
    )
    levels_df = market_df.groupBy("trade_date").agg(
        expr("avg(adj_close) AS market_level")
    )
    return panel.join(
        broadcast_per_date(levels_df),
        "trade_date",
        "inner" if constituents_df is None else "left",
    )


def add_rolling_beta(panel: DataFrame, rows: int = 30) -> DataFrame:
    """Add ``beta``, the rolling regression slope of adjusted close on ``market_level``; null for incomplete windows."""
    covariance = over_rolling_window("covar_samp(adj_close, market_level)", rows)
    variance = over_rolling_window("var_samp(market_level)", rows)
    is_full_window = f"{over_rolling_window('count(adj_close)', rows)} = {rows}"
    return derive_columns(
        panel,
        {
            "beta": f"if({is_full_window}, {covariance} / ({variance} + {EPSILON}), NULL)"
        },
    )


def correlate_with_market(panel: DataFrame) -> DataFrame:
    """Compute the correlation of adjusted close and ``market_level`` per ticker, or 0 if it is undefined."""
    paired_level = "if(adj_close IS NULL, NULL, market_level)"
    return panel.groupBy("ticker").agg(
        expr("count(adj_close) AS pair_count"),
        expr(f"coalesce({pearson('adj_close', paired_level)}, 0D) AS correlation"),
    )


def screen_by_average_volume(
    bars_df: DataFrame, rows: int = 20, min_volume: float = MIN_VOLUME
) -> DataFrame:
    """Filter to bars whose mean volume over the last ``rows`` bars exceeds ``min_volume``."""
    volume_exprs = {
        "average_volume": over_rolling_window("avg(volume)", rows),
        "volume_count": f"int({over_rolling_window('count(volume)', rows)})",
    }
    return derive_columns(bars_df, volume_exprs).filter(
        f"average_volume > {min_volume}"
    )
