"""Indicators of the direction and strength of a price trend."""

import numpy as np

from panelrank.functions.scalars import relative_change, number, safe_divide
from panelrank.functions.windows import earlier, over_rolling_window
from panelrank.indicators.base import (
    Indicator,
    IndicatorStep,
    rolling_aggregate,
    rolling_mean,
)
from panelrank.indicators.volatility import PRICE_TOLERANCE
from panelrank.operators.recurrence import SeriesBlock, divide

# Know Sure Thing (KST) terms as (weight, rate-of-change lag, smoothing window).
KST_TERMS = ((1, 10, 10), (2, 15, 10), (3, 20, 10), (4, 30, 15))
# Ranges below this threshold are treated as flat, so the relative position within them is undefined.
MIN_RANGE = 1e-6


def simple_moving_averages(fast: int = 12, slow: int = 26) -> Indicator:
    """Compute fast and slow simple moving averages (SMA) of the close."""
    means = {
        "trend_sma_fast": rolling_mean("close_price", fast),
        "trend_sma_slow": rolling_mean("close_price", slow),
    }
    return Indicator([IndicatorStep(means)])


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Compute fast and slow EMAs, their difference (MACD), and its signal line and histogram."""

    def recurrence(series: SeriesBlock) -> dict[str, np.ndarray]:
        fast_ema, slow_ema = (
            series.ema(series["close_price"], span) for span in (fast, slow)
        )
        macd_line = fast_ema - slow_ema
        signal_line = series.ema(macd_line, signal)
        return dict(
            zip(
                columns,
                (fast_ema, slow_ema, macd_line, signal_line, macd_line - signal_line),
                strict=True,
            )
        )

    columns = [
        "trend_ema_fast",
        "trend_ema_slow",
        "trend_macd",
        "trend_macd_signal",
        "trend_macd_diff",
    ]
    return Indicator(recurrence=recurrence, writes=columns)


def vortex(window: int = 14) -> Indicator:
    """Compute the Vortex Indicator: upward and downward movement between bars, relative to the true range."""
    window_exprs = {
        "_vortex_up": over_rolling_window("sum(abs(high_price - _low_1))", window),
        "_vortex_down": over_rolling_window("sum(abs(low_price - _high_1))", window),
        "_vortex_range": rolling_aggregate(
            "sum(_true_range)", window, from_row=window + 1
        ),
    }
    up = safe_divide("_vortex_up", "_vortex_range")
    down = safe_divide("_vortex_down", "_vortex_range")
    formulas = {
        "trend_vortex_ind_pos": up,
        "trend_vortex_ind_neg": down,
        "trend_vortex_ind_diff": f"{up} - {down}",
    }
    return Indicator([IndicatorStep(window_exprs, formulas)])


def trix(span: int = 15) -> Indicator:
    """Compute TRIX: the percentage change in the triple-smoothed EMA of the close."""

    def recurrence(series: SeriesBlock) -> dict[str, np.ndarray]:
        smoothed = series.ema(
            series.ema(series.ema(series["close_price"], span), span), span
        )
        return {"trend_trix": 100 * (divide(smoothed, series.earlier(smoothed)) - 1)}

    return Indicator(recurrence=recurrence, writes=["trend_trix"])


def mass_index(span: int = 9, window: int = 25) -> Indicator:
    """Compute the Mass Index, which measures expansion of the smoothed high-low range."""

    def recurrence(series: SeriesBlock) -> dict[str, np.ndarray]:
        range_ema = series.ema(series["high_price"] - series["low_price"], span)
        return {
            "trend_mass_index": series.rolling(
                np.add, divide(range_ema, series.ema(range_ema, span)), window
            )
        }

    return Indicator(recurrence=recurrence, writes=["trend_mass_index"])


def detrended_price(window: int = 20) -> Indicator:
    """Compute the Detrended Price Oscillator (DPO): the mid-window close minus the window's mean."""
    lagged_close = earlier("close_price", window // 2 + 1)
    mean = rolling_mean("close_price", window)
    return Indicator([IndicatorStep({"trend_dpo": f"{lagged_close} - {mean}"})])


def know_sure_thing(signal: int = 9) -> Indicator:
    """Compute Know Sure Thing (KST), a weighted sum of four smoothed rates of change, and its signal line."""
    rates = {
        f"_kst_{lag}": f"100 * {relative_change('close_price', earlier('close_price', lag))}"
        for _, lag, _ in KST_TERMS
    }
    terms = (
        f"{weight} * {rolling_mean(f'_kst_{lag}', window)}"
        for weight, lag, window in KST_TERMS
    )
    return Indicator(
        [
            IndicatorStep(rates),
            IndicatorStep({"trend_kst": " + ".join(terms)}),
            IndicatorStep(
                {"trend_kst_sig": rolling_mean("trend_kst", signal)},
                {"trend_kst_diff": "trend_kst - trend_kst_sig"},
            ),
        ]
    )


def ichimoku(conversion: int = 9, base: int = 26) -> Indicator:
    """Compute the Ichimoku conversion line, base line and spans A and B, plus both spans lagged by ``base`` bars.

    Span B covers ``2 * base`` bars, so its high and low are derived from two base windows.
    """

    def span_b(lag: int) -> str:
        high, low = (
            f"{earlier(column, lag)}, {earlier(column, lag + base)}"
            for column in ("_base_high", "_base_low")
        )
        return (
            f"if(_row >= {lag + 2 * base}, (greatest({high}) + least({low})) / 2, NULL)"
        )

    extremes = {
        "_conversion_high": rolling_aggregate("max(high_price)", conversion),
        "_conversion_low": over_rolling_window("min(low_price)", conversion),
        "_base_high": rolling_aggregate("max(high_price)", base),
        "_base_low": over_rolling_window("min(low_price)", base),
    }
    lines = {
        "trend_ichimoku_conv": "(_conversion_high + _conversion_low) / 2",
        "trend_ichimoku_base": "(_base_high + _base_low) / 2",
    }
    span_a = "(trend_ichimoku_conv + trend_ichimoku_base) / 2"
    spans = {
        "trend_ichimoku_a": span_a,
        "trend_ichimoku_b": span_b(0),
        "trend_visual_ichimoku_a": earlier(span_a, base),
        "trend_visual_ichimoku_b": span_b(base),
    }
    return Indicator([IndicatorStep(extremes, lines), IndicatorStep(spans)])


def schaff_cycle(
    fast: int = 23, slow: int = 50, window: int = 10, span: int = 3
) -> Indicator:
    """Compute the Schaff Trend Cycle (STC) by applying a smoothed stochastic to MACD twice."""

    def recurrence(series: SeriesBlock) -> dict[str, np.ndarray]:
        line = series.ema(series["close_price"], fast) - series.ema(
            series["close_price"], slow
        )
        for _ in range(2):
            rolling_min = series.rolling(np.minimum, line, window)
            rolling_range = series.rolling(np.maximum, line, window) - rolling_min
            line = series.ema(
                100
                * (line - rolling_min)
                / np.where(rolling_range < MIN_RANGE, np.nan, rolling_range),
                span,
            )
        return {"trend_stc": np.clip(line, 0, 100)}

    return Indicator(recurrence=recurrence, writes=["trend_stc"])


def directional_index(span: int = 14) -> Indicator:
    """Compute Wilder's directional indicators (+DI and -DI) and the Average Directional Index (ADX)."""

    def recurrence(series: SeriesBlock) -> dict[str, np.ndarray]:
        plus_dm, minus_dm, true_range = (
            series.wilder(series[column], span) for column in inputs
        )
        plus_di = divide(100 * plus_dm, true_range)
        minus_di = divide(100 * minus_dm, true_range)
        dx = divide(100 * np.abs(plus_di - minus_di), plus_di + minus_di)
        return {
            "trend_adx_pos": plus_di,
            "trend_adx_neg": minus_di,
            "trend_adx": series.wilder(dx, span),
        }

    up_move = "high_price - _high_1"
    down_move = "_low_1 - low_price"
    inputs = {
        "_adx_up": f"CASE WHEN {up_move} > greatest({down_move}, 0) THEN {up_move} WHEN _row > 1 THEN 0D END",
        "_adx_down": f"CASE WHEN {down_move} > greatest({up_move}, 0) THEN {down_move} WHEN _row > 1 THEN 0D END",
        "_adx_range": "if(_row > 1, _true_range, NULL)",
    }
    columns = ["trend_adx_pos", "trend_adx_neg", "trend_adx"]
    return Indicator(
        [IndicatorStep(formulas=inputs)], recurrence, reads=list(inputs), writes=columns
    )


def commodity_channel(window: int = 20, scale: float = 0.015) -> Indicator:
    """Compute the Commodity Channel Index (CCI): typical price minus its mean, over scaled mean absolute deviation."""
    window_exprs = {
        "_cci_prices": over_rolling_window("collect_list(_typical)", window),
        "_cci_mean": rolling_mean("_typical", window),
    }
    deviation = f"(total / {window})"
    cci = f"if({deviation} >= {PRICE_TOLERANCE}, (_typical - _cci_mean) / ({number(scale)} * {deviation}), NULL)"
    formula = f"aggregate(_cci_prices, 0D, (total, price) -> total + abs(price - _cci_mean), total -> {cci})"
    return Indicator([IndicatorStep(window_exprs, {"trend_cci": formula})])


def aroon(window: int = 25) -> Indicator:
    """Compute Aroon: the recency of the highest high and lowest low, from 0 to 100. Ties use the oldest bar."""

    def recency(prices: str, extreme_func: str) -> str:
        return f"if(_row > {window}, 100D * (array_position({prices}, {extreme_func}({prices})) - 1) / {window}, NULL)"

    window_exprs = {
        "_aroon_highs": over_rolling_window("collect_list(high_price)", window + 1),
        "_aroon_lows": over_rolling_window("collect_list(low_price)", window + 1),
    }
    up = recency("_aroon_highs", "array_max")
    down = recency("_aroon_lows", "array_min")
    formulas = {
        "trend_aroon_up": up,
        "trend_aroon_down": down,
        "trend_aroon_ind": f"{up} - {down}",
    }
    return Indicator([IndicatorStep(window_exprs, formulas)])


def stop_and_reverse(step: float = 0.02, max_step: float = 0.2) -> Indicator:
    """Compute Wilder's Parabolic SAR, a trailing stop that approaches the price until the trend reverses."""

    def recurrence(series: SeriesBlock) -> dict[str, np.ndarray]:
        sar, direction = _compute_parabolic_sar(series, step, max_step)
        direction = np.where(series.row > 2, direction, 0.0)
        direction_changed = direction != series.earlier(direction)
        columns = {}
        for name, in_trend in (
            ("trend_psar_up", direction > 0),
            ("trend_psar_down", direction < 0),
        ):
            columns[name] = np.where(in_trend, sar, np.nan)
            columns[f"{name}_indicator"] = (in_trend & direction_changed).astype(float)
        return columns

    flags = ["trend_psar_up_indicator", "trend_psar_down_indicator"]
    return Indicator(
        recurrence=recurrence, writes=["trend_psar_up", "trend_psar_down"], flags=flags
    )


def _compute_parabolic_sar(
    series: SeriesBlock, step: float, max_step: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the SAR and trend direction (1 or -1), valid from each ticker's third row onward.

    A downtrend is treated as an uptrend in the negated prices, so the same update rule handles both.
    """
    high = series["high_price"]
    low = series["low_price"]
    prior_low = series.earlier(series.rolling(np.minimum, low, 2))
    prior_high = series.earlier(series.rolling(np.maximum, high, 2))
    sar = series["close_price"].copy()
    extreme = series.earlier(high)
    direction = np.ones(len(high))
    acceleration = np.full(len(high), step)
    for rows in series.steps[2:]:
        prev_rows = rows - 1
        is_uptrend = direction[prev_rows] > 0
        signed_high = np.where(is_uptrend, high[rows], -low[rows])
        signed_low = np.where(is_uptrend, low[rows], -high[rows])
        next_sar = sar[prev_rows] + acceleration[prev_rows] * (
            extreme[prev_rows] - sar[prev_rows]
        )
        is_reversal = signed_low < next_sar
        is_new_extreme = signed_high > extreme[prev_rows]
        sar[rows] = np.where(
            is_reversal,
            -extreme[prev_rows],
            np.minimum(
                next_sar, np.where(is_uptrend, prior_low[rows], -prior_high[rows])
            ),
        )
        extreme[rows] = np.where(
            is_reversal, -signed_low, np.maximum(signed_high, extreme[prev_rows])
        )
        acceleration[rows] = np.where(
            is_reversal,
            step,
            np.minimum(acceleration[prev_rows] + step * is_new_extreme, max_step),
        )
        direction[rows] = np.where(is_reversal == is_uptrend, -1.0, 1.0)
    return sar * direction, direction
