"""Momentum indicators: oscillators and returns."""

import numpy as np

from panelrank.functions.scalars import relative_change, safe_divide
from panelrank.functions.windows import (
    earlier,
    over_expanding_window,
    over_rolling_window,
)
from panelrank.indicators.base import (
    Indicator,
    IndicatorStep,
    rolling_aggregate,
    rolling_mean,
)
from panelrank.indicators.trend import MIN_RANGE
from panelrank.operators.recurrence import SeriesBlock, divide

# Ultimate Oscillator windows as (window size, weight) pairs.
ULTIMATE_WINDOWS = ((7, 4), (14, 2), (28, 1))


def relative_strength_index(span: int = 14, smoothing: int = 3) -> Indicator:
    """Compute the Relative Strength Index (RSI) and the Stochastic RSI with its %K and %D lines."""

    def recurrence(series: SeriesBlock) -> dict[str, np.ndarray]:
        gains, losses = (series.smooth(series[column], 1, span) for column in inputs)
        rsi = np.where(losses == 0, 100.0, divide(100 * gains, gains + losses))
        rsi = np.where(series.row >= span, rsi, np.nan)
        rolling_min = series.rolling(np.minimum, rsi, span)
        rolling_range = series.rolling(np.maximum, rsi, span) - rolling_min
        stoch_rsi = (rsi - rolling_min) / np.where(
            rolling_range < MIN_RANGE, np.nan, rolling_range
        )
        stoch_k = series.rolling(np.add, stoch_rsi, smoothing) / smoothing
        stoch_d = series.rolling(np.add, stoch_k, smoothing) / smoothing
        return dict(zip(columns, (rsi, stoch_rsi, stoch_k, stoch_d), strict=True))

    inputs = {
        "_rsi_gain": "greatest(_change, 0D)",
        "_rsi_loss": "greatest(-_change, 0D)",
    }
    columns = [
        "momentum_rsi",
        "momentum_stoch_rsi",
        "momentum_stoch_rsi_k",
        "momentum_stoch_rsi_d",
    ]
    return Indicator(
        [IndicatorStep(formulas=inputs)], recurrence, reads=list(inputs), writes=columns
    )


def true_strength(slow: int = 25, fast: int = 13) -> Indicator:
    """Compute the True Strength Index (TSI): double-smoothed change over double-smoothed absolute change, in percent."""

    def recurrence(series: SeriesBlock) -> dict[str, np.ndarray]:
        change = series["_change"]
        smoothed, smoothed_abs = (
            series.ema(series.ema(values, slow), fast)
            for values in (change, np.abs(change))
        )
        return {"momentum_tsi": divide(100 * smoothed, smoothed_abs)}

    return Indicator(recurrence=recurrence, reads=["_change"], writes=["momentum_tsi"])


def ultimate_oscillator() -> Indicator:
    """Compute the Ultimate Oscillator: buying pressure relative to true range, weighted across three windows."""

    def buying_pressure_ratio(window: int) -> str:
        buying_pressure = over_rolling_window(
            "sum(close_price - least(low_price, _close_1))", window
        )
        return safe_divide(
            buying_pressure,
            rolling_aggregate("sum(_true_range)", window, from_row=window + 1),
        )

    weighted_sum = " + ".join(
        f"{weight} * {buying_pressure_ratio(window)}"
        for window, weight in ULTIMATE_WINDOWS
    )
    return Indicator(
        [
            IndicatorStep(
                {
                    "momentum_uo": f"100 * ({weighted_sum}) / {sum(weight for _, weight in ULTIMATE_WINDOWS)}"
                }
            )
        ]
    )


def stochastic(window: int = 14, signal: int = 3) -> Indicator:
    """Compute the stochastic oscillator (%K), its signal line and Williams %R."""
    extremes = {
        "_stoch_high": rolling_aggregate("max(high_price)", window),
        "_stoch_low": over_rolling_window("min(low_price)", window),
    }
    williams_r, stoch_k = (
        safe_divide(f"100 * (close_price - {column})", "_stoch_high - _stoch_low")
        for column in extremes
    )
    return Indicator(
        [
            IndicatorStep(extremes, {"momentum_stoch": stoch_k}),
            IndicatorStep(
                {"momentum_stoch_signal": rolling_mean("momentum_stoch", signal)},
                {"momentum_wr": williams_r},
            ),
        ]
    )


def awesome_oscillator(fast: int = 5, slow: int = 34) -> Indicator:
    """Compute the Awesome Oscillator: the fast SMA of the bar midpoints minus the slow SMA."""
    midpoint = "(high_price + low_price) / 2"
    return Indicator(
        [
            IndicatorStep(
                {
                    "momentum_ao": f"{rolling_mean(midpoint, fast)} - {rolling_mean(midpoint, slow)}"
                }
            )
        ]
    )


def rate_of_change(window: int = 12) -> Indicator:
    """Compute the rate of change (ROC): the percentage change in the close over ``window`` bars."""
    return Indicator(
        [
            IndicatorStep(
                {
                    "momentum_roc": f"100 * {relative_change('close_price', earlier('close_price', window))}"
                }
            )
        ]
    )


def price_oscillator(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Compute the Percentage Price Oscillator (PPO), MACD as a percentage of the slow EMA, and its signal line."""
    return _percentage_oscillator("momentum_ppo", "close_price", fast, slow, signal)


def volume_oscillator(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Compute the Percentage Volume Oscillator (PVO): the PPO formula applied to volume."""
    return _percentage_oscillator("momentum_pvo", "volume", fast, slow, signal)


def adaptive_average(window: int = 10, fast: int = 2, slow: int = 30) -> Indicator:
    """Compute Kaufman's Adaptive Moving Average (KAMA), which responds faster when the price is trending."""
    efficiency_ratio = safe_divide(
        f"abs(close_price - {earlier('close_price', window)})",
        over_rolling_window("sum(abs(_change))", window),
    )
    fast_alpha = f"2D / {fast + 1}"
    slow_alpha = f"2D / {slow + 1}"
    inputs = {
        "_kama_close": f"if(_row > {window}, close_price, NULL)",
        "_kama_speed": f"pow(coalesce(_kama_efficiency, 0D) * ({fast_alpha} - {slow_alpha}) + {slow_alpha}, 2)",
    }
    return Indicator(
        [IndicatorStep({"_kama_efficiency": efficiency_ratio}, inputs)],
        lambda series: {
            "momentum_kama": series.smooth(series["_kama_close"], series["_kama_speed"])
        },
        reads=list(inputs),
        writes=["momentum_kama"],
    )


def simple_returns() -> Indicator:
    """Compute the daily, daily log and cumulative returns of the close, in percent."""
    formulas = {
        "others_dr": f"100 * {relative_change('close_price', '_close_1')}",
        "others_dlr": f"100 * ln({safe_divide('close_price', '_close_1')})",
        "others_cr": f"100 * {relative_change('close_price', '_first_close')}",
    }
    return Indicator(
        [
            IndicatorStep(
                {"_first_close": over_expanding_window("first(close_price)")}, formulas
            )
        ]
    )


def _percentage_oscillator(
    output_column: str, input_column: str, fast: int, slow: int, signal: int
) -> Indicator:
    def recurrence(series: SeriesBlock) -> dict[str, np.ndarray]:
        fast_ema, slow_ema = (
            series.ema(series[input_column], span) for span in (fast, slow)
        )
        oscillator = divide(100 * (fast_ema - slow_ema), slow_ema)
        signal_line = series.ema(oscillator, signal)
        return dict(
            zip(
                columns,
                (oscillator, signal_line, oscillator - signal_line),
                strict=True,
            )
        )

    columns = [output_column, f"{output_column}_signal", f"{output_column}_hist"]
    return Indicator(recurrence=recurrence, writes=columns)
