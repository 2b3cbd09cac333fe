"""Naive reference implementations used to verify the library's results."""

import math
from functools import cache, reduce
from statistics import NormalDist, fmean

import numpy as np
import pandas as pd

from tests.helpers import NAN, run_sql_definition

KEYS = ["ticker", "trade_date"]
WINDOW_FAMILIES = (
    "volume_running_totals",
    "money_flow",
    "bollinger_bands",
    "keltner_channel",
    "donchian_and_ulcer",
    "vortex_and_ultimate",
    "rate_of_change_family",
    "ichimoku_cloud",
    "aroon_and_commodity_channel",
    "range_oscillators",
)


def ema(values, span, warm_up=True):
    result, level, count = [], NAN, 0
    for x in values:
        if not math.isnan(x):
            level = level + 2 * (x - level) / (span + 1) if count else x
            count += 1
        result.append(NAN if math.isnan(x) or (warm_up and count < span) else level)
    return pd.Series(result, dtype=float)


def wilder(values, span):
    result, level, observed = [], NAN, []
    for x in values:
        if not math.isnan(x):
            observed.append(x)
            level = (
                fmean(observed) if len(observed) == span else level + (x - level) / span
            )
        result.append(NAN if math.isnan(x) else level)
    return pd.Series(result, dtype=float)


def over(numerator, denominator):
    return numerator / denominator.replace(0, NAN)


def rolling_sum(values, window):
    return values.rolling(window).apply(math.fsum, raw=True)


def position_in_range(values, window, scale):
    lowest = values.rolling(window).min()
    highest = values.rolling(window).max()
    return (scale * (values - lowest) / (highest - lowest)).where(
        highest - lowest >= 1e-6
    )


def rsi(close):
    result, avg_gain, avg_loss = [NAN], 0.0, 0.0
    for row_number, change in enumerate(np.diff(close), start=2):
        avg_gain += (max(change, 0) - avg_gain) / 14
        avg_loss += (max(-change, 0) - avg_loss) / 14
        result.append(
            NAN
            if row_number < 14
            else 100.0 if avg_loss == 0 else 100 * avg_gain / (avg_gain + avg_loss)
        )
    return pd.Series(result, dtype=float)


def kama(close):
    result = []
    for i, price in enumerate(close):
        if i <= 10:
            result.append(price if i == 10 else NAN)
            continue
        volatility = sum(abs(close[j] - close[j - 1]) for j in range(i - 9, i + 1))
        efficiency = abs(price - close[i - 10]) / volatility if volatility else 0
        result.append(
            result[-1]
            + (efficiency * (2 / 3 - 2 / 31) + 2 / 31) ** 2 * (price - result[-1])
        )
    return pd.Series(result, dtype=float)


def parabolic_stops(high, low, close):
    sar_up = [NAN] * len(close)
    sar_down = [NAN] * len(close)
    uptrend = True
    sar = close.get(1)
    extreme = high[0]
    acceleration = 0.02
    for i in range(2, len(close)):
        sar += acceleration * (extreme - sar)
        if uptrend and low[i] < sar:
            uptrend = False
            sar = extreme
            extreme = low[i]
            acceleration = 0.02
        elif not uptrend and high[i] > sar:
            uptrend = True
            sar = extreme
            extreme = high[i]
            acceleration = 0.02
        elif uptrend:
            if high[i] > extreme:
                extreme = high[i]
                acceleration = min(acceleration + 0.02, 0.2)
            sar = min(sar, low[i - 1], low[i - 2])
        else:
            if low[i] < extreme:
                extreme = low[i]
                acceleration = min(acceleration + 0.02, 0.2)
            sar = max(sar, high[i - 1], high[i - 2])
        (sar_up if uptrend else sar_down)[i] = sar
    return pd.Series(sar_up, dtype=float), pd.Series(sar_down, dtype=float)


def recursive_indicators(bars):
    """Compute the recursive indicator families for one ticker's bars, which must be sorted by date."""
    high, low, close, volume, adj_close = (
        bars[name].astype(float)
        for name in ("high_price", "low_price", "close_price", "volume", "adj_close")
    )
    out = {key: bars[key] for key in KEYS}
    out["volume_fi"] = ema(close.diff() * volume, 13)
    out["volume_em"] = over(1e8 * (high.diff() + low.diff()) * (high - low), 2 * volume)
    out["volume_sma_em"] = rolling_sum(out["volume_em"], 14) / 14

    true_range = pd.concat(
        [high - low, (high - close.shift()).abs(), (low - close.shift()).abs()], axis=1
    ).max(axis=1)
    up_move = high.diff()
    down_move = -low.diff()
    has_previous = close.index > 0
    out["volatility_atr"] = wilder(true_range, 10)
    for name, move, opposite_move in (
        ("trend_adx_pos", up_move, down_move),
        ("trend_adx_neg", down_move, up_move),
    ):
        directional_move = move.where(move > opposite_move.clip(lower=0), 0).where(
            has_previous
        )
        out[name] = over(
            100 * wilder(directional_move, 14),
            wilder(true_range.where(has_previous), 14),
        )
    plus_di = out["trend_adx_pos"]
    minus_di = out["trend_adx_neg"]
    out["trend_adx"] = wilder(
        over(100 * (plus_di - minus_di).abs(), plus_di + minus_di), 14
    )

    for name, span in (("fast", 12), ("slow", 26)):
        out[f"trend_sma_{name}"], out[f"trend_ema_{name}"] = rolling_sum(
            close, span
        ) / span, ema(close, span)
    macd = ema(close, 12) - ema(close, 26)
    for name, suffix, line in (
        ("trend_macd", "diff", macd),
        ("momentum_ppo", "hist", over(100 * macd, ema(close, 26))),
        (
            "momentum_pvo",
            "hist",
            over(100 * (ema(volume, 12) - ema(volume, 26)), ema(volume, 26)),
        ),
    ):
        out |= {
            name: line,
            f"{name}_signal": ema(line, 9),
            f"{name}_{suffix}": line - ema(line, 9),
        }

    triple_ema = ema(ema(ema(close, 15), 15), 15)
    range_ema = ema(high - low, 9)
    out["trend_trix"] = 100 * (over(triple_ema, triple_ema.shift()) - 1)
    out["trend_mass_index"] = rolling_sum(over(range_ema, ema(range_ema, 9)), 25)
    out["momentum_tsi"] = over(
        100 * ema(ema(close.diff(), 25), 13), ema(ema(close.diff().abs(), 25), 13)
    )
    smoothed_stoch = ema(position_in_range(ema(close, 23) - ema(close, 50), 10, 100), 3)
    out["trend_stc"] = ema(position_in_range(smoothed_stoch, 10, 100), 3)
    for name, sar in zip(
        ("trend_psar_up", "trend_psar_down"),
        parabolic_stops(high, low, close),
        strict=True,
    ):
        out |= {
            name: sar,
            f"{name}_indicator": (sar.notna() & sar.shift().isna()).astype(int),
        }

    out["momentum_rsi"] = rsi(close)
    out["momentum_stoch_rsi"] = position_in_range(out["momentum_rsi"], 14, 1)
    out["momentum_stoch_rsi_k"] = rolling_sum(out["momentum_stoch_rsi"], 3) / 3
    out["momentum_stoch_rsi_d"] = rolling_sum(out["momentum_stoch_rsi_k"], 3) / 3
    out["momentum_kama"] = kama(close)

    for span in (5, 10, 20):
        out[f"sma_{span}"] = adj_close.rolling(span, min_periods=1).apply(
            np.nanmean, raw=True
        )
        out[f"ema_{span}"] = ema(adj_close, span, warm_up=False)
    out["sma_crossover"] = (out["sma_5"] - out["sma_20"] > 1e-9).astype(int)
    return pd.DataFrame(out)


@cache
def bars_with_indicators(data_dir):
    """Return the clean bars with all indicators and moving averages, ordered by ticker and date."""
    bars = (
        run_sql_definition(data_dir, "clean_bars")
        .to_pandas()
        .drop(columns="bar_id")
        .sort_values(KEYS)
    )
    recursive = pd.concat(
        recursive_indicators(series.reset_index())
        for _, series in bars.groupby("ticker")
    )
    windowed = (
        run_sql_definition(data_dir, name).to_pandas() for name in WINDOW_FAMILIES
    )
    return reduce(
        lambda left, right: left.merge(right, on=KEYS), [bars, recursive, *windowed]
    )


def yeo_johnson(values):
    """Apply the standardised Yeo-Johnson transform, grid-searching 10,001 exponents for the maximum likelihood."""
    x = values.dropna().to_numpy()
    if len(set(x)) < 2:
        return values * 0

    def transform(exponent):
        power = np.where(x >= 0, exponent, 2 - exponent)
        log_abs = np.log1p(np.abs(x))
        return np.sign(x) * np.divide(
            np.expm1(power * log_abs), power, out=log_abs, where=power != 0
        )

    signed_log_sum = np.sum(np.sign(x) * np.log1p(np.abs(x)))
    best = max(
        np.arange(-5000, 5001) / 1000,
        key=lambda e: (e - 1) * signed_log_sum
        - len(x) / 2 * np.log(transform(e).var()),
    )
    return pd.Series(
        (transform(best) - transform(best).mean()) / transform(best).std(),
        values.dropna().index,
    ).reindex(values.index)


def shapiro_wilk(values):
    """Compute the Shapiro-Wilk W statistic and p-value from the full weight vector."""
    x, n = np.sort(values), len(values)
    if n < 3 or x[0] == x[-1]:
        return NAN, NAN
    scores = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    corrections = (
        (-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0),
        (-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0),
    )[: 0 if n == 3 else 1 if n <= 5 else 2]
    weights = scores / np.linalg.norm(scores)
    tail_size = len(corrections)
    for i, correction in enumerate(corrections):
        weights[[i, -1 - i]] += np.array([-1, 1]) * np.polyval(correction, n**-0.5)
    inner = slice(tail_size, n - tail_size)
    weights[inner] *= math.sqrt(
        1 - 2 * np.sum(weights[:tail_size] ** 2)
    ) / np.linalg.norm(weights[inner])
    w = np.dot(weights, x - x.mean()) ** 2 / (n * x.var())
    if n == 3:
        return w, 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
    if n <= 11:
        y = -math.log(0.459 * n - 2.273 - math.log(1 - w))
        mean = np.polyval([-6.714e-4, 0.025054, -0.39978, 0.544], n)
        log_std = np.polyval([-2.0322e-3, 0.062767, -0.77857, 1.3822], n)
    else:
        y, log_n = math.log(1 - w), math.log(n)
        mean = np.polyval([3.8915e-3, -0.083751, -0.31082, -1.5861], log_n)
        log_std = np.polyval([3.0302e-3, -0.082676, -0.4803], log_n)
    return w, 1 - NormalDist(mean, math.exp(log_std)).cdf(y)


def mean_ndcg(scored, score_col="score"):
    """Compute mean NDCG@5 over dates with more than one row. Tied scores share their mean gain."""
    per_date = []
    for _, rows in scored.groupby("trade_date"):
        gains = (
            rows.assign(gain=rows.groupby(score_col).relevance.transform("mean"))
            .sort_values(score_col)
            .gain[::-1]
        )
        dcg, ideal_dcg = (
            sum(g / math.log2(i + 2) for i, g in enumerate(list(ranked_gains)[:5]))
            for ranked_gains in (gains, sorted(rows.relevance)[::-1])
        )
        per_date += [dcg / ideal_dcg if ideal_dcg else 0] * (len(rows) > 1)
    return fmean(per_date)
