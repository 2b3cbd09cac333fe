"""Test recursive indicators against reference loops, and check properties shared by all indicators."""

import pytest
from panelrank.indicators.momentum import rate_of_change
from panelrank.operators import recurrence
from panelrank.plans import features, indicators
from tests.brute_force import KEYS, bars_with_indicators
from tests.helpers import assert_same_rows, column, session_settings


@pytest.mark.parametrize(
    "job",
    [
        indicators.force_and_ease_of_movement,
        indicators.true_range_and_direction,
        indicators.macd_family,
        indicators.repeated_smoothing_indicators,
        indicators.schaff_trend_cycle,
        indicators.parabolic_sar,
        indicators.relative_strength,
        indicators.adaptive_moving_average,
        features.moving_averages,
    ],
)
def test_recursive_indicators_match_per_ticker_loop(spark, data_dir, job):
    actual = job(spark, data_dir)
    assert_same_rows(actual, bars_with_indicators(data_dir)[actual.columns])


def test_series_are_not_split_at_arrow_batch_or_block_boundaries(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(recurrence, "BLOCK_ROWS", 30)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = indicators.macd_family(spark, odd_dir)
        assert_same_rows(actual, bars_with_indicators(odd_dir)[actual.columns])


def test_filled_indicators_forward_fill_then_default_to_neutral(spark, odd_dir):
    actual = indicators.all_indicators_filled(spark, odd_dir)
    unfilled = bars_with_indicators(odd_dir)
    cols = actual.columns[2:]
    prices = unfilled[cols].filter(
        regex="vwap|_(bb|kc|dc)[mchl]$|_[se]ma_(fast|slow)|ichimoku|psar_(up|down)$|kama"
    )
    percentage_cols = [
        "volume_mfi",
        "momentum_rsi",
        "momentum_uo",
        "momentum_stoch",
        "momentum_stoch_signal",
    ]
    neutral_values = (
        dict.fromkeys(cols, 0)
        | dict.fromkeys(percentage_cols, 50)
        | {"momentum_wr": -50}
    )
    neutral_values |= dict.fromkeys(prices, unfilled.close_price)
    expected = unfilled[KEYS].join(
        unfilled.groupby("ticker")[cols].ffill().fillna(neutral_values)
    )
    assert not expected.isna().any(axis=None)
    assert_same_rows(actual, expected)
