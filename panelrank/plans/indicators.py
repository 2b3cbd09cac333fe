"""Jobs that compute families of technical indicators, one row per clean bar."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.indicators import momentum, trend, volatility, volume
from panelrank.indicators.base import Indicator, add_indicators
from panelrank.indicators.catalogue import add_filled_indicators, all_indicators
from panelrank.operators.columns import KEYS
from panelrank.runtime import with_compact_parquet
from panelrank.sources.bars import bar_histories
from panelrank.sources.csv_files import COMPRESSION_MIN_ROWS
from panelrank.sources.tables import landed_bar_count, read_table

_INPUTS = ("high_price", "low_price", "close_price", "volume")


def volume_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accumulation/distribution, on-balance volume, volume-price trend and the negative volume index."""
    return _compute_indicators(
        spark,
        data_dir,
        volume.accumulation_distribution(),
        volume.on_balance_volume(),
        volume.volume_price_trend(),
        volume.negative_volume_index(),
    )


def money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Chaikin money flow, the rolling volume-weighted average price (VWAP) and the money flow index."""
    return _compute_indicators(
        spark,
        data_dir,
        volume.chaikin_money_flow(),
        volume.volume_weighted_price(),
        volume.money_flow_index(),
    )


def force_and_ease_of_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed force index, and ease of movement with its moving average."""
    return _compute_indicators(
        spark, data_dir, volume.force_index(), volume.ease_of_movement()
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger bands with bandwidth, %B and breakout flags."""
    return _compute_indicators(spark, data_dir, volatility.bollinger())


def keltner_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-bar Keltner channel with its width, the relative position of the close and breakout flags."""
    return _compute_indicators(spark, data_dir, volatility.keltner())


def donchian_and_ulcer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar Donchian channel and the ulcer index."""
    return _compute_indicators(
        spark, data_dir, volatility.donchian(), volatility.ulcer_index()
    )


def true_range_and_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average true range (ATR) and the average directional index (ADX) with +DI and -DI."""
    return _compute_indicators(
        spark, data_dir, volatility.average_true_range(), trend.directional_index()
    )


def vortex_and_ultimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vortex indicator and the ultimate oscillator."""
    return _compute_indicators(
        spark, data_dir, trend.vortex(), momentum.ultimate_oscillator()
    )


def rate_of_change_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative returns, rate of change, Know Sure Thing and the detrended price oscillator."""
    return _compute_indicators(
        spark,
        data_dir,
        momentum.simple_returns(),
        momentum.rate_of_change(),
        trend.know_sure_thing(),
        trend.detrended_price(),
    )


def ichimoku_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Ichimoku conversion and base lines, and both spans with and without a 26-bar lag."""
    return _compute_indicators(spark, data_dir, trend.ichimoku())


def aroon_and_commodity_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Aroon lines and the commodity channel index (CCI)."""
    return _compute_indicators(
        spark, data_dir, trend.aroon(), trend.commodity_channel()
    )


def range_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stochastic oscillator with its signal line, Williams %R and the awesome oscillator."""
    return _compute_indicators(
        spark, data_dir, momentum.stochastic(), momentum.awesome_oscillator()
    )


def macd_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12- and 26-bar moving averages, MACD, and the percentage price and volume oscillators."""
    return _compute_indicators(
        spark,
        data_dir,
        trend.simple_moving_averages(),
        trend.macd(),
        momentum.price_oscillator(),
        momentum.volume_oscillator(),
    )


def repeated_smoothing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TRIX, the mass index and the true strength index."""
    return _compute_indicators(
        spark, data_dir, trend.trix(), trend.mass_index(), momentum.true_strength()
    )


def schaff_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Schaff trend cycle, which ranges from 0 to 100."""
    return _compute_indicators(spark, data_dir, trend.schaff_cycle())


def parabolic_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parabolic SAR for uptrends and downtrends, and flag the start of each trend."""
    return _compute_indicators(spark, data_dir, trend.stop_and_reverse())


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and the stochastic RSI with its %K and %D lines."""
    return _compute_indicators(spark, data_dir, momentum.relative_strength_index())


def adaptive_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaufman's adaptive moving average (KAMA) of the close."""
    return _compute_indicators(spark, data_dir, momentum.adaptive_average())


def all_indicators_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 86 indicators, forward-filling nulls and using neutral defaults during warm-up.

    With a million or more raw bars, the result is bound to a cloned session that writes Parquet
    with zstd, unless the session already has a codec configured.
    """
    if landed_bar_count(spark, data_dir) >= COMPRESSION_MIN_ROWS:
        spark = with_compact_parquet(spark)
    return add_filled_indicators(_read_bars(spark, data_dir), all_indicators()).drop(
        *_INPUTS
    )


def _compute_indicators(
    spark: SparkSession, data_dir: str, *indicators: Indicator
) -> DataFrame:
    return add_indicators(_read_bars(spark, data_dir), indicators).drop(*_INPUTS)


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_histories(read_table(spark, data_dir, "price_bars")).selectExpr(
        *KEYS, *_INPUTS
    )
