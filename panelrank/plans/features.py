"""Jobs that derive labels and features from price bars, or clean and transform the feature table."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.scalars import quoted
from panelrank.indicators.averages import (
    SPANS,
    exponential_moving_averages,
    simple_moving_averages,
)
from panelrank.indicators.base import add_indicators
from panelrank.operators import features
from panelrank.operators.cleaning import (
    dedup_identical_rows,
    dedup_panel,
    impute_ticker_mean,
    interpolate_linear,
    filter_labelled,
)
from panelrank.operators.columns import KEYS, LABEL, feature_columns, technical_columns
from panelrank.plans.ingest import clean_bars
from panelrank.runtime import checkpoint_frame, resolve_output_dir
from panelrank.sources.csv_files import write_and_reload_csv, write_csv
from panelrank.sources.tables import read_features
from panelrank.transforms.clipping import Fences
from panelrank.transforms.components import Components
from panelrank.transforms.power import PowerTransform
from panelrank.transforms.selection import Selection

SKEWED_INDICATORS = ("momentum_rsi", "trend_macd", "volatility_atr")
KEY_COLUMNS = (LABEL, *SKEWED_INDICATORS, "sentiment")


def forward_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-, 7- and 10-bar forward returns per ticker."""
    return features.add_forward_returns(
        _read_adjusted_closes(spark, data_dir), (5, 7, 10)
    ).drop("adj_close")


def lag_and_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 3- and 5-bar lags of the adjusted close and trailing return, plus calendar features."""
    panel = features.add_trailing_return(
        features.add_lags(_read_adjusted_closes(spark, data_dir), "adj_close")
    )
    panel = features.add_lags(panel, "trailing_return", name="return")
    return features.add_calendar_fields(panel).drop("adj_close", "trailing_return")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and exponential moving averages of the adjusted close over 5, 10 and 20 bars."""
    panel = add_indicators(
        _read_adjusted_closes(spark, data_dir),
        [simple_moving_averages(), exponential_moving_averages()],
    )
    return panel.selectExpr(
        *KEYS,
        *(f"{kind}_{span}" for kind in ("sma", "ema") for span in SPANS),
        "sma_crossover",
    )


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bar price volatility, the trailing return and the return-to-risk ratio."""
    panel = features.add_trailing_return(
        features.add_rolling_std(_read_adjusted_closes(spark, data_dir))
    )
    return features.add_return_to_risk(panel).drop("adj_close")


def market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each ticker's price and the mean market price."""
    return features.correlate_with_market(
        features.add_market_level(_read_adjusted_closes(spark, data_dir))
    )


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean market price per date and each ticker's 30-bar rolling beta against it."""
    panel = features.add_rolling_beta(
        features.add_market_level(_read_adjusted_closes(spark, data_dir))
    )
    return panel.selectExpr(*KEYS, "market_level", "beta")


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute valuation, turnover and momentum ratios after imputing EPS and market cap with per-ticker means."""
    imputed_df = impute_ticker_mean(
        dedup_panel(read_features(spark, data_dir)), ["eps", "market_cap"]
    )
    return features.add_financial_ratios(imputed_df).selectExpr(
        *KEYS,
        "eps",
        "market_cap",
        "pe_to_eps",
        "volume_to_market_cap",
        "rsi_macd_ratio",
    )


def interpolate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing feature values per ticker and replace infinities with 0."""
    features_df = read_features(spark, data_dir)
    columns = feature_columns(features_df)
    return interpolate_linear(
        dedup_identical_rows(features_df.select(*KEYS, *map(quoted, columns))), columns
    )


def clip_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip outliers in the label and key features, and write all columns to the CSV dataset ``clamped``."""
    path = f"{resolve_output_dir(spark, output_dir, 'clip_outliers')}/clamped"
    panel = checkpoint_frame(dedup_panel(read_features(spark, data_dir)))
    return write_and_reload_csv(
        Fences.fit(panel, KEY_COLUMNS).transform(panel), path
    ).selectExpr(*KEYS, *KEY_COLUMNS)


def power_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip the label and three skewed indicators, then power-transform them to approximate a standard normal.

    All columns are written to the CSV dataset ``transformed``.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'power_transform')}/transformed"
    columns = [LABEL, *SKEWED_INDICATORS]
    panel = checkpoint_frame(dedup_panel(read_features(spark, data_dir)))
    clipped_df = Fences.fit(panel, columns).transform(panel)
    return write_and_reload_csv(
        PowerTransform.fit(clipped_df, columns).transform(clipped_df), path
    ).selectExpr(*KEYS, *columns)


def technical_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute five principal components of the technical features and save the PCA model as ``components.json``."""
    panel = checkpoint_frame(dedup_panel(read_features(spark, data_dir)))
    components = Components.fit(panel, technical_columns(panel))
    components.save(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'technical_components')}/components.json",
    )
    return components.transform(panel).selectExpr(*KEYS, *components.columns)


def select_informative_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the 50 most informative features for the label and write their values to the CSV dataset ``selected``."""
    labelled_df = checkpoint_frame(
        dedup_panel(filter_labelled(read_features(spark, data_dir))).fillna(0)
    )
    selection = Selection.fit(labelled_df, feature_columns(labelled_df))
    write_csv(
        selection.transform(labelled_df),
        f"{resolve_output_dir(spark, output_dir, 'select_features')}/selected",
    )
    return selection.as_table(spark)


def _read_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(spark, data_dir).selectExpr(*KEYS, "adj_close")
