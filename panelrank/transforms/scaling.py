"""Standardise columns by their mean and population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelrank.functions.scalars import array, finite_or_zero, number, quoted
from panelrank.operators.bounded import create_small_dataframe
from panelrank.operators.cleaning import standardise_per_ticker
from panelrank.operators.columns import (
    derive_columns,
    drop_temp_columns,
    unpivot_values,
)
from panelrank.operators.distributions import compute_column_moments
from panelrank.transforms.saved import JsonSerializable


@dataclass(frozen=True)
class Scaler(JsonSerializable):
    """A standard scaler: an ordered feature list with each feature's mean and standard deviation.

    Missing, null and non-finite features are treated as 0 during both fitting and scaling.
    """

    features: list[str]
    centers: list[float]
    spreads: list[float]
    row_count: int | None = None

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler. Constant features get a spread of 1; empty input gives a scaler with no features."""
        moments = compute_column_moments(fill_invalid_with_zero(df, features), features)
        return cls(
            features=list(moments),
            centers=[m.mean if m.low < m.high else m.low for m in moments.values()],
            spreads=[m.deviation if m.low < m.high else 1.0 for m in moments.values()],
            row_count=max((m.size for m in moments.values()), default=0),
        )

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaler":
        """Return a scaler that leaves finite values unchanged."""
        return cls(list(features), [0.0] * len(features), [1.0] * len(features))

    def absent_from(self, df: DataFrame) -> list[str]:
        """Return the features missing from ``df``, matching column names case-sensitively."""
        present = set(df.columns)
        return [feature for feature in self.features if feature not in present]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the features with their scaled values, adding any missing feature columns."""
        return derive_columns(df, self._scaled(df))

    def vector(self, df: DataFrame) -> str:
        """Return a SQL expression that assembles the scaled features into an array."""
        return array(self._scaled(df).values())

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as a DataFrame with one row per feature."""
        rows = zip(
            self.features,
            range(len(self.features)),
            self.centers,
            self.spreads,
            strict=True,
        )
        return create_small_dataframe(
            spark, rows, "feature string, input_order int, center double, spread double"
        )

    def _scaled(self, df: DataFrame) -> dict[str, str]:
        missing, scaled_exprs = self.absent_from(df), {}
        for feature, center, spread in zip(
            self.features, self.centers, self.spreads, strict=True
        ):
            value = "0D" if feature in missing else finite_or_zero(quoted(feature))
            scaled_exprs[feature] = f"({value} - {number(center)}) / {number(spread)}"
        return scaled_exprs


def fill_invalid_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select only ``columns``, replacing null and non-finite values with 0."""
    return df.selectExpr(
        *(f"{finite_or_zero(quoted(column))} AS {quoted(column)}" for column in columns)
    )


def fit_ticker_scales(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a ``scales`` array per ticker with each column's mean and standard deviation, in the order given.

    The statistics grow with the number of tickers, so they stay in a DataFrame. Constant columns get a null spread.
    """
    filled = derive_columns(
        panel, {column: finite_or_zero(quoted(column)) for column in columns}
    )
    return (
        unpivot_values(filled, columns, keep=["ticker"])
        .groupBy("ticker", "column_no")
        .agg(
            expr("avg(value) AS center"),
            expr("if(min(value) < max(value), stddev_pop(value), NULL) AS spread"),
        )
        .groupBy("ticker")
        .agg(
            expr(
                "sort_array(collect_list(struct(column_no, center, spread))) AS scales"
            )
        )
    )


def apply_ticker_scales(
    panel: DataFrame, columns: Sequence[str], ticker_scales: DataFrame
) -> DataFrame:
    """Compute z-scores from fitted per-ticker scales, using 0 for columns that were constant during fitting.

    Tickers not seen during fitting are standardised over an expanding window of their own history,
    so they can be ranked without look-ahead bias.
    """
    zscore_exprs = {
        column: f"coalesce(try_divide(coalesce({quoted(column)}, 0D) - _centers[{i}], _spreads[{i}]), 0D)"
        for i, column in enumerate(columns)
    }
    scales = ticker_scales.selectExpr(
        "ticker", "scales.center AS _centers", "scales.spread AS _spreads"
    )
    unseen = standardise_per_ticker(
        panel.join(scales, "ticker", "left_anti"), columns, so_far=True
    )
    return drop_temp_columns(
        derive_columns(panel.join(scales, "ticker"), zscore_exprs)
    ).unionByName(unseen)
