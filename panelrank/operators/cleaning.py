"""Panel cleaning: deduplication, handling of non-finite values, and imputation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from panelrank.functions.scalars import finite_or_null, is_finite, number, quoted
from panelrank.functions.windows import (
    TICKER_ROW_NUMBER,
    last_known,
    next_non_null,
    over_partition,
)
from panelrank.operators.columns import (
    KEYS,
    LABEL,
    derive_columns,
    drop_temp_columns,
    require_columns,
)
from panelrank.operators.recurrence import SeriesBlock, apply_recurrence


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_columns = {
        f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
    }
    return df.selectExpr(
        *(
            (
                f"{finite_or_null(quoted(c))} AS {quoted(c)}"
                if c in float_columns
                else quoted(c)
            )
            for c in df.columns
        )
    )


def dedup_panel(df: DataFrame) -> DataFrame:
    """Replace non-finite values with null and deduplicate by ticker and date, assuming duplicates are identical.

    Duplicates are combined before the shuffle, so a heavily duplicated row does not cause skew.
    """
    return dedup_identical_rows(nullify_non_finite(df))


def dedup_identical_rows(df: DataFrame) -> DataFrame:
    """Deduplicate by ticker and date, assuming all rows with the same key are identical.

    ``max`` selects the common value with half the shuffle state of ``dropDuplicates``.
    """
    value_columns = [quoted(column) for column in df.columns if column not in KEYS]
    return df.groupBy(*KEYS).agg(*(F.expr(f"max({c}) AS {c}") for c in value_columns))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows that have a finite label, without deduplicating."""
    return require_columns(df, [*KEYS, LABEL], "the feature table").filter(
        is_finite(LABEL)
    )


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str, keep: str = "first"
) -> DataFrame:
    """Keep the row with the lowest (``keep="first"``) or highest (``"last"``) ``order_by`` value for each key.

    ``order_by`` must be unique within a key, so that all columns come from the same row. Aggregating
    each column separately lets numeric rows use a hash aggregation that combines before the shuffle.
    """
    agg_func = {"first": "min_by", "last": "max_by"}[keep]
    value_columns = [quoted(column) for column in df.columns if column not in keys]
    return df.groupBy(*keys).agg(
        *(F.expr(f"{agg_func}({c}, {order_by}) AS {c}") for c in value_columns)
    )


def drop_sparse_rows(df: DataFrame, max_missing: int = 10) -> DataFrame:
    """Drop rows with more than ``max_missing`` missing values."""
    return df.dropna(thresh=max(len(df.columns) - max_missing, 0))


def forward_fill(
    panel: DataFrame, columns: Sequence[str], default: float | None = None
) -> DataFrame:
    """Fill nulls with the ticker's previous non-null value, or with ``default`` if there is none."""
    fill_exprs = {column: last_known(quoted(column)) for column in columns}
    if default is not None:
        fill_exprs = {
            column: f"coalesce({expr}, {number(default)})"
            for column, expr in fill_exprs.items()
        }
    return derive_columns(panel, fill_exprs)


def interpolate_linear(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Linearly interpolate missing values by row position within each ticker, leaving every value finite.

    Leading and trailing gaps take the nearest value. Infinities and series with no values become 0.
    """
    finite_exprs = {}
    neighbour_exprs = {}
    fill_exprs = {}
    for i, column in enumerate(columns):
        value = quoted(column)
        before = f"_before_{i}"
        after = f"_after_{i}"
        finite_exprs[f"_value_{i}"] = finite_or_null(value)
        finite_exprs[f"_row_{i}"] = f"if({is_finite(value)}, _row, NULL)"
        neighbour_exprs |= {
            before: last_known(f"_value_{i}"),
            f"{before}_row": last_known(f"_row_{i}"),
            after: next_non_null(f"_value_{i}"),
            f"{after}_row": next_non_null(f"_row_{i}"),
        }
        interpolated = f"{before} + ({after} - {before}) * (_row - {before}_row) / ({after}_row - {before}_row)"
        fill_exprs[column] = (
            f"if(abs({value}) = double('inf'), 0D, coalesce(_value_{i}, {interpolated}, {before}, {after}, 0D))"
        )
    return drop_temp_columns(
        derive_columns(
            panel,
            {"_row": TICKER_ROW_NUMBER},
            finite_exprs,
            neighbour_exprs,
            fill_exprs,
        )
    )


def impute_ticker_mean(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace zeros and nulls with the ticker's mean. Zeros are included when computing the mean."""
    return derive_columns(
        panel,
        {
            c: f"coalesce(nullif({quoted(c)}, 0), {over_partition(f'avg({quoted(c)})')})"
            for c in columns
        },
    )


def standardise_per_ticker(
    panel: DataFrame, columns: Sequence[str], so_far: bool = False
) -> DataFrame:
    """Compute z-scores over each ticker's full history, or over an expanding window if ``so_far`` is set.

    Nulls are treated as 0, and a constant series yields 0. This runs in Arrow batches, since two window
    aggregates for each of a hundred columns cost several times as much.
    """

    def compute_z_scores(series: SeriesBlock) -> dict[str, np.ndarray]:
        values = [np.nan_to_num(series[column]) for column in columns]
        scores = (
            series.standardised_so_far(np.column_stack(values)).T
            if so_far
            else map(series.standardised, values)
        )
        return dict(zip(columns, scores, strict=True))

    fields = [
        StructField(f.name, DoubleType()) if f.name in columns else f
        for f in panel.schema
    ]
    return apply_recurrence(
        derive_columns(panel, {"_row": TICKER_ROW_NUMBER}),
        compute_z_scores,
        StructType(fields),
    )


def last_snapshot(panel: DataFrame) -> DataFrame:
    """Return one row per ticker with each column's latest non-null value. Values may come from different dates."""
    value_columns = [quoted(column) for column in panel.columns if column != "ticker"]
    return panel.groupBy("ticker").agg(
        *(
            F.expr(f"max_by({c}, if({c} IS NULL, NULL, trade_date)) AS {c}")
            for c in value_columns
        )
    )
