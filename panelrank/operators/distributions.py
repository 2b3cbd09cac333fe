"""Distribution statistics of each column's finite values: histograms, kernel densities and normality tests."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelrank.functions.normal import normal_quantile, normal_upper_tail
from panelrank.functions.scalars import (
    array,
    finite_or_null,
    number,
    polynomial,
    quoted,
)
from panelrank.operators.bounded import create_small_dataframe
from panelrank.operators.columns import derive_columns, unpivot_values
from panelrank.operators.ordering import number_rows
from panelrank.operators.quantiles import attach_column_names

# Cells a quarter of a bandwidth wide and 12 Taylor terms approximate each kernel to about 1e-15.
CELLS_PER_BANDWIDTH = 4
EXPANSION_TERMS = 12

# Polynomial coefficients from Royston (1992), constant term first. The weight corrections are in
# 1/sqrt(n); the normalising transform is in n for n <= 11 and in ln(n) otherwise.
LAST_WEIGHT_COEFFICIENTS = (0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
NEXT_TO_LAST_WEIGHT_COEFFICIENTS = (
    0,
    0.042981,
    -0.293762,
    -1.752461,
    5.682633,
    -3.582633,
)
SMALL_SAMPLE_BOUND = (-2.273, 0.459)
SMALL_SAMPLE_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
SMALL_SAMPLE_LOG_STD = (1.3822, -0.77857, 0.062767, -0.0020322)
LARGE_SAMPLE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
LARGE_SAMPLE_LOG_STD = (-0.4803, -0.082676, 0.0030302)


class Moments(NamedTuple):
    """A column's count, minimum, maximum, mean and population standard deviation."""

    size: int
    low: float
    high: float
    mean: float
    deviation: float

    @property
    def axis(self) -> tuple[float, float]:
        """Plot axis limits: the minimum and maximum, padded by 0.5 for a constant column."""
        return (
            (self.low, self.high)
            if self.low < self.high
            else (self.low - 0.5, self.high + 0.5)
        )

    @property
    def bandwidth(self) -> float:
        """Kernel bandwidth by Scott's rule: the sample standard deviation times n^(-1/5)."""
        return self.deviation * math.sqrt(self.size / (self.size - 1)) * self.size**-0.2


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column in the order given, omitting columns with no finite values."""
    agg_exprs = (
        "count(*)",
        "min(value)",
        "max(value)",
        "avg(value)",
        "stddev_pop(value)",
    )
    rows = (
        unpivot_values(df, columns)
        .groupBy("column_no")
        .agg(*map(expr, agg_exprs))
        .collect()
    )
    return {
        columns[column_no]: Moments(*moments) for column_no, *moments in sorted(rows)
    }


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int = 50
) -> DataFrame:
    """Count values in equal-width bins over each column's range; the last bin includes the maximum."""
    bounds_df = create_small_dataframe(
        df.sparkSession,
        (
            (columns.index(column), column, *moments.axis)
            for column, moments in compute_column_moments(df, columns).items()
        ),
        "column_no int, feature string, low double, high double",
    )
    values_df = unpivot_values(df, columns).join(broadcast(bounds_df), "column_no")
    counts_df = values_df.groupBy(
        "column_no", expr(f"{_bin('value', 'low', 'high', num_bins)} AS bin_no")
    ).count()
    return (
        bounds_df.selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin_no")
        .join(broadcast(counts_df), ["column_no", "bin_no"], "left")
        .selectExpr(
            "feature",
            "bin_no",
            f"{_bin_edge('bin_no', 'low', 'high', num_bins)} AS bin_start",
            f"{_bin_edge('(bin_no + 1)', 'low', 'high', num_bins)} AS bin_end",
            "coalesce(count, 0) AS value_count",
        )
    )


def compute_scatter_grid(
    df: DataFrame, x_col: str, y_col: str, num_bins: int = 50
) -> DataFrame:
    """Count rows per non-empty cell of a uniform 2D grid, for scatter plots of arbitrarily large tables."""
    points_df = df.selectExpr(
        f"{finite_or_null(quoted(x_col))} AS x", f"{finite_or_null(quoted(y_col))} AS y"
    ).dropna()
    moments = compute_column_moments(points_df, points_df.columns)
    bin_exprs, edge_exprs = [], []
    for axis, column in (("x", x_col), ("y", y_col)):
        low, high = map(number, moments[axis].axis if moments else (None, None))
        bin_exprs.append(f"{_bin(axis, low, high, num_bins)} AS {axis}_bin")
        edge_exprs.append(
            f"{_bin_edge(f'{axis}_bin', low, high, num_bins)} AS {quoted(f'{column}_from')}"
        )
    return (
        points_df.groupBy(*map(expr, bin_exprs))
        .count()
        .selectExpr("x_bin", "y_bin", *edge_exprs, "count AS row_count")
    )


def estimate_kernel_densities(
    df: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Estimate Gaussian kernel densities on a grid over each column's range, using Scott's bandwidth.

    A Taylor expansion avoids cross joining the values with the grid. Let u and d be the offsets, in
    bandwidths, of a value and a grid point from the centre of the value's cell. The kernel is
    exp(-d^2/2) exp(-u^2/2) sum_k (du)^k / k!, so only the per-cell sums of exp(-u^2/2) u^k are needed.
    """
    param_rows = (
        (
            columns.index(column),
            column,
            moments.size,
            moments.low,
            moments.high,
            moments.bandwidth,
        )
        for column, moments in compute_column_moments(df, columns).items()
        if moments.low < moments.high
    )
    schema = "column_no int, feature string, size bigint, low double, high double, bandwidth double"
    params_df = broadcast(create_small_dataframe(df.sparkSession, param_rows, schema))
    binned_df = derive_columns(
        unpivot_values(df, columns).join(params_df, "column_no"),
        {"place": "(value - low) / bandwidth"},
        {"middle": f"rint(place * {CELLS_PER_BANDWIDTH}) / {CELLS_PER_BANDWIDTH}"},
        # These are never null; coalesce marks them non-nullable, which keeps the generated code for the products small.
        {"u": "coalesce(place - middle, 0D)"},
        {"weight": "coalesce(exp(-u * u / 2), 0D)"},
    )
    term_exprs = (
        f"sum(weight{' * u' * k}) / {math.factorial(k)}"
        for k in reversed(range(EXPANSION_TERMS))
    )
    cells_df = binned_df.groupBy("column_no", "middle").agg(
        expr(f"{array(term_exprs)} AS terms")
    )
    grid_df = derive_columns(
        cells_df.join(params_df, "column_no").selectExpr(
            "*", f"explode(sequence(0, {num_points - 1})) AS point_no"
        ),
        {"grid_value": f"low + point_no * (high - low) / {num_points - 1}"},
        {"d": "(grid_value - low) / bandwidth - middle"},
        {
            "kernels": "exp(-d * d / 2) * aggregate(terms, 0D, (total, term) -> total * d + term)"
        },
    )
    return grid_df.groupBy("feature", "point_no", "grid_value").agg(
        expr(
            "sum(greatest(kernels, 0D) / (size * bandwidth * sqrt(2 * pi()))) AS density"
        )
    )


def shapiro_wilk(
    panel: DataFrame, columns: Sequence[str], significance: float = 0.05
) -> DataFrame:
    """Run the Shapiro-Wilk test on all finite values of each column, using Royston's (1992) approximations.

    The weights are the rescaled normal scores of the ranks, except for the outermost one or two
    pairs. W therefore needs only a few sums and the two smallest and two largest values.
    """
    values_df = unpivot_values(
        panel, columns, keep=["hash(ticker, trade_date) AS tie_spreader"]
    )
    normal_scores_df = derive_columns(
        number_rows(values_df, order=["value", "tie_spreader"], within=["column_no"]),
        {
            "level": "(row_no + 1 - 0.375D) / (row_count + 0.25D)",
            "from_top": "row_count - 1 - row_no",
        },
        *normal_quantile("level", "normal_score"),
    )
    sums_df = normal_scores_df.groupBy("column_no").agg(
        expr("count(*) AS value_count"),
        expr("if(count(*) >= 3 AND min(value) < max(value), count(*), NULL) AS n"),
        expr("sum(normal_score * normal_score) AS score_squares"),
        expr("count(*) * covar_pop(normal_score, value) AS products"),
        expr("count(*) * var_pop(value) AS value_squares"),
        *(
            expr(f"max(normal_score) FILTER (WHERE from_top = {i}) AS score_{i}")
            for i in (0, 1)
        ),
        *(
            expr(f"sum(value * (int(from_top = {i}) - int(row_no = {i}))) AS gap_{i}")
            for i in (0, 1)
        ),
    )
    results_df = derive_columns(
        sums_df,
        *_w_statistic_layers(),
        *_p_value_layers(),
        {"is_normal": f"p_value > {number(significance)}"},
    )
    return attach_column_names(results_df, columns).selectExpr(
        "feature",
        "coalesce(value_count, 0) AS value_count",
        "w_statistic",
        "p_value",
        "is_normal",
    )


def _bin(value: str, low: str, high: str, num_bins: int) -> str:
    return f"int(least({num_bins - 1}, floor(try_divide({num_bins} * ({value} - {low}), {high} - {low}))))"


def _bin_edge(bin_no: str, low: str, high: str, num_bins: int) -> str:
    return f"{low} + {bin_no} * ({high} - {low}) / {num_bins}"


def _w_statistic_layers() -> list[dict[str, str]]:
    def build_weight_expr(i: int, coefficients: Sequence[float]) -> str:
        return f"try_divide(score_{i}, sqrt(score_squares)) + {polynomial(coefficients, 'pow(n, -0.5D)')}"

    remaining_squares = "score_squares - 2 * score_0 * score_0 - 2 * score_1 * score_1"
    remaining_weight = "1 - 2 * weight_0 * weight_0 - 2 * weight_1 * weight_1"
    weighted_sum = "rescale * products + (weight_0 - rescale * score_0) * gap_0 + (weight_1 - rescale * score_1) * gap_1"
    return [
        {
            "weight_0": f"if(n = 3, sqrt(0.5D), {build_weight_expr(0, LAST_WEIGHT_COEFFICIENTS)})",
            "weight_1": f"if(n > 5, {build_weight_expr(1, NEXT_TO_LAST_WEIGHT_COEFFICIENTS)}, 0D)",
            "score_1": "if(n > 5, score_1, 0D)",
        },
        {
            "rescale": f"if(n > 3, sqrt(({remaining_weight}) / ({remaining_squares})), 0D)"
        },
        {
            "w_statistic": f"if(n IS NULL, NULL, least(try_divide(pow({weighted_sum}, 2), value_squares), 1D))"
        },
    ]


def _p_value_layers() -> list[dict[str, str]]:
    small_sample_expr = f"-ln({polynomial(SMALL_SAMPLE_BOUND, 'n')} - ln(1 - w_statistic)) - {polynomial(SMALL_SAMPLE_MEAN, 'n')}"
    large_sample_expr = (
        f"ln(1 - w_statistic) - {polynomial(LARGE_SAMPLE_MEAN, 'ln(n)')}"
    )
    return [
        {
            "z": f"""if(n <= 11,
                ({small_sample_expr}) / exp({polynomial(SMALL_SAMPLE_LOG_STD, "n")}),
                ({large_sample_expr}) / exp({polynomial(LARGE_SAMPLE_LOG_STD, "ln(n)")}))"""
        },
        {"p_value": f"""CASE
                WHEN w_statistic = 1 THEN 1D
                WHEN n = 3 THEN greatest(6 / pi() * (asin(sqrt(w_statistic)) - pi() / 3), 0D)
                ELSE {normal_upper_tail("z")}
            END"""},
    ]
