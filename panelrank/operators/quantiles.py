"""Exact and approximate quantiles of many columns at once.

Spark's exact ``percentile`` collects a column's distinct values in one task. This module uses
histogram refinement instead: it counts values in logarithmic cells, then repeatedly subdivides the
cells containing a target rank. Two scans suffice for tens of millions of rows, and four for any table.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from panelrank.functions.scalars import array, bin_index, number, literal_at
from panelrank.operators.bounded import create_small_dataframe
from panelrank.operators.columns import derive_columns, unpivot_values

CELLS_PER_LOG_UNIT = 64
SUBCELLS = 65_536

# Monotonic in the value. The offset keeps the cell index positive for the smallest positive double.
_LOG_CELL = f"if(value = 0, 0L, bigint(sign(value)) * floor({CELLS_PER_LOG_UNIT} * (ln(abs(value)) + 750)))"
_CELL_SCHEMA = "column_no int, log_cell bigint, low double, high double, size bigint, below bigint, total bigint"


@dataclass(frozen=True)
class Quantiles:
    """The cut points that divide a column's n values into equal-frequency bins.

    Cut point k is at 0-based rank k(n-1)/num_bins. ``lower`` holds the value at the floor of each
    rank; ``interpolated`` holds the linear interpolation between that value and the next.
    """

    lower: tuple[float, ...]
    interpolated: tuple[float, ...]


def find_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    rank_error: float = 0.0,
    subcells: int = SUBCELLS,
) -> dict[str, Quantiles]:
    """Compute the quantiles of each column's finite values, omitting columns that have none.

    Results are exact by default. A positive ``rank_error`` allows ranks to be too low by up to that
    fraction of the value count, which usually saves a scan. Results never depend on partitioning.
    At most two cells per column and quantile are collected or broadcast.
    """
    values_df = derive_columns(unpivot_values(df, columns), {"log_cell": _LOG_CELL})
    coarse_cells_df = derive_columns(
        _aggregate_cells(values_df, "column_no", "log_cell"),
        {"start": "0L", "total": "sum(size) OVER (PARTITION BY column_no)"},
    )

    def refine_cells(cells_df: DataFrame) -> DataFrame:
        return _filter_quantile_cells(
            _subdivide_cells(values_df, cells_df, subcells), num_bins
        )

    target_cells_df = (
        _filter_quantile_cells(coarse_cells_df, num_bins)
        if rank_error
        else refine_cells(_filter_quantile_cells(coarse_cells_df, num_bins))
    )
    resolved_cells: dict[int, list[Row]] = defaultdict(list)
    while True:
        unresolved_cells = []
        for cell in target_cells_df.collect():
            is_resolved = cell.low == cell.high or cell.size <= rank_error * cell.total
            (
                resolved_cells[cell.column_no] if is_resolved else unresolved_cells
            ).append(cell)
        if not unresolved_cells:
            return {
                columns[column_no]: _extract_quantiles(
                    resolved_cells[column_no], num_bins
                )
                for column_no in sorted(resolved_cells)
            }
        target_cells_df = refine_cells(
            create_small_dataframe(df.sparkSession, unresolved_cells, _CELL_SCHEMA)
        )


def quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, ...]]:
    """Compute the three exact, linearly interpolated quartiles of each column that has finite values."""
    return {
        column: quantiles.interpolated
        for column, quantiles in find_quantiles(df, columns, 4).items()
    }


def quantile_bin(
    quantiles: dict[str, Quantiles], columns: Sequence[str], num_bins: int
) -> str:
    """Build the expression for an unpivoted ``value``'s 0-based quantile bin; null for columns without quantiles."""
    cut_points = [
        quantiles[column].lower if column in quantiles else [None] * (num_bins - 1)
        for column in columns
    ]
    return bin_index(
        "value",
        (
            literal_at(cut_by_column, "column_no")
            for cut_by_column in zip(*cut_points, strict=True)
        ),
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.00025,
) -> DataFrame:
    """Estimate quantiles in a single pass, to within ``rank_error`` times n of the true rank."""
    probabilities = array(number(percentile / 100) for percentile in percentiles)
    estimates_df = (
        unpivot_values(df, columns)
        .groupBy("column_no")
        .agg(
            expr("count(*) AS value_count"),
            expr(
                f"percentile_approx(value, {probabilities}, {int(1 / rank_error)}) AS estimates"
            ),
        )
    )
    return (
        attach_column_names(estimates_df, columns)
        .selectExpr(
            "*", f"posexplode({array(map(str, percentiles))}) AS (level_no, level_pct)"
        )
        .selectExpr(
            "feature",
            "level_pct",
            "coalesce(value_count, 0) AS value_count",
            "estimates[level_no] AS estimate",
        )
    )


def attach_column_names(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join column names to a table with one row per ``column_no``; missing columns get null statistics."""
    names_df = create_small_dataframe(
        stats_df.sparkSession, enumerate(columns), "column_no int, feature string"
    )
    return names_df.join(broadcast(stats_df), "column_no", "left")


def _aggregate_cells(values_df: DataFrame, *group_keys: str) -> DataFrame:
    return values_df.groupBy(*group_keys).agg(
        expr("min(value) AS low"), expr("max(value) AS high"), expr("count(*) AS size")
    )


def _subdivide_cells(
    values_df: DataFrame, cells_df: DataFrame, subcells: int
) -> DataFrame:
    """Split each cell into at most ``subcells + 1`` subcells and count the values in each."""
    cell_values_df = values_df.join(
        broadcast(cells_df), ["column_no", "log_cell"]
    ).filter("value BETWEEN low AND high")
    subcell_expr = f"if(size <= {subcells} OR low = high, value, floor((value - low) / (high - low) * {subcells}))"
    cell_values_df = cell_values_df.selectExpr(
        "column_no",
        "log_cell",
        "total",
        "below AS start",
        f"{subcell_expr} AS subcell",
        "value",
    )
    return _aggregate_cells(
        cell_values_df, "column_no", "log_cell", "total", "start", "subcell"
    )


def _filter_quantile_cells(cells_df: DataFrame, num_bins: int) -> DataFrame:
    """Compute each cell's rank offset from its parent's ``start`` and keep the cells containing a target rank."""
    rank_offset = "start + sum(size) OVER (PARTITION BY column_no, start ORDER BY low ROWS UNBOUNDED PRECEDING) - size"
    ranked_cells_df = cells_df.selectExpr(
        "column_no",
        "log_cell",
        "low",
        "high",
        "size",
        f"{rank_offset} AS below",
        "total",
    )
    # Keep a cell if the first quantile after the previous cell falls before the next cell.
    k = f"greatest((below - 1) * {num_bins} DIV greatest(total - 1, 1) + 1, 1)"
    return ranked_cells_df.filter(
        f"{k} < {num_bins} AND {k} * (total - 1) < (below + size) * {num_bins}"
    )


def _extract_quantiles(cells: list[Row], num_bins: int) -> Quantiles:
    def get_value_at_rank(rank: int) -> float:
        return next(
            cell.low for cell in cells if cell.below <= rank < cell.below + cell.size
        )

    lower, interpolated = [], []
    for k in range(1, num_bins):
        rank, remainder = divmod(k * (cells[0].total - 1), num_bins)
        value = get_value_at_rank(rank)
        lower.append(value)
        interpolated.append(
            value + (get_value_at_rank(rank + 1) - value) * (remainder / num_bins)
            if remainder
            else value
        )
    return Quantiles(tuple(lower), tuple(interpolated))
