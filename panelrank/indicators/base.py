"""Building blocks for declaring indicators and computing them in a single pass over the bars."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    NumericType,
    StructField,
    StructType,
)

from panelrank.functions.scalars import quoted
from panelrank.functions.windows import TICKER_ROW_NUMBER, earlier, over_rolling_window
from panelrank.operators.cleaning import forward_fill
from panelrank.operators.columns import derive_columns, numeric_columns
from panelrank.operators.recurrence import Recurrence, SeriesBlock, apply_recurrence

# Intermediate columns available to all indicators on unadjusted prices. Spark prunes the unused ones.
PRICE_TERMS = (
    {
        "_high_1": earlier("high_price"),
        "_low_1": earlier("low_price"),
        "_close_1": earlier("close_price"),
    },
    {
        "_typical": "(high_price + low_price + close_price) / 3",
        "_change": "close_price - _close_1",
        "_true_range": "greatest(high_price - low_price, abs(high_price - _close_1), abs(low_price - _close_1))",
        "_close_location": "coalesce(try_divide(2 * close_price - low_price - high_price, high_price - low_price), 0D)",
    },
)


@dataclass(frozen=True)
class IndicatorStep:
    """Window expressions followed by row-level formulas that use them. Underscore-prefixed columns are temporary."""

    windows: Mapping[str, str | Column] = field(default_factory=dict)
    formulas: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Indicator:
    """A group of related columns computed from each ticker's cleaned bars.

    ``steps`` are Spark expressions, and each step can reference earlier ones. Recursive values are
    computed by ``recurrence``, which reads bar columns and the temporary columns in ``reads``,
    and returns the double columns in ``writes`` and the integer columns in ``flags``.
    """

    steps: Sequence[IndicatorStep] = ()
    recurrence: Recurrence | None = None
    reads: Sequence[str] = ()
    writes: Sequence[str] = ()
    flags: Sequence[str] = ()

    @property
    def windowed(self) -> list[str]:
        """The output columns computed by Spark expressions."""
        return [
            name
            for step in self.steps
            for name in (*step.windows, *step.formulas)
            if not name.startswith("_")
        ]

    @property
    def columns(self) -> list[str]:
        """All output columns."""
        return [*self.windowed, *self.writes, *self.flags]


def rolling_aggregate(aggregate: str, window: int, from_row: int | None = None) -> str:
    """Apply an aggregate over the last ``window`` bars; null before ``from_row``. Inputs must be non-null.

    ``from_row`` defaults to the first row with a full window.
    """
    return f"if(_row >= {from_row or window}, {over_rolling_window(aggregate, window)}, NULL)"


def rolling_sum(value: str, window: int) -> str:
    """Return the sum of the last ``window`` values, or null if any is missing.

    Spark recomputes a sliding frame for every row, so nulls are propagated through the sum as NaN
    to avoid counting them with a second aggregate.
    """
    total = rolling_aggregate(f"sum(coalesce({value}, double('nan')))", window)
    return f"nanvl({total}, NULL)"


def rolling_mean(value: str, window: int) -> str:
    """Return the mean of the last ``window`` values, or null if any is missing."""
    return f"({rolling_sum(value, window)} / {window})"


def add_indicators(
    bars_df: DataFrame, indicators: Sequence[Indicator], fill_forward: bool = False
) -> DataFrame:
    """Add indicator columns to cleaned bars, using one shuffle and one sort by ticker.

    If ``fill_forward`` is set, nulls in all numeric columns of the result are then forward-filled
    per ticker.
    """
    price_terms = PRICE_TERMS if "close_price" in bars_df.columns else ()
    panel_df = derive_columns(
        bars_df,
        {"_row": TICKER_ROW_NUMBER},
        *price_terms,
        *_merge_step_layers(indicators),
    )
    output_columns = [
        *map(quoted, bars_df.columns),
        *(column for indicator in indicators for column in indicator.windowed),
    ]
    recurrences = [
        indicator.recurrence for indicator in indicators if indicator.recurrence
    ]
    if not recurrences:
        panel_df = panel_df.selectExpr(*output_columns)
        return (
            forward_fill(panel_df, numeric_columns(panel_df))
            if fill_forward
            else panel_df
        )

    schema = _build_output_schema(bars_df, panel_df, indicators)
    fill_columns = [
        f.name for f in schema if fill_forward and isinstance(f.dataType, NumericType)
    ]

    def run_recurrences(series: SeriesBlock) -> dict[str, np.ndarray]:
        return {
            name: values
            for recurrence in recurrences
            for name, values in recurrence(series).items()
        }

    input_columns = dict.fromkeys(
        column for indicator in indicators for column in indicator.reads
    )
    return apply_recurrence(
        panel_df.selectExpr(*output_columns, "_row", *input_columns),
        run_recurrences,
        schema,
        fill_columns,
    )


def _merge_step_layers(indicators: Sequence[Indicator]) -> Iterable[dict]:
    """Merge indicator steps into layers, aligned on the last step to keep rows narrow until the final window pass."""
    reversed_steps = zip_longest(
        *(reversed(indicator.steps) for indicator in indicators),
        fillvalue=IndicatorStep(),
    )
    for steps in reversed(list(reversed_steps)):
        yield {name: value for step in steps for name, value in step.windows.items()}
        yield {name: value for step in steps for name, value in step.formulas.items()}


def _build_output_schema(
    bars_df: DataFrame, windowed_df: DataFrame, indicators: Sequence[Indicator]
) -> StructType:
    fields = list(bars_df.schema)
    for indicator in indicators:
        fields += [windowed_df.schema[name] for name in indicator.windowed]
        fields += [StructField(name, DoubleType()) for name in indicator.writes]
        fields += [StructField(name, IntegerType()) for name in indicator.flags]
    return StructType(fields)
