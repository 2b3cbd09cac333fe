"""Recurrences: columns that depend on their own previous value, which window frames cannot express.

Spark partitions and sorts the panel by ticker. Each task then iterates over time steps, vectorised
with NumPy across hundreds of tickers. A ticker has one row per date, so its series length is bounded.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrank.operators.batches import rebatch_by_group
from panelrank.operators.columns import KEYS

BLOCK_ROWS = 50_000


class SeriesBlock:
    """The complete time series of several tickers, concatenated. Nulls are represented as NaN."""

    def __init__(self, batch: pa.RecordBatch):
        self._batch = batch
        self.row = batch["_row"].to_numpy()
        self._starts = np.flatnonzero(self.row == 1)
        self._series = np.cumsum(self.row == 1) - 1
        if (
            self.row[0] != 1
            or (
                self.row != np.arange(len(self.row)) - self._starts[self._series] + 1
            ).any()
        ):
            raise ValueError(
                "a recurrence needs every ticker's rows together and in order"
            )
        # steps[t] holds the batch index of row t + 1 of every series that is long enough.
        self.steps = np.split(
            np.argsort(self.row, kind="stable"), np.cumsum(np.bincount(self.row))[1:-1]
        )

    def __getitem__(self, column: str) -> np.ndarray:
        return (
            self._batch[column].to_numpy(zero_copy_only=False).astype(float, copy=False)
        )

    def earlier(self, values: np.ndarray, rows: int = 1) -> np.ndarray:
        """Lag the values by ``rows`` rows within each series."""
        return np.where(self.row > rows, np.roll(values, rows), np.nan)

    def rolling(self, ufunc: np.ufunc, values: np.ndarray, rows: int) -> np.ndarray:
        """Reduce a rolling window of ``rows`` values with ``ufunc``; null unless all of them are present."""
        result = self.earlier(values, rows - 1)
        for lag in reversed(range(rows - 1)):
            ufunc(result, np.roll(values, lag), out=result)
        return result

    def last_known(self, values: pa.Array) -> pa.Array:
        """Forward-fill nulls within each series."""
        needs_fill = values.is_null().to_numpy(zero_copy_only=False) & (self.row > 1)
        return values.take(
            np.maximum.accumulate(np.where(needs_fill, 0, np.arange(len(values))))
        )

    def smooth(
        self, values: np.ndarray, weight: float | np.ndarray, divisor: float = 1
    ) -> np.ndarray:
        """Apply exponential smoothing, y += weight * (x - y) / divisor, seeded with the first non-null value.

        A null x leaves y unchanged and produces a null output.
        """
        not_null = ~np.isnan(values)
        weights = np.where(not_null, weight, 0.0)
        observations = np.where(not_null, values, 0.0)
        is_first_value = not_null & (self._seen(values) == 1)
        level = np.zeros(len(self._starts))
        level[self._series[is_first_value]] = values[is_first_value]
        result = np.empty(len(values))
        result[self._starts] = level
        for indices in self.steps[1:]:
            if len(indices) < len(level):
                level = result[indices - 1]
            level += weights[indices] * (observations[indices] - level) / divisor
            result[indices] = level
        return np.where(not_null, result, np.nan)

    def ema(self, values: np.ndarray, span: int) -> np.ndarray:
        """Compute the exponential moving average; null until the series has ``span`` non-null values."""
        return np.where(
            self._seen(values) >= span, self.smooth(values, 2, span + 1), np.nan
        )

    def wilder(self, values: np.ndarray, span: int) -> np.ndarray:
        """Apply Wilder's smoothing, seeded with the mean of the first ``span`` non-null values."""
        running_count = self._seen(values)
        not_null = ~np.isnan(values)
        seed_sums = np.bincount(
            self._series, np.where(not_null & (running_count <= span), values, 0.0)
        )
        seeded = np.where(running_count == span, seed_sums[self._series] / span, values)
        return self.smooth(
            np.where(not_null & (running_count >= span), seeded, np.nan), 1, span
        )

    def standardised(self, values: np.ndarray) -> np.ndarray:
        """Compute per-series z-scores of null-free values using the population standard deviation; exactly 0 if constant."""
        lengths = np.bincount(self._series)
        shifted = values - values[self._starts][self._series]
        centred = shifted - (np.bincount(self._series, shifted) / lengths)[self._series]
        stddevs = np.sqrt(np.bincount(self._series, centred * centred) / lengths)
        return centred / np.where(stddevs > 0, stddevs, 1)[self._series]

    def standardised_so_far(self, values: np.ndarray) -> np.ndarray:
        """Compute per-series expanding z-scores of a null-free matrix, including the current row; 0 while constant."""
        means = values.copy()
        sum_squared_deviations = np.zeros_like(values)
        for count, indices in enumerate(self.steps[1:], start=2):
            delta = values[indices] - means[indices - 1]
            means[indices] = means[indices - 1] + delta / count
            sum_squared_deviations[indices] = sum_squared_deviations[
                indices - 1
            ] + delta * (values[indices] - means[indices])
        return (values - means) / np.sqrt(
            np.where(
                sum_squared_deviations > 0,
                sum_squared_deviations / self.row[:, None],
                1,
            )
        )

    def _seen(self, values: np.ndarray) -> np.ndarray:
        not_null = ~np.isnan(values)
        counts = np.cumsum(not_null)
        return counts - (counts - not_null)[self._starts][self._series]


Recurrence = Callable[[SeriesBlock], Mapping[str, np.ndarray]]


def divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning NaN (null) where the denominator is zero."""
    return numerator / np.where(denominator == 0, np.nan, denominator)


def apply_recurrence(
    panel: DataFrame,
    recurrence: Recurrence,
    schema: StructType,
    forward_fill_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the columns of ``schema``, each computed by ``recurrence`` or passed through from ``panel``.

    ``panel`` must come from the window that added the 1-based ``_row`` per ticker; its partitioning and
    sort order are reused. Spark does not track either after ``mapInArrow``, so apply window functions
    before this step. For the same reason, ``forward_fill_cols`` are forward-filled here.
    """
    arrow_schema = to_arrow_schema(schema)
    block_rows = BLOCK_ROWS

    def find_series_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(batch["_row"].to_numpy() == 1)

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, find_series_starts, block_rows):
            columns = dict(zip(batch.column_names, batch.columns, strict=True))
            series = SeriesBlock(batch)
            for name, values in recurrence(series).items():
                columns[name] = pa.array(
                    values, arrow_schema.field(name).type, mask=~np.isfinite(values)
                )
            columns |= {
                name: series.last_known(columns[name]) for name in forward_fill_cols
            }
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], arrow_schema.names
            )

    return panel.sortWithinPartitions(*KEYS).mapInArrow(transform_batches, schema)
