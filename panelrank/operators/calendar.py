"""A panel's trading calendar and the chronological splits derived from it."""

import bisect
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelrank.functions.scalars import date_literal

TRAIN_END_PCT = 75
VALIDATION_END_PCT = 85
BACKTEST_PCT = 20
FOLDS = 5


@dataclass(frozen=True)
class Calendar:
    """Consecutive distinct dates of a panel, in ascending order. Slicing returns a shorter calendar.

    A calendar is small regardless of the panel's size: a century has 36,525 days. Keeping it on the
    driver turns every split into a simple date range filter, which Spark pushes down to the scan.
    """

    dates: tuple[dt.date, ...]

    @classmethod
    def of(cls, panel: DataFrame) -> "Calendar":
        """Build a calendar from the dates in ``panel``, which does not need to be deduplicated first."""
        return cls(
            tuple(
                sorted(
                    row.trade_date
                    for row in panel.select("trade_date").distinct().collect()
                )
            )
        )

    def __len__(self) -> int:
        return len(self.dates)

    def __getitem__(self, index: slice) -> "Calendar":
        return Calendar(self.dates[index])

    @property
    def condition(self) -> str:
        """The SQL predicate matching rows in this date range."""
        return (
            f"trade_date BETWEEN {date_literal(self.dates[0])} AND {date_literal(self.dates[-1])}"
            if self.dates
            else "false"
        )

    @property
    def earlier_condition(self) -> str:
        """The SQL predicate matching rows before this date range."""
        return f"trade_date < {date_literal(self.dates[0])}" if self.dates else "false"

    @property
    def train(self) -> "Calendar":
        """The training split: the first 75% of the dates."""
        return self[: self._share(TRAIN_END_PCT)]

    @property
    def validation(self) -> "Calendar":
        """The validation split: the 10% of the dates following the training split."""
        return self[self._share(TRAIN_END_PCT) : self._share(VALIDATION_END_PCT)]

    @property
    def test(self) -> "Calendar":
        """The test split: all dates after the validation split."""
        return self[self._share(VALIDATION_END_PCT) :]

    @property
    def backtest(self) -> "Calendar":
        """The backtest period: the last 20% of the dates."""
        return self.last(self._share(BACKTEST_PCT))

    def rows_of(self, panel: DataFrame) -> DataFrame:
        """Filter the panel to this date range."""
        return panel.filter(self.condition)

    def last(self, count: int) -> "Calendar":
        """Return the last ``count`` dates, or all dates if there are fewer."""
        return self[max(len(self) - count, 0) :]

    def walk_forward(
        self, num_folds: int = FOLDS
    ) -> list[tuple["Calendar", "Calendar"]]:
        """Return expanding-window (train, test) folds with equal test sizes, or no folds if there are too few dates."""
        fold_size = len(self) // (num_folds + 1)
        return [
            (self[: i * fold_size], self[i * fold_size : (i + 1) * fold_size])
            for i in range(1, num_folds + 1)
            if fold_size
        ]

    def exit_date(
        self, entry_date: dt.date, holding_days: int, in_trading_days: bool = False
    ) -> dt.date | None:
        """Return the first date at least ``holding_days`` calendar or trading days after ``entry_date``, if any."""
        if in_trading_days:
            index = bisect.bisect_left(self.dates, entry_date) + holding_days
        else:
            index = bisect.bisect_left(
                self.dates, entry_date + dt.timedelta(days=holding_days)
            )
        return self.dates[index] if index < len(self) else None

    def _share(self, percent: int) -> int:
        return len(self) * percent // 100


def get_latest_date(df: DataFrame, column: str = "trade_date") -> dt.date | None:
    """Return the latest date in ``df``, or None if it is empty."""
    return df.selectExpr(f"max({column})").collect()[0][0]


def filter_by_date(
    df: DataFrame, date: dt.date | None, column: str = "trade_date"
) -> DataFrame:
    """Filter to a single date. None, which ``get_latest_date`` returns for an empty table, matches no rows."""
    return df.filter(f"{column} = {date_literal(date)}" if date else "false")
