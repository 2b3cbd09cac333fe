"""Test the cleaning, feature and calendar operators against hand-computed values."""

import pytest
from panelrank.operators import cleaning, features
from panelrank.operators.bounded import create_small_dataframe
from panelrank.operators.calendar import Calendar
from tests.helpers import INF, NAN, column, day

PRICES = [10, 13, 16, 10, 22]
VALUES_WITH_NULLS = [None, 2, None, None, 8, None]


@pytest.fixture
def along(spark):
    """Apply an operator to a three-ticker panel and return one column for the middle ticker, B."""

    def apply_operator(values, operator, col_name="adj_close"):
        series = {"A": [1000] * 3, "B": values, "C": [-1000] * 3}
        rows = [
            (ticker, day(i), x)
            for ticker, xs in series.items()
            for i, x in enumerate(xs)
        ]
        panel = create_small_dataframe(
            spark, reversed(rows), "ticker string, trade_date date, adj_close double"
        )
        return column(operator(panel).filter("ticker = 'B'"), col_name)

    return apply_operator


def test_forward_returns(along):
    labels = along(
        PRICES, lambda panel: features.add_forward_returns(panel, [2]), "return_2d"
    )
    assert labels == pytest.approx([0.6, -3 / 13, 0.375, None, None])


def test_rolling_std_and_z_scores(along):
    stddevs = along(
        PRICES, lambda panel: features.add_rolling_std(panel, rows=3), "rolling_std"
    )
    assert stddevs == pytest.approx([None, 2.121320, 3, 3, 6])

    def standardise(panel):
        return cleaning.standardise_per_ticker(panel, ["adj_close"])

    assert along(PRICES, standardise) == pytest.approx(
        [-0.935414, -0.267261, 0.400892, -0.935414, 1.737198], abs=1e-6
    )
    assert along([0.1] * 7, standardise) == [0] * 7


def test_missing_value_imputation(along):
    assert along(
        VALUES_WITH_NULLS, lambda panel: cleaning.forward_fill(panel, ["adj_close"])
    ) == [None, 2, 2, 2, 8, 8]
    assert along(VALUES_WITH_NULLS, cleaning.last_snapshot) == [8]
    assert along(
        [0, 3, None, 6], lambda panel: cleaning.impute_ticker_mean(panel, ["adj_close"])
    ) == [3, 3, 3, 6]
    invalid = [None, 2, NAN, INF, 8, None]
    assert along(
        invalid, lambda panel: cleaning.interpolate_linear(panel, ["adj_close"])
    ) == [2, 2, 4, 0, 8, 8]


def test_dedup_by_key_keeps_entire_first_or_last_row(spark):
    df = create_small_dataframe(
        spark,
        [("A", 2, 5.0), ("A", 1, None), ("A", 3, 7.0)],
        "key string, load int, value double",
    )
    deduped_rows = [
        tuple(cleaning.dedup_by_key(df, ["key"], "load", keep).first())
        for keep in ("first", "last")
    ]
    assert deduped_rows == [("A", 1, None), ("A", 3, 7.0)]


def test_drops_rows_with_more_than_ten_nulls(spark):
    df = spark.range(10, 12).selectExpr(
        "id", *(f"if({i} < id, NULL, 1D) AS cell_{i}" for i in range(15))
    )
    assert column(cleaning.drop_sparse_rows(df), "id", "id") == [10]


def test_calendar_splits():
    calendar = Calendar(tuple(day(2 * i) for i in range(20)))
    splits = (
        calendar.train,
        calendar.validation,
        calendar.test,
        calendar.backtest,
        calendar.last(0),
        calendar.last(99),
    )
    assert list(map(len, splits)) == [15, 2, 3, 4, 0, 20]
    assert [(len(train), len(test)) for train, test in calendar.walk_forward()] == [
        (3 * i, 3) for i in range(1, 6)
    ]
    assert calendar[:5].walk_forward() == []
    assert [calendar.exit_date(day(entry_day), 7) for entry_day in (0, 30, 32)] == [
        day(8),
        day(38),
        None,
    ]
