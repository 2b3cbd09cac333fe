"""Window expressions over each ticker's history. Frames are measured in rows, not calendar days.

All windows share the same partitioning and ordering, so any number of them costs one shuffle and one sort.
"""

TICKER_WINDOW = "PARTITION BY ticker ORDER BY trade_date"
TICKER_ROW_NUMBER = f"row_number() OVER ({TICKER_WINDOW})"


def earlier(value: str, offset: int = 1) -> str:
    """Return the lagged value from ``offset`` rows before the current row."""
    return f"lag({value}, {offset}) OVER ({TICKER_WINDOW})"


def lead(value: str, offset: int = 1) -> str:
    """Return the value from ``offset`` rows after the current row."""
    return f"lead({value}, {offset}) OVER ({TICKER_WINDOW})"


def over_expanding_window(aggregate: str) -> str:
    """Apply an aggregate from the ticker's first row through the current row."""
    return f"{aggregate} OVER ({TICKER_WINDOW} ROWS UNBOUNDED PRECEDING)"


def over_rolling_window(aggregate: str, window: int) -> str:
    """Apply an aggregate over the last ``window`` rows, allowing partial windows at the start of the series."""
    return f"{aggregate} OVER ({TICKER_WINDOW} ROWS {window - 1} PRECEDING)"


def over_partition(aggregate: str) -> str:
    """Apply an aggregate over all of the ticker's rows."""
    return f"{aggregate} OVER ({TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def last_known(value: str) -> str:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return over_expanding_window(f"last({value}, true)")


def next_non_null(value: str) -> str:
    """Return the first non-null value after the current row."""
    return f"lead({value}) IGNORE NULLS OVER ({TICKER_WINDOW})"
