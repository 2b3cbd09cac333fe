"""Clean and deduplicate landed price data, in long or wide format, to one complete bar per ticker and date."""

import datetime as dt
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, count, lit, pmod, xxhash64

from panelrank.functions.scalars import (
    array,
    date_literal,
    finite_or_null,
    is_finite,
    quoted,
    text,
)
from panelrank.operators.calendar import Calendar
from panelrank.operators.cleaning import dedup_by_key
from panelrank.operators.columns import KEYS
from panelrank.sources.tables import BAR_VALUES, PRICES

IS_COMPLETE = " AND ".join(map(is_finite, PRICES))
# Approximate number of landed rows that one task can clean and sort in memory.
TASK_ROWS = 1_000_000
# Duplicates are counted per ticker hash bucket, which bounds the result size regardless of ticker cardinality.
TICKER_BUCKETS = 1024


def filter_complete_bars(landed: DataFrame) -> DataFrame:
    """Keep rows whose four OHLC prices are finite, and replace other non-finite values with null."""
    value_exprs = (
        column if column in PRICES else f"{finite_or_null(column)} AS {column}"
        for column in BAR_VALUES
    )
    return landed.filter(IS_COMPLETE).selectExpr(*KEYS, "bar_id", *value_exprs)


def first_complete_bars(landed: DataFrame) -> DataFrame:
    """Deduplicate by ticker and date, keeping the complete row that was loaded first.

    Duplicates are reduced map-side, and the shuffle key includes the date, so a ticker that appears
    in every download does not skew downstream windows partitioned by ticker.
    """
    return dedup_by_key(filter_complete_bars(landed), KEYS, "bar_id")


def bar_histories(landed: DataFrame) -> DataFrame:
    """Return the same rows as :func:`first_complete_bars`, optimised for per-ticker window functions.

    Large tables are repartitioned by ticker first, so that deduplication and windows share one
    shuffle. Only heavily duplicated tickers are deduplicated before that, to avoid skew.
    Small tables skip this because the scan to detect those tickers is not worth its cost.
    """
    row_count = landed.count()
    if row_count < TASK_ROWS:
        return first_complete_bars(landed)
    is_skewed = _is_heavily_duplicated(landed)
    bars = filter_complete_bars(landed.filter(~is_skewed)).unionByName(
        first_complete_bars(landed.filter(is_skewed))
    )
    cores = landed.sparkSession.sparkContext.defaultParallelism
    return first_complete_bars(
        bars.repartition(cores * math.ceil(row_count / (cores * TASK_ROWS)), "ticker")
    )


def select_listed_tickers(ticker_lists: DataFrame, *list_names: str) -> DataFrame:
    """Return the distinct tickers that appear in any of the named lists."""
    return (
        ticker_lists.filter(f"list_name IN ({', '.join(map(text, list_names))})")
        .select("ticker")
        .distinct()
    )


def listed_bars(
    landed: DataFrame,
    tickers: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Return the cleaned bars for ``tickers`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    if start:
        landed = landed.filter(f"trade_date >= {date_literal(start)}")
    if end:
        landed = landed.filter(f"trade_date < {date_literal(end)}")
    return (
        first_complete_bars(landed).drop("bar_id").join(tickers, "ticker", "left_semi")
    )


def last_bar_dates(landed: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the date of the latest complete bar for each of ``tickers``."""
    last_dates = (
        filter_complete_bars(landed)
        .groupBy("ticker")
        .agg({"trade_date": "max"})
        .toDF(*KEYS)
    )
    return last_dates.join(tickers, "ticker", "left_semi")


def trailing_year_start(panel: DataFrame) -> dt.date | None:
    """Return the first day of the 12-month period ending on the panel's latest date."""
    return panel.selectExpr("add_months(max(trade_date), -12) + 1").collect()[0][0]


def trailing_year_bars(landed: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the cleaned bars for ``tickers`` in the 12-month period ending on their latest bar date."""
    return listed_bars(
        landed, tickers, trailing_year_start(last_bar_dates(landed, tickers))
    )


def stack_quote_lists(batches: DataFrame) -> DataFrame:
    """Explode each batch's parallel arrays into one row per element, with its 1-based position as ``slot``."""
    value_exprs = (
        f"{finite_or_null(f'get({column}, position)')} AS {column}"
        for column in BAR_VALUES
    )
    return (
        batches.selectExpr("*", "posexplode(tickers) AS (position, ticker)")
        .filter("ticker IS NOT NULL")
        .selectExpr(
            "batch_id", "trade_date", "position + 1 AS slot", "ticker", *value_exprs
        )
    )


def stack_quote_columns(
    wide_dfs: Sequence[DataFrame], separator: str = "|"
) -> DataFrame:
    """Unpivot wide DataFrames with ``ticker|field`` columns to one row per date and ticker, and union them.

    Missing fields are filled with null.
    """

    def field_expr(df: DataFrame, ticker: str, field: str) -> str:
        column = f"{ticker}{separator}{field}"
        return f"double({finite_or_null(quoted(column)) if column in df.columns else 'NULL'}) AS {field}"

    def unpivot(df: DataFrame) -> DataFrame:
        tickers = dict.fromkeys(
            column.rpartition(separator)[0]
            for column in df.columns
            if separator in column
        )
        bar_structs = (
            f"struct({text(ticker)} AS ticker, {', '.join(field_expr(df, ticker, field) for field in BAR_VALUES)})"
            for ticker in tickers
        )
        return df.selectExpr("trade_date", f"inline({array(bar_structs)})")

    return reduce(DataFrame.unionByName, map(unpivot, wide_dfs))


def missing_bars(panel: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the earliest complete bar in ``batches`` for each ticker and date missing from ``panel``."""
    candidates = stack_quote_lists(batches).filter(IS_COMPLETE)
    earliest = dedup_by_key(candidates, KEYS, "struct(batch_id, slot)")
    existing = Calendar.of(batches).rows_of(panel)
    return earliest.join(existing, list(KEYS), "left_anti").selectExpr(
        *KEYS, *BAR_VALUES, "batch_id"
    )


def _is_heavily_duplicated(landed: DataFrame) -> Column:
    """Build a predicate for ticker buckets averaging over two rows per key. The estimate affects only the plan."""
    bucket = pmod(xxhash64("ticker"), lit(TICKER_BUCKETS))
    rows_per_bar = count("*") / approx_count_distinct(xxhash64(*KEYS), rsd=0.1)
    bucket_stats = landed.groupBy(bucket.alias("bucket")).agg(
        rows_per_bar.alias("rows_per_bar")
    )
    return bucket.isin(
        [row.bucket for row in bucket_stats.filter("rows_per_bar > 2").collect()]
    )
