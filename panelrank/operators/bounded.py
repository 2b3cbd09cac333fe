"""Helpers to create, collect and broadcast small tables, bounded by the number of dates or by a row count check."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrank.errors import TooLargeError


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted constants via Arrow, so that no Python task has to run."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``TooLargeError`` if it has more than ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"{description} has more than {max_rows} rows")
    return rows


def broadcast_per_date(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table with a small, fixed number of rows per date.

    Its size is bounded by the number of dates, regardless of the number of tickers. Spark cannot infer
    that and would shuffle the panel by date, causing skew as all rows of a large date go to one task.
    """
    return broadcast(df)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; otherwise fall back to a shuffle join."""
    return broadcast(df) if df.count() <= max_rows else df
