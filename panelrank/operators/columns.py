"""The panel's column conventions, and helpers to validate, select and add columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelrank.errors import MissingColumnError
from panelrank.functions.scalars import array, is_finite, quoted, text

KEYS = ("ticker", "trade_date")
LABEL = "return_7d"
LABEL_HORIZON = 7
TECHNICAL_PREFIXES = ("momentum_", "trend_", "volatility_")
MAX_FUSED_COLUMNS = 32


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> DataFrame:
    """Return ``df`` if it has all ``columns``; otherwise raise ``MissingColumnError`` listing the missing ones."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def feature_columns(df: DataFrame) -> list[str]:
    """Return all numeric column names except the label."""
    return numeric_columns(df, exclude=[LABEL])


def technical_columns(df: DataFrame) -> list[str]:
    """Return the momentum, trend and volatility indicator columns in schema order."""
    return [
        column
        for column in numeric_columns(df)
        if column.startswith(TECHNICAL_PREFIXES)
    ]


def feature_map(names: Sequence[str]) -> str:
    """Build the SQL expression for ``features``, a map from the given column names to their values."""
    values = array(f"double({quoted(name)})" for name in names)
    return f"map_from_arrays({array(map(text, names))}, {values}) AS features"


def derive_columns(
    df: DataFrame, *projections: Mapping[str, str | Column]
) -> DataFrame:
    """Add or replace columns, one projection at a time; each can reference columns from earlier projections."""
    for projection in filter(None, projections):
        df = df.withColumns(
            {
                name: F.expr(expr) if isinstance(expr, str) else expr
                for name, expr in projection.items()
            }
        )
    return df


def drop_temp_columns(df: DataFrame) -> DataFrame:
    """Drop intermediate columns, whose names start with an underscore."""
    return df.drop(*(column for column in df.columns if column.startswith("_")))


def unpivot_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value, with the ``keep`` expressions, 0-based ``column_no`` and ``value``.

    Statistics for any number of columns then need only one small aggregation by ``column_no``.
    """
    values_expr = array(
        f"coalesce({quoted(column)}, double('nan'))" for column in columns
    )
    if len(columns) > MAX_FUSED_COLUMNS:
        # A lambda keeps this projection out of the aggregation's whole-stage codegen method, which would
        # otherwise grow so long that the JVM runs it four times slower.
        values_expr = f"transform({values_expr}, cell -> cell)"
    array_df = df.selectExpr(*keep, f"{values_expr} AS cells")
    unpivoted_df = array_df.selectExpr(
        *array_df.columns[:-1], "posexplode_outer(cells) AS (column_no, value)"
    )
    return unpivoted_df.filter(is_finite("value"))


def column_name_expr(columns: Sequence[str], index: str = "column_no") -> str:
    """Build the SQL expression that maps an unpivoted ``column_no`` back to its column name."""
    return f"{array(map(text, columns))}[{index}]"
