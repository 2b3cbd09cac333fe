"""SQL literals and row-level arithmetic expressions."""

import datetime as dt
from collections.abc import Iterable, Sequence


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Return a double literal that preserves the full precision of ``value``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_literal(value: dt.date) -> str:
    """Return a date literal."""
    return f"DATE'{value.isoformat()}'"


def array(elements: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(elements)})"


def literal_at(values: Iterable[float | None], index: str) -> str:
    """Return the constant at 0-based ``index``. Used to look up per-column statistics for unpivoted values."""
    return f"{array(map(number, values))}[{index}]"


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for infinity and NaN (which Spark orders above it), null for null."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Return the value, or null if it is NaN or infinite."""
    return f"if({is_finite(value)}, {value}, NULL)"


def finite_or_zero(value: str) -> str:
    """Return the value as a double, or 0 if it is null, NaN or infinite."""
    return f"if({is_finite(value)}, {value}, 0D)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or null if the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def relative_change(new: str, old: str) -> str:
    """Return the relative change from ``old`` to ``new`` as a fraction."""
    return f"({safe_divide(new, old)} - 1)"


def bin_index(value: str, bin_edges: Iterable[str]) -> str:
    """Count the ``bin_edges`` that the value strictly exceeds, so that equal values share a bin."""
    return "(" + " + ".join(f"int({value} > {edge})" for edge in bin_edges) + ")"


def polynomial(coefficients: Sequence[float], x: str) -> str:
    """Evaluate a polynomial in ``x`` using Horner's rule. Coefficients start with the constant term."""
    constant, *higher_order = coefficients
    return (
        f"({number(constant)} + {x} * {polynomial(higher_order, x)})"
        if higher_order
        else number(constant)
    )


def parse_iso_date(timestamp_text: str) -> str:
    """Parse the strict yyyy-mm-dd date before the first 'T' without time zone conversion; null if invalid."""
    return f"try_cast(regexp_extract({timestamp_text}, r'^(?!0000)(\\d{{4}}-\\d\\d-\\d\\d)(T|\\z)', 1) AS date)"
