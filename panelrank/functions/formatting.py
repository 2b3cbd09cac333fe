"""Number formatting for reports. Decimal ties round away from zero, and nulls are preserved."""

from panelrank.functions.scalars import text

# Suffixes for thousands, millions, billions and trillions.
MAGNITUDE_SUFFIXES = ("", "K", "M", "B", "T")


def format_fixed_decimals(value: str, decimals: int, suffix: str = "") -> str:
    """Format a number with exactly ``decimals`` decimal places and no separators or exponent."""
    return f"if({value} IS NULL, NULL, concat(format_string('%.{decimals}f', {value} + 0D), {text(suffix)}))"


def format_compact_number(value: str) -> str:
    """Format a number with at most two decimal places and a magnitude suffix: 1234000 becomes '1.23M'."""
    scaled, branches = f"abs({value})", []
    for suffix in MAGNITUDE_SUFFIXES:
        digits = f"regexp_replace({format_fixed_decimals(scaled, 2)}, r'\\.00$|0$', '')"
        condition = (
            "ELSE" if suffix == MAGNITUDE_SUFFIXES[-1] else f"WHEN {scaled} < 1000 THEN"
        )
        branches.append(f"{condition} concat({digits}, {text(suffix)})")
        scaled = f"({scaled} / 1000)"
    return f"concat(if({value} <= -0.005D, '-', ''), CASE {' '.join(branches)} END)"
