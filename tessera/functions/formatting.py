"""Number and label formatting for the text reports.

Numbers keep their full precision in every result table; these functions are
applied only when rendering report lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_decimal_mark(text: Column, decimal_mark: str = ".") -> Column:
    """Replace the decimal point of a formatted number."""
    return text if decimal_mark == "." else F.translate(text, ".", decimal_mark)


def fixed(value: Column, digits: int, decimal_mark: str = ".") -> Column:
    """``value`` with exactly ``digits`` decimals, rounded half up."""
    return with_decimal_mark(F.format_string(f"%.{digits}f", value), decimal_mark)


def money(amount: Column, decimal_mark: str = ".") -> Column:
    """Dollar amount with a unit: ``$1.23B``, ``$4.5M``, ``$12K`` or ``$999``.

    The unit is chosen from the unrounded amount, so 999,999 prints ``$1000K``.
    """
    text = (
        F.when(amount >= 1e9, F.format_string("$%.2fB", amount / 1e9))
        .when(amount >= 1e6, F.format_string("$%.1fM", amount / 1e6))
        .when(amount >= 1e3, F.format_string("$%.0fK", amount / 1e3))
        .otherwise(F.format_string("$%.0f", amount))
    )
    return with_decimal_mark(text, decimal_mark)


def truncate_label(label: Column, width: int = 40) -> Column:
    """Labels longer than ``width`` keep ``width - 3`` characters plus ``...``."""
    return F.when(
        F.length(label) > width, F.concat(F.substring(label, 1, width - 3), F.lit("..."))
    ).otherwise(label)


def percent_half_even(rate: Column) -> Column:
    """A percentage with one decimal, rounded half to even: 6.25 prints 6.2."""
    return F.call_function("format_number", rate, F.lit("0.0"))


def double_text(value: Column) -> Column:
    """A double as plain decimal text with at least one fractional digit (3.0, 12.5, 12345678.9)."""
    number = value.cast("double")
    # From ten million up, and below a thousandth, a cast gives scientific notation.
    text = number.cast("string")
    plain = F.regexp_replace(number.cast("decimal(38,10)").cast("string"), "(\\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), plain).otherwise(text)
