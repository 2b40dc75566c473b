"""Numeric parsing, rounding and handling of non-finite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regexp_extract,
    regexp_replace,
    rint,
    when,
)

from siftwork.functions.text import strip


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null stays null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = (col(value) if isinstance(value, str) else value).cast("double")
    return when(is_finite(number), number)


def extract_number(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the pattern's first match as a double, or null.

    Matches cannot start inside a run of digits, which avoids quadratic time on long runs.
    """
    return regexp_extract(text, f"(?U)(?<![0-9]){pattern}", 1).try_cast("double")


def parse_amount(text: Column, missing_marker: str = "N/a") -> Column:
    """The number in a table cell such as "45,600 (2024)", or null.

    Notes in parentheses and thousands separators are deleted. What remains must be a plain decimal; a
    cast alone would also accept "1d" and "NaN".
    """
    # An unclosed parenthesis is kept and invalidates the number; consuming the rest avoids rescanning it.
    cleaned = strip(regexp_replace(text, r"(?s)\([^)]*+\)|,|(\().*", "$1"))
    return when(
        ~text.contains(missing_marker),
        extract_number(cleaned, r"\A([+-]?[0-9]+(?:\.[0-9]+)?)\z"),
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round the double to the nearest integer with ties to even, and scale back.

    ``bround`` uses the decimal representation instead, and rounds 1.015 to 1.02 where this returns 1.01.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def rounded_mean(value: Column | str, decimals: int) -> Column:
    """Aggregate values with ``decimals`` decimal places into their exact mean, rounding half away from zero.

    Falls back to the floating-point mean for groups in which a value overflows the decimal type.
    """
    decimal_value = (col(value) if isinstance(value, str) else value).try_cast(
        f"decimal(28, {decimals})"
    )
    all_fit_decimal = count(decimal_value) == count(value)
    return when(
        all_fit_decimal, F.round(avg(decimal_value), decimals).cast("double")
    ).otherwise(avg(value))
