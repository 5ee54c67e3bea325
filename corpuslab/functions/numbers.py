"""Numeric parsing and safe arithmetic for dirty data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    format_string,
    lit,
    try_divide,
    when,
)

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def is_finite(value: Column) -> Column:
    """Check that a double is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null.

    This is stricter than a cast, which also accepts padding, ``nan``, ``1d`` and hexadecimal.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def with_four_decimals(text: Column) -> Column:
    """Format a numeric string to four places, rounding its decimal digits half away from zero."""
    value = parse_double(text)
    return (
        when(F.abs(value) < 1e-6, "0.0000")
        .when(F.abs(value) < 1e30, text.try_cast("decimal(38, 4)").cast("string"))
        .when(value.isNotNull(), format_string("%.4f", value))
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division on integers or decimals, returning a bigint."""
    return call_function("div", dividend, divisor)


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to ``decimal(38, 0)``, for products of row counts that overflow a bigint."""
    return value.cast("decimal(38, 0)")


def descending_sort_key(value: Column) -> Column:
    """Return a key that reverses an integer's sort order. Unlike negation, it cannot overflow."""
    return bitwise_not(value)
