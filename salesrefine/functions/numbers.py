"""Numeric parsing and exact ratio calculations."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept exponents, tabs and non-ASCII digits, which are data entry errors in these feeds.
_DOT_DECIMAL_PATTERN = r"^ *+[+-]?(?=\.?[0-9])[0-9]*+\.?[0-9]*+ *+\z"
_COMMA_DECIMAL_PATTERN = r"^[ .]*+[+-]?(?=[.,]*+[0-9])[0-9.]*+,?[0-9.]*+[ .]*+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def parse_whole_number(text: Column) -> Column:
    """Parse an ``int`` from digits with an optional sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_dot_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal such as ``-6.25``, rounding half up. Return null on overflow."""
    return F.when(
        text.rlike(_DOT_DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})")
    )


def parse_comma_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal such as ``12.345,60``. Dots are always grouping separators, so ``12.50`` parses as 1250."""
    normalized = _replace(_replace(text, ".", ""), ",", ".")
    return F.when(
        text.rlike(_COMMA_DECIMAL_PATTERN),
        normalized.try_cast(f"decimal({precision},{scale})"),
    )


def parse_money(text: Column) -> Column:
    """Parse an ERP-formatted monetary amount."""
    return parse_comma_decimal(text, 15, 2)


def parse_quantity(text: Column) -> Column:
    """Parse an ERP-formatted quantity."""
    return parse_comma_decimal(text, 15, 3)


def parse_rate(text: Column) -> Column:
    """Parse an ERP-formatted percentage with no percent sign, such as ``4,5``."""
    return parse_comma_decimal(text, 5, 2)


def parse_coordinate(text: Column) -> Column:
    """Parse a latitude or longitude in degrees."""
    return parse_dot_decimal(text, 10, 7)


def parse_percent(text: Column) -> Column:
    """Parse a percentage such as ``94,5%`` or ``94.5`` into a ``decimal(5,4)`` fraction."""
    percent = parse_dot_decimal(_replace(_replace(text, "%", ""), ",", "."), 5, 2)
    return (percent / 100).cast("decimal(5,4)")


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` rounded half up to two places, or null for a zero denominator.

    High-precision decimal division rounds the quotient to six places, and double rounding can be
    off by a cent. Subtracting the remainder first makes the division exact. The operands
    may have up to three decimal places.
    """
    dividend = numerator.cast("decimal(28,3)")
    divisor = denominator.cast("decimal(28,3)")
    scaled_dividend = F.abs(dividend) * (200 * factor) + F.abs(divisor)
    scaled_divisor = F.abs(divisor) * 2
    cents = F.try_divide(
        scaled_dividend - F.try_mod(scaled_dividend, scaled_divisor), scaled_divisor
    ).cast("decimal(32,0)")
    signed_cents = F.when((dividend < 0) == (divisor < 0), cents).otherwise(-cents)
    return (signed_cents * F.lit(Decimal("0.01"))).try_cast(f"decimal({precision},2)")


def percent_of(part: Column, total: Column, precision: int = 5) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two places."""
    return rounded_ratio(part, total, precision, factor=100)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
