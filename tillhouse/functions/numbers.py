"""Exact numeric parsing and division. No result is converted through floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import strip
from tillhouse.schema import MONEY

RATIO_TYPE = "decimal(22,6)"

_INTEGER_PATTERN = r"\A[+-]?[0-9]++(\.0*+)?\z"
_MANTISSA_PATTERN = r"[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A{_MANTISSA_PATTERN}\z"
_SCIENTIFIC_NOTATION_PATTERN = rf"\A{_MANTISSA_PATTERN}[eE][+-]?[0-9]++\z"


def parse_integer(text: Column | str, data_type: str) -> Column:
    """Parse an integer such as ``7``, ``007`` or ``7.0``; return null if invalid or on overflow."""
    digits = F.when(
        F.rlike(text, F.lit(_INTEGER_PATTERN)), F.substring_index(text, ".", 1)
    )
    return digits.try_cast(data_type)


def parse_money(text: Column | str) -> Column:
    """Parse a price, rounding half away from zero to the nearest cent; return null if invalid.

    Dollar signs and commas are removed regardless of position, so ``12,5`` is 125.00.
    """
    cleaned = strip(F.replace(F.replace(text, F.lit("$")), F.lit(",")))
    amount = cleaned.try_cast(MONEY)
    # A direct cast rejects 0e99 and expands 1e-999999999 digit by digit; treat both as zero.
    scientific_amount = F.when(
        F.abs(cleaned.try_cast("double")) < 0.001, F.lit(0)
    ).otherwise(amount)
    return F.when(F.rlike(cleaned, F.lit(_DECIMAL_PATTERN)), amount).when(
        F.rlike(cleaned, F.lit(_SCIENTIFIC_NOTATION_PATTERN)), scientific_amount
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide amounts or counts to six decimal places, rounding half away from zero.

    Returns null for a zero denominator. At maximum precision Spark gives the quotient a scale of
    exactly six. Narrower operands would get a larger scale, and casting that down would round twice.
    """
    operand_type = "decimal(38,2)"
    return F.try_divide(
        numerator.cast(operand_type), denominator.cast(operand_type)
    ).cast(RATIO_TYPE)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return ratio(part * 100, total)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or zero."""
    return percentage(current - previous, previous)
