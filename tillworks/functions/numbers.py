"""Exact monetary arithmetic and strict number parsing."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"


def rounded_ratio(
    numerator: str, denominator: str, places: int = 2, times: int = 1
) -> Column:
    """Return ``times * numerator / denominator`` with exact HALF_UP rounding, or null on division by zero.

    The operands are SQL expressions with at most four decimal places. Plain decimal division is slow,
    and its intermediate rounding can turn a value just below a tie into a tie (double rounding).
    Instead, quotients that are not near a tie use doubles, and the rest are truncated exactly to one
    extra decimal place before rounding.
    """
    quantum = Decimal(10) ** -places
    result_type = f"DECIMAL(38,{places})"
    scaled_ratio = (
        f"try_divide(double({numerator}) * {times * 10**places}, double({denominator}))"
    )
    dividend = f"(CAST({numerator} AS DECIMAL(30,4)) * {times * 10 ** (places + 1)})"
    divisor = f"CAST({denominator} AS DECIMAL(30,4))"
    truncated_quotient = f"({dividend} - try_mod({dividend}, {divisor})) / {divisor}"
    return F.expr(
        f"""CASE WHEN abs({scaled_ratio} - rint({scaled_ratio})) + abs({scaled_ratio}) * 1e-14 < 0.5
                 THEN CAST(bigint(rint({scaled_ratio})) * {quantum} AS {result_type})
                 ELSE CAST({truncated_quotient} * {quantum / 10} AS {result_type}) END"""
    )


def percentage(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is 0."""
    return rounded_ratio(part, total, times=100)


def margin_pct(profit: str, revenue: str) -> Column:
    """Return profit as a percentage of revenue, or 0 if revenue is null or not positive."""
    return F.when(F.expr(f"{revenue} > 0"), percentage(profit, revenue)).otherwise(0)


def round_to_integer(amount: Column) -> Column:
    """Round an amount to the nearest integer, with ties rounded away from zero."""
    return amount.cast("decimal(38,0)")


def parse_number(text: Column, data_type: str) -> Column:
    """Parse digits with an optional sign and decimal point. Values with units, separators or exponents become null."""
    return F.regexp_extract(F.trim(text), DECIMAL_PATTERN, 0).try_cast(data_type)
