"""Column expressions for monetary amounts, rates and null-safe conditions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    lit,
    nanvl,
    nullifzero,
    try_divide,
    when,
)

from tillhouse.functions.text import as_column

MONEY_TYPE = "decimal(18,2)"
TAX_RATE = Decimal("0.08")


def round_money(amount: Column | str) -> Column:
    """Round the amount to two decimal places, half away from zero."""
    return as_column(amount).cast(MONEY_TYPE)


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def prorate(amount: Column | str, part: Column | str, total: Column | str) -> Column:
    """Return ``amount * part / total`` rounded to cents, half away from zero, or 0 if ``total`` is 0.

    The calculation uses integer cents to avoid the double rounding that decimal division would cause.
    """
    amount, part, total = (
        (as_column(value) * 100).cast("decimal(18,0)")
        for value in (amount, part, total)
    )
    abs_cents = call_function(
        "div", 2 * F.abs(amount * part) + F.abs(total), nullifzero(2 * F.abs(total))
    )
    signed_cents = when((amount * part < 0) != (total < 0), -abs_cents).otherwise(
        abs_cents
    )
    return round_money(null_to_zero(signed_cents) * Decimal("0.01"))


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_not_true(condition: Column | str) -> Column:
    """Return true where the condition is false or null."""
    return ~is_true(condition)


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows, from 0 to 1, where the condition is true."""
    return avg(is_true(condition).cast("int"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def clamp_rate(rate: Column) -> Column:
    """Clamp a rate to the range [0, 1]."""
    return when(rate < 0, 0.0).when(rate > 1, 1.0).otherwise(rate)


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None).cast("double"))
