"""Sums and ratios. Monetary values stay decimal throughout, and empty sums are 0, not null."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

MONEY = "decimal(28,2)"
ONE_CENT = Decimal("0.01")


def _sum_or_zero(value: Column | str, where: Column | None) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def money_sum(value: Column | str, where: Column | None = None) -> Column:
    """Sum monetary amounts over the rows matching `where`."""
    return _sum_or_zero(value, where).cast(MONEY)


def integer_sum(value: Column | str, where: Column | None = None) -> Column:
    """Sum quantities or counts over the rows matching `where`."""
    return _sum_or_zero(value, where).cast("bigint")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is not positive."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def meets_min_share(count: Column, total: Column, min_share: Fraction) -> Column:
    """Check whether `count` is at least `min_share` of `total`, without rounding error."""
    return count * min_share.denominator >= total * min_share.numerator


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers exactly, without converting to double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return floor_div(dividend + (divisor - 1), divisor)


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return `amount * numerator / denominator` for positive values, rounded half up to the cent.

    Decimal division would first reduce the quotient to six decimal places, which can round values
    near half a cent the wrong way.
    """
    cents = (amount * 100).cast("decimal(30,0)")
    denominator = denominator.cast("decimal(20,0)")
    dividend = cents * numerator * 2 + denominator
    return ((dividend - dividend % (denominator * 2)) / (denominator * 200)).cast(MONEY)


def is_within_one_cent(difference: Column) -> Column:
    """Check the one-cent tolerance used by all reconciliations. A null difference fails."""
    return coalesce(F.abs(difference) <= lit(ONE_CENT), lit(False))
