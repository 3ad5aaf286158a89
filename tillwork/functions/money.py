"""Exact money arithmetic. Amounts are decimals throughout and are rounded only once."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.schemas import MONEY, PERCENT, PRICE


def to_price(raw_price: Column) -> Column:
    """Round a raw price half away from zero to cents, returning null for NaN or on overflow."""
    return raw_price.try_cast(PRICE)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, which is null if there are no rows."""
    return F.sum(amount).cast(MONEY)


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null count or amount with zero."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide counts or amounts, rounding half away from zero to two decimal places.

    Division by zero returns null.

    Spark's high-precision decimal division rounds to six places first, so double rounding would
    turn 12.3449996 into 12.35. Subtracting the remainder beforehand makes the division exact.
    """
    dividend = numerator.cast(MONEY)
    divisor = denominator.cast(MONEY)
    modulus = F.abs(divisor) * 2
    scaled = F.abs(dividend) * 200 + F.abs(divisor)
    magnitude = F.try_divide(scaled - F.try_mod(scaled, modulus), modulus * 100).cast(
        MONEY
    )
    return magnitude * F.when((dividend < 0) == (divisor < 0), 1).otherwise(-1)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded like :func:`ratio`."""
    return ratio(part.cast(MONEY) * 100, whole).cast(PERCENT)
