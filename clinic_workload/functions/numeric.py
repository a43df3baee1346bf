"""Exact unit conversions and ratios.

Minutes and hours are reported as ``decimal(17,6)`` truncated toward zero, the
way an integer divided by ``60.0`` behaves in the source reports (1 second is
0.016666 minutes, not 0.016667). Sums are kept in integers and divided once at
the end, so totals stay exact and stable under any partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MINUTES = DecimalType(17, 6)


def truncated_quotient(numerator: Column, divisor: int, scale: int = 6,
                       out: DecimalType = MINUTES) -> Column:
    """``numerator / divisor`` truncated toward zero to ``scale`` decimals.

    ``numerator`` is integral. The scaled value minus its remainder is an
    exact multiple of ``divisor``, so every step below is exact decimal
    arithmetic; ``%`` keeps the dividend's sign, which gives truncation
    toward zero for negative sums too.
    """
    scaled = numerator.cast("decimal(38,0)") * F.lit(10 ** scale).cast("decimal(38,0)")
    whole = (scaled - scaled % F.lit(divisor)).cast("decimal(38,0)")
    units = (whole / F.lit(divisor)).cast("decimal(38,0)")
    return (units * F.lit(Decimal(1).scaleb(-scale))).cast(out)


def minutes_from_seconds(seconds: Column) -> Column:
    """Integer seconds to ``decimal(17,6)`` minutes, truncated."""
    return truncated_quotient(seconds, 60)


def hours_from_minutes(minutes: Column) -> Column:
    """Integer minutes to ``decimal(17,6)`` hours, truncated."""
    return truncated_quotient(minutes, 60)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio; NULL when either side is NULL or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_varchar(value: Column, length: int) -> Column:
    """String cut to ``length`` characters, like a cast to ``varchar(n)``."""
    return F.substring(value.cast("string"), 1, length)
