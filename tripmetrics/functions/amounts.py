"""Exact arithmetic on monetary amounts and distances.

Amounts are summed as integer hundredths in 64-bit integers. This is as exact as summing decimals and
much faster, since Spark keeps a decimal sum in a wide aggregation buffer that it decodes for every row.
Results are rounded once, at the end, half away from zero.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hundredths_sql(column: str) -> str:
    """Spark SQL for a decimal(10,2) column in whole hundredths. A double holds ten digits safely."""
    return f"CAST(rint(CAST({column} AS DOUBLE) * 100) AS BIGINT)"


def to_hundredths(column: str) -> Column:
    """A decimal(10,2) column in whole hundredths."""
    return F.expr(to_hundredths_sql(column))


def from_hundredths(value: Column, precision: int = 15) -> Column:
    """Convert integer hundredths to a decimal with scale 2."""
    return _shift_decimal_point(value, 2).cast(f"decimal({precision},2)")


def widen_to_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to decimal so that products can have up to 38 digits."""
    return value.cast("decimal(19,0)")


def rounded_ratio(
    numerator: Column,
    denominator: Column,
    precision: int,
    scale: int = 2,
    places: int = 0,
) -> Column:
    """Divide two integers with exact rounding, returning null on division by zero or overflow.

    ``places`` is the numerator's number of implied decimal places, e.g. 2 for hundredths.
    Decimal division would round twice, first to its own result scale. Integer division instead
    truncates the quotient to one extra digit, which determines the rounding.
    """
    in_range = F.abs(numerator) < F.abs(denominator) * 10.0 ** (
        precision - scale + places
    )
    truncated = F.call_function(
        "div", numerator * 10 ** (scale + 1 - places), denominator
    )
    return F.when(
        in_range,
        _shift_decimal_point(truncated, scale + 1).try_cast(
            f"decimal({precision},{scale})"
        ),
    )


def percentage(
    part: Column, total: Column, precision: int = 5, scale: int = 2
) -> Column:
    """Return integer ``part`` as an exactly rounded percentage of integer ``total``."""
    return rounded_ratio(
        widen_to_decimal(part) * 100, widen_to_decimal(total), precision, scale
    )


def round_double(value: Column, scale: int = 2) -> Column:
    """Round a double to decimal(10, scale), returning null if it is not finite or overflows.

    The scaled double is rounded to the nearest integer, half away from zero. So 1.005, whose binary value
    is slightly lower, gives 1.00, whereas Spark's ``round`` uses its string representation and gives 1.01.

    Interval multiplication rounds to whole microseconds the same way, and casting the seconds to decimal avoids
    the BigDecimal that decimal arithmetic would allocate for every value. This halves the cost of cleaning.
    """
    units = F.expr(f"INTERVAL {10**scale} MICROSECONDS") * value
    seconds = units * 10 ** (6 - scale)
    return F.when(F.abs(value) < 1e10, seconds.try_cast(f"decimal(10,{scale})"))


def round_decimal(value: Column, scale: int = 2) -> Column:
    """Round a decimal to decimal(10, scale), returning null on overflow."""
    return value.try_cast(f"decimal(10,{scale})")


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check that a value is finite and positive, in a form that supports Parquet predicate pushdown."""
    return (value > 0) & (value < math.inf)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _shift_decimal_point(unscaled: Column, places: int) -> Column:
    return unscaled * F.lit(Decimal(1).scaleb(-places))
