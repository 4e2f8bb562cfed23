"""Exact arithmetic on counts, avoiding floating-point errors in threshold comparisons."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit

Count = Column | str | int


def to_exact_decimal(count: Count) -> Column:
    """Cast a count to ``decimal(38,0)`` to avoid overflow and precision loss when multiplying."""
    column = col(count) if isinstance(count, str) else lit(count)
    return column.cast("decimal(38,0)")


def ratio_at_least(count: Count, total: Count, bound: Fraction) -> Column:
    """Check ``count / total >= bound`` exactly by cross-multiplying."""
    return (
        to_exact_decimal(count) * bound.denominator
        >= to_exact_decimal(total) * bound.numerator
    )


def ceil_fraction(total: Count, fraction: Fraction) -> Column:
    """Compute ``ceil(total * fraction)`` exactly."""
    dividend = to_exact_decimal(total) * fraction.numerator + (fraction.denominator - 1)
    return floor_div(dividend, fraction.denominator)


def floor_div(count: Column, divisor: int) -> Column:
    """Divide a non-negative count by ``divisor`` using integer division."""
    return call_function("div", count, lit(divisor))
