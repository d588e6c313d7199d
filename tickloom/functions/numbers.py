"""Double-precision arithmetic that follows IEEE 754 whether or not the session is in ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. Never returns null."""
    return (F.abs(value) < math.inf).eqNullSafe(True)


def is_finite_positive(value: Column) -> Column:
    """Return a filter for valid prices and rates. NaN sorts above infinity, so it is excluded too."""
    return (value > 0) & (value < math.inf)


def divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning a signed infinity for a zero divisor and NaN for 0 / 0."""
    return F.when(divisor == 0, dividend * F.pow(divisor, -1.0)).otherwise(
        dividend / divisor
    )


def round_half_away(value: Column, digits: int) -> Column:
    """Scale by ``10 ** digits``, round half away from zero and scale back, in double precision.

    ``F.round`` rounds the decimal representation instead, so it rounds 1.005 to 1.01 although that
    double is below the midpoint. It also allocates a decimal for every row.
    """
    scale = 10.0**digits
    scaled = value * scale
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    rounded = F.when(is_tie, scaled + F.signum(scaled) * 0.5).otherwise(F.rint(scaled))
    return rounded / scale + 0.0  # Adding zero normalizes -0.0 to 0.0.


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the inclusive bounds, preserving nulls."""
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Return the median of three values, or null if any is null. Robust to a single outlier."""
    median = F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
    return F.when(a.isNotNull() & b.isNotNull() & c.isNotNull(), median)
