"""Numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to denominators that may be zero.
EPSILON = 1e-9

_HALF_TOLERANCE = 1e-12


def finite_or_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    value = F.col(col_name).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def round_half_away(value: Column, digits: int) -> Column:
    """Round half away from zero, including values just short of the midpoint due to floating-point error.

    Spark's built-in ``round`` converts every double through a decimal string, which is many times slower.
    """
    scale = 10.0**digits
    return (
        F.rint(
            value * (scale + 3 * math.ulp(scale))
            + F.signum(value) * (_HALF_TOLERANCE * scale)
        )
        / scale
    )


def round_scalar(value: float, digits: int) -> float:
    """Round a Python float half away from zero, like ``round_half_away``."""
    return round(
        value + math.copysign(max(_HALF_TOLERANCE, math.ulp(value)), value), digits
    )


def min_max_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale values from [low, high] to [0, 1], returning 1 if the bounds are equal."""
    return F.lit(1.0) if low == high else (value - low) / (high - low)
