"""Score curves that turn a factor into a comparable value, and output rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decay(x: Column, mean: Column, k: float = 2.0) -> Column:
    """exp(-u) * (u + 1) with u = k * x / mean: 1 at zero, about 0.406 at the mean.

    NULL when the mean is 0 (no comparison is possible)."""
    u = F.try_divide(F.lit(k) * x, mean)
    return F.exp(-u) * (u + F.lit(1.0))


def sigmoid(x: Column, mean: Column, k: float = 1.0) -> Column:
    """2 / (1 + exp(-u)) - 1 with u = k * x / mean: 0 at zero, about 0.462 at the mean."""
    u = F.try_divide(F.lit(k) * x, mean)
    return F.lit(2.0) / (F.lit(1.0) + F.exp(-u)) - F.lit(1.0)


def round_half_up(x: Column, digits: int = 4) -> Column:
    """Round half up to ``digits`` decimals, as floor(x * 10^d + 0.5) / 10^d."""
    scale = float(10 ** digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def fixed_decimals(x: Column, digits: int = 4) -> Column:
    """Text of a rounded number with exactly ``digits`` decimals."""
    return F.format_string(f"%.{digits}f", round_half_up(x, digits))
