"""Exact half-away-from-zero rounding of means and ratios.

Floating-point means land on rounding boundaries often enough that the order
of summation changes results.  These helpers round exact decimal or integer
inputs with integer arithmetic, so a result never depends on how the data is
partitioned or in which order partial sums arrive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_quotient(x: Column, y: Column) -> Column:
    """``x div y`` for non-negative ``x`` and positive ``y``.

    ``x - pmod(x, y)`` is an exact multiple of ``y``, so the division that
    follows has an integral result and loses nothing.
    """
    return (x - F.pmod(x, y)) / y


def rounded_mean_of(total, count, digits: int = 1) -> Column:
    """``total / count`` rounded half away from zero to ``digits`` decimals, as double.

    ``total`` is an exact decimal sum and ``count`` a positive integer.  With
    ``|total| = q * count + r`` the result is ``q + j / 10^digits`` where
    ``j = floor((2 * 10^digits * r + count) / (2 * count))``; every step is exact.
    """
    total, count = _col(total), _col(count)
    unit = 10 ** digits
    magnitude = F.abs(total)
    remainder = F.pmod(magnitude, count).cast("decimal(30,10)")
    whole = ((magnitude - remainder) / count).cast("decimal(38,0)")
    fraction_num = remainder * F.lit(2 * unit) + count
    j = _exact_quotient(fraction_num, count * 2).cast("decimal(20,0)")
    rounded = whole.cast(f"decimal(38,{digits})") + (j / F.lit(unit)).cast(f"decimal(20,{digits})")
    signed = F.signum(total) * rounded.cast("double")
    return F.when(rounded == 0, F.lit(0.0)).otherwise(signed)


def rounded_ratio(numerator, denominator, scale: int = 100, digits: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero to
    ``digits`` decimals, for integer ``0 <= numerator`` and ``denominator > 0``."""
    numerator, denominator = _col(numerator).cast("long"), _col(denominator).cast("long")
    unit = 10 ** digits
    x = numerator * F.lit(2 * scale * unit) + denominator
    k = _exact_quotient(x, denominator * 2).cast("long")
    return k / F.lit(float(unit))
