"""Exact ratios and means, rounded half away from zero.

A quotient ``n / d`` rounded to ``k`` places is computed with integral
division on exact decimals::

    sign(n·d) · ((2·|n|·10^k + |d|) div (2·|d|)) / 10^k

so no intermediate step rounds: Spark's decimal division can drop fractional
digits at high precision, and rounding an already rounded quotient can move a
value across a half-way point.  Doubles appear only at the very end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_decimal(c: Column | str) -> Column:
    """An integral count as an exact decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(20,0)")


def _lit(value: int) -> Column:
    return F.lit(Decimal(value))


def rounded(value: Column, places: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(value, places).cast("double")


def ratio(numerator: Column, denominator: Column, places: int = 2, factor: int = 1) -> Column:
    """``factor · numerator / denominator`` rounded half away from zero to
    ``places``, as a double; NULL when either side is NULL or the denominator
    is 0.  Inputs are exact decimals or integral counts."""
    n = numerator if factor == 1 else numerator * _lit(factor)
    d = F.nullif(denominator, F.lit(0))
    quotient = F.call_function("div", F.abs(n) * _lit(2 * 10 ** places) + F.abs(d), F.abs(d) * _lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    return (signed.cast("double") / F.lit(float(10 ** places))).cast("double")


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 · numerator / denominator`` on exact counts, rounded."""
    return ratio(as_decimal(numerator), as_decimal(denominator), places, factor=100)


def mean(total: Column, count: Column, places: int = 2) -> Column:
    """Exact mean from a sum and a count of non-NULL values, rounded."""
    return ratio(total, as_decimal(count), places)
