"""Numeric predicates and the rounding applied to stored volatilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOLATILITY_DIGITS = 6


def is_finite(x: Column) -> Column:
    """Not null, not NaN and not infinite. Spark orders NaN above every number, so
    ``x > 0`` alone would accept NaN."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def is_positive_price(x: Column) -> Column:
    return is_finite(x) & (x > F.lit(0.0))


def round_volatility(x: Column, digits: int = VOLATILITY_DIGITS) -> Column:
    """Half-to-even rounding, applied before a volatility is stored or used as a feature."""
    return F.bround(x, digits)
