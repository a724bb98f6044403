"""Rounding, division and missing-value helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double(col) -> Column:
    """Cast to double (money sums are kept as decimals until this point)."""
    return F.col(col).cast("double") if isinstance(col, str) else col.cast("double")


def round_half_even(col, places: int = 2) -> Column:
    """Round a double half to even at ``places`` decimals, by scaling.

    Scaling first reproduces the usual dataframe rounding of binary
    doubles: 1.015 is stored just below 1.015, so it rounds to 1.01.
    ``F.round`` and ``F.bround`` round the decimal text instead and give 1.02.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def safe_divide(numerator, denominator) -> Column:
    """Division that yields NULL for a zero or NULL denominator."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def nan_to_null(col) -> Column:
    """Turn NaN into NULL, since NaN compares greater than every number in Spark."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
