"""Numeric column helpers: NaN handling, safe division and the two roundings.

The daily batch rounds half to even (scale, round to the nearest integer with
ties to even, unscale); the notebook flavour rounds half away from zero, which
is Spark's ``round``.  ``bround`` is not used: it rounds the decimal value of
the double and disagrees with the scaled form on values such as 1.015.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so NaN never compares as larger than every number."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is null or zero (never an error or infinity)."""
    return F.try_divide(col_of(num), col_of(den))


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round ties to even at ``digits`` decimals; -0.0 is returned as 0.0."""
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round ties away from zero at ``digits`` decimals; -0.0 is returned as 0.0."""
    return F.round(col_of(c), digits) + F.lit(0.0)


def rounder(mode: str):
    """The rounding function for ``mode`` ('half_even' or 'half_up')."""
    if mode == "half_even":
        return round_half_even
    if mode == "half_up":
        return round_half_up
    raise ValueError(f"unknown rounding mode {mode!r}")
