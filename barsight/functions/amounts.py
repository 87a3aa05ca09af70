"""Lakh-style grouping of money amounts: 12,34,567."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsight.functions.numeric import col_of

# A digit is followed by a comma when an even number of digits and then a
# final group of three remain: the last three digits, then pairs leftwards.
_LAKH_COMMA = r"(\d)(?=(\d\d)*\d{3}$)"


def lakh_format(value: str | Column) -> Column:
    """Truncate toward zero and group digits lakh-style; null gives '0'.

    999 -> '999', 1000 -> '1,000', 100000 -> '1,00,000', 1234567.9 -> '12,34,567',
    -1234 -> '-1,234'.
    """
    whole = col_of(value).try_cast("long")
    digits = F.regexp_replace(F.abs(whole).cast("string"), _LAKH_COMMA, "$1,")
    signed = F.when(whole < 0, F.concat(F.lit("-"), digits)).otherwise(digits)
    return F.coalesce(signed, F.lit("0"))
