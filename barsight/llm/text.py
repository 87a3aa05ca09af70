"""Column helpers that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD_BREAKS = " \t\n\x0b\f\r"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Words between white space; null and blank text have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_BREAKS))
    return (F.when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where body uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, combine) -> Column:
    """Each entry of the array ``values`` combined with all before it; ``combine`` is associative.

    Every step doubles how far back an entry reaches, so n entries take n * log2(n)
    operations.  Appending to an array in an aggregate would copy it n times.
    """
    def doubled(first: Column) -> Column:
        reaches = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(first) + F.lit(1.0)))),
                              lambda k: F.pow(F.lit(2.0), k).cast("int"))
        return F.aggregate(reaches, first, lambda now, reach: F.transform(now, lambda v, i: F.when(
            i < reach, v).otherwise(combine(F.get(now, i - reach), v))))
    return let(values, doubled)


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))
