"""Quality rules whose thresholds come from the corpus itself.

Fixed cutoffs fit one language or one kind of source.  Here each measure of a
text is held against the spread of that measure in its own language and source,
read from mergeable quantile sketches that cover every document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm.text import WORD_BREAKS, count_chars, documents, let, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PCT = 50

# Measures whose upper tail marks junk, with the least distance from the upper
# quartile that counts as unusual.  The distance keeps groups in which nearly all
# texts agree from rejecting ordinary ones.
MARGINS = {"symbol_share": 0.2, "capital_share": 0.25, "dup_line_share": 0.3}


def _repeat_words(w: Column) -> Column:
    """Words inside three-word windows that occur at least twice.

    The windows are sorted by their 64-bit hash, so equal ones lie side by side.
    """
    return let(w, _repeat_words_in)


def _repeat_words_in(w: Column) -> Column:
    windows = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"),
                           i.alias("at"))))
    repeated = let(windows, lambda s: F.filter(
        s, lambda x, j: x["h"].eqNullSafe(F.get(s, j - 1)["h"])
        | x["h"].eqNullSafe(F.get(s, j + 1)["h"])))
    covered = F.array_distinct(F.flatten(F.transform(
        repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    return F.when(F.size(w) < 3, 0).otherwise(F.size(covered))


def measured(docs: DataFrame) -> DataFrame:
    """Each input row as ``row``, with its language, source and text measures."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("lang").alias("lang"), F.col("source").alias("source"), text.alias("body"),
        words(text).alias("w"),
        F.filter(F.split(text, "\n"),
                 lambda line: F.btrim(line, F.lit(WORD_BREAKS)) != "").alias("lines"))
    counted = split.select(
        "row", "lang", "source",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.translate("body", WORD_BREAKS, "")).cast("long").alias("word_chars"),
        count_chars(F.col("body"), SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        count_chars(F.col("body"), string.ascii_uppercase).alias("n_capitals"),
        _repeat_words(F.col("w")).cast("long").alias("n_repeat_words"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.select(
        "*", share("n_symbols", "n_words").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"))


def thresholds(rows: DataFrame, spread: float = 6.0, min_group: int = 100) -> DataFrame:
    """Per language and source, the largest value of each measure that is still usual.

    That is the upper quartile plus ``spread`` times the distance between the
    quartiles, or plus the measure's margin if that is more.  Groups of fewer than
    ``min_group`` documents take the limits of their whole language, whose sketch is
    merged from those of its sources.
    """
    per_source = rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(m).alias(m) for m in MARGINS])
    per_lang = per_source.groupBy(F.col("lang").alias("l")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MARGINS])

    def limit(measure: str) -> Column:
        sketch = F.when(F.col("n") >= min_group, F.col(measure)).otherwise(F.col(f"all_{measure}"))
        q = F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75)))
        return q[1] + F.greatest(spread * (q[1] - q[0]), F.lit(MARGINS[measure]))

    return (per_source.join(per_lang, F.col("lang").eqNullSafe(F.col("l")))
            .select(F.col("lang").alias("l"), F.col("source").alias("s"),
                    *[limit(m).alias(f"max_{m}") for m in MARGINS]))


def judged(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row`` with its measures and the verdict ``kept``.

    A text fails the base rules with fewer than 50 words or with more than half of
    its words in repeated three-word windows; null and empty texts therefore fail.
    It also fails when a measure exceeds its group's limit.  Null languages and
    sources form groups of their own.  Repeated rows are judged alike, and extra
    columns of any name stay inside ``row``.
    """
    rows = measured(docs)
    limits = thresholds(rows)
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words")))
    usual = F.lit(True)
    for m in MARGINS:
        usual = usual & (F.col(m) <= F.col(f"max_{m}"))
    return (rows.join(limits, F.col("lang").eqNullSafe(F.col("l"))
                      & F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    return judged(docs).filter("kept").select("row.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judged(documents(spark, tables_dir)).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", *MARGINS)
