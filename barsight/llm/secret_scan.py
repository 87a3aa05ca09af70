"""Find credentials in texts and mask them.

Three patterns find assignments, access keys and hexadecimal keys.  Other secrets
have no fixed form but look random: a window slides over each long run of key
characters, its Shannon entropy is kept up to date from the counts of the two
characters that change, and the run is reported when a window exceeds the limit
for its kind of characters.  Dates and the words of paths are cut out of a run, and
each part that is left is judged as a run of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm.text import documents, let, running

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_VALUE_CHARS = 12
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
# Dates and path words end a run; the match consumes them, so that the next run begins after.
HARMLESS = "(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])[_/-]?|/[a-z]++/(?:[a-z]++/)++"
RANDOM_RUN = f"{HARMLESS}|(?:(?!{HARMLESS})[A-Za-z0-9+/_=-]){{20,}}+"
WINDOW = 20
# Least entropy in bits of a window of 20 characters, by the characters of the run.
ENTROPY_LIMITS = {"^[0-9A-Fa-f]+$": 3.2, "^[0-9A-Za-z]+$": 3.7, "": 3.9}
# Runs without digits (words), numbers, UUIDs and dates.
ALLOWED = (r"^[^0-9]+$|^[0-9_=+/-]+$"
           r"|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
MASK = "[SECRET]"
BLOCK = 1024
SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def _spans(text: Column, pattern: str, rank: int, value_group: int = 0) -> Column:
    """Where ``pattern`` matches, in code points: the lengths of matches and gaps, added up."""
    def located(found: Column) -> Column:
        lengths = F.transform(found["hits"], lambda hit, i: F.length(hit) + F.length(
            F.get(found["gaps"], i)))
        return let(running(lengths, lambda x, y: x + y), lambda ends: F.transform(
            found["hits"], lambda hit, i: F.struct(
                (F.get(ends, i) - F.length(hit)).alias("start"), F.lit(rank).alias("rank"),
                F.get(ends, i).alias("end"),
                (F.get(found["values"], i) if value_group else hit).alias("value"))))

    def with_gaps(hits: Column) -> Column:
        values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group
                  else F.lit(None))
        return let(F.struct(hits.alias("hits"), F.split(text, pattern, -1).alias("gaps"),
                            values.alias("values")), located)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, with_gaps(hits)).otherwise(F.array().cast(SPANS)))


def max_entropy(run: Column) -> Column:
    """Largest Shannon entropy, in bits, of any window of 20 characters of ``run``.

    With counts c, the entropy is log2(20) - sum(c * log2(c)) / 20.  Moving on by a
    character changes one count down and one up.
    """
    term = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(0.0)
    count = lambda window, ch: F.size(window) - F.size(F.array_remove(window, ch))

    def slide(chars: Column) -> Column:
        first = F.slice(chars, 1, WINDOW)
        total = F.aggregate(F.array_distinct(first), F.lit(0.0),
                            lambda acc, ch: acc + term(count(first, ch)))

        def step(acc: Column, i: Column) -> Column:
            kept = F.slice(chars, i + 1, WINDOW - 1)
            old, new = count(kept, F.get(chars, i - 1)), count(kept, F.get(chars, i + WINDOW - 1))
            now = acc["sum"] - term(old + 1) + term(old) - term(new) + term(new + 1)
            return let(now, lambda s: F.struct(s.alias("sum"),
                                               F.least(acc["least"], s).alias("least")))

        return F.aggregate(
            F.when(F.size(chars) > WINDOW, F.sequence(F.lit(1), F.size(chars) - WINDOW))
            .otherwise(F.array().cast("array<int>")),
            F.struct(total.alias("sum"), total.alias("least")), step,
            lambda acc: F.log2(F.lit(float(WINDOW))) - acc["least"] / WINDOW)

    return let(F.split(run, ""), slide)


def _looks_random(run: Column) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(ENTROPY_LIMITS.items()):
        limit = F.when(run.rlike(pattern), bits).otherwise(limit)
    return ~run.rlike(ALLOWED) & (max_entropy(run) >= limit)


def _reached(spans: Column) -> Column:
    """For each of ``spans``, the furthest end among it and those before it."""
    return running(F.transform(spans, lambda s: s["end"]), F.greatest)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row`` with ``base`` and ``spans``, both in order of start.

    ``base`` has the pattern matches, ``spans`` also the random-looking runs that no
    single match covers; these may overlap with matches.  Places count code points,
    the end is exclusive.  Null and empty texts have none.  Repeated rows are treated
    alike.  The work grows with the length of a text, however many secrets it holds.
    """
    none = F.array().cast(SPANS)
    text = F.col("body")
    named = F.when(text.contains(":") | text.contains("="), F.filter(
        _spans(text, ASSIGN, 0, 1), lambda s: F.length(s["value"]) >= ASSIGN_VALUE_CHARS))
    access = F.when(text.contains("AKIA"), _spans(text, ACCESS, 1))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col("text"), F.lit("")).alias("body"))
    found = rows.select(
        "row", F.array_sort(F.concat(F.coalesce(named, none), F.coalesce(access, none),
                                     _spans(text, HEX, 2))).alias("base"),
        _spans(text, RANDOM_RUN, 3).alias("runs"))

    # Matches sort before runs with the same start, so all that can cover a run precede it.
    def uncovered(both: Column) -> Column:
        matched = F.transform(both, lambda s: F.when(s["rank"] < 3, s["end"]).otherwise(0))
        return let(running(matched, F.greatest), lambda covered: F.filter(
            both, lambda s, i: (s["rank"] < 3) | (F.get(covered, i) < s["end"])))

    kept = F.filter(let(F.array_sort(F.concat("base", "runs")), uncovered),
                    lambda s: (s["rank"] < 3) | _looks_random(s["value"]))
    return found.select("row", "base", F.when(F.size("runs") > 0, kept).otherwise(
        F.col("base")).alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with a mask for each group of overlapping ``spans``.

    Cutting out a part walks a text from its start, so the parts come from short blocks.
    """
    def joined(given: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            block = F.floor(start / BLOCK).cast("int")
            near = F.slice(given["blocks"], block + 1, F.floor(end / BLOCK).cast("int") - block + 1)
            return F.substring(F.array_join(near, ""), start - block * BLOCK + 1, end - start)

        reached = lambda i: F.coalesce(F.get(given["reached"], i - 1), F.lit(0))
        parts = F.transform(spans, lambda s, i: F.when(s["start"] >= reached(i), F.concat(
            part(reached(i), s["start"]), F.lit(MASK))).otherwise(""))
        return F.concat(F.array_join(parts, ""), part(reached(F.size(spans)), F.length(text)))

    return let(F.struct(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks"),
        _reached(spans).alias("reached")), joined)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with each secret in ``text`` replaced by a mask, and ``n_chars`` renewed."""
    text = F.col("row.text")
    new = {"text": F.when(F.size("spans") > 0, _masked(text, F.col("spans"))).otherwise(text)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.size("spans") > 0, F.length(new["text"])).otherwise(
            F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return find_secrets(docs).select(*[
        new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    kind = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["rank"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", kind(s), s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return find_secrets(documents(spark, tables_dir)).select(
        F.col("row.doc_id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"),
        count(2).alias("n_hex"), F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"))
