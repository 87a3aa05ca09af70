"""Find licence notices in texts.

An index lists, for the rarest words of every notice's key phrase, the notices that
hold them and at which place.  Rare words are those that the fewest documents hold.
Each such word in a text, less its place in a notice, says where the whole notice
would start.  Where all rare words of a notice agree on a start, its key phrase is
checked word by word.  The work for a text does not grow with the number of notices
that it lacks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm import license_texts
from barsight.llm.text import ascii_lower, documents, let

# Separators: everything up to DEL that is neither a digit nor a small letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 3


@dataclass(frozen=True)
class Notice:
    """A licence label, the words of a notice, and the part that must match exactly."""

    label: str
    words: str
    required: str = ""

    def phrase(self) -> tuple[int, list[str]]:
        """Where the required words begin in the notice, and the words themselves."""
        need, have = (self.required or self.words).split(), self.words.split()
        at = next(i for i in range(len(have)) if have[i:i + len(need)] == need)
        return at, need


SHORT_NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
# The GNU licences by label, which gives the main version (2 stands for 2.1 as well).
GNU_LICENSES = {
    "gpl-3": "general public license", "gpl-2": "general public license",
    "lgpl-3": "lesser general public license", "lgpl-2": "lesser general public license",
    "agpl-3": "affero general public license",
}


def gnu_header(label: str, name: str) -> Notice:
    """The header of source files, where the version stands apart from the licence's name."""
    key = f"gnu {name} as published by the free software foundation either version {label[-1]}"
    return Notice(label, "is free software you can redistribute it and or modify it under the "
                  f"terms of the {key}", key)


def gnu_mention(label: str, name: str) -> Notice:
    key = f"gnu {name} version {label[-1]}"
    return Notice(label, f"licensed under the {key}", key)


def full_text(label: str, text: str, required: str) -> Notice:
    return Notice(label, " ".join(re.findall("[0-9a-z]+", text.lower())), required)


LONG_NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy",
           "hereby granted free of charge"),
    *(gnu_mention(*x) for x in GNU_LICENSES.items()),
    *(gnu_header(*x) for x in GNU_LICENSES.items()),
    gnu_header("lgpl-2", "library general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2",
           "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification "
           "are permitted", "source and binary forms"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    full_text("mit", license_texts.MIT, "to deal in the software without restriction"),
    full_text("isc", license_texts.ISC, "for any purpose with or without fee is hereby granted"),
    full_text("bsd", license_texts.BSD, "redistributions of source code must retain"),
    full_text("apache-2", license_texts.APACHE_HEADER, "apache license version 2 0"),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def document_counts(docs: DataFrame, notices: Sequence[Notice]) -> dict[str, int]:
    """In how many documents each key-phrase word occurs; at most one row per such word returns."""
    vocabulary = sorted({w for n in notices for w in n.phrase()[1]})
    known = F.array(*map(F.lit, vocabulary))
    rows = (docs.select(F.explode(F.array_intersect(_words(F.col("text")), known)).alias("word"))
            .groupBy("word").count().collect())
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in rows}


def rare_places(notice: Notice, counts: Mapping[str, int]) -> list[int]:
    """Places in ``notice`` of the rarest words of its key phrase."""
    at, need = notice.phrase()
    return sorted(range(at, at + len(need)), key=lambda i: (counts[need[i - at]], i))[:RARE_WORDS]


def _located(w: Column, notices: Sequence[Notice], n_short: int,
             counts: Mapping[str, int]) -> Column:
    """Verified notices in the words ``w``, with the share of each one's words found."""
    postings = defaultdict(list)
    for number, notice in enumerate(notices):
        for place in rare_places(notice, counts):
            postings[notice.words.split()[place]].append(
                F.struct(F.lit(number).alias("notice"), F.lit(place).alias("place")))
    index = F.create_map(*[x for word, found in postings.items()
                           for x in (F.lit(word), F.array(*found))])
    strings = lambda words: F.array(*map(F.lit, words))
    about = F.array(*[F.struct(
        F.lit(n.label).alias("label"), F.lit(k < n_short).alias("base"),
        strings(n.words.split()).alias("words"), F.lit(n.phrase()[0]).alias("at"),
        strings(n.phrase()[1]).alias("phrase"), F.lit(len(rare_places(n, counts))).alias("rare"))
        for k, n in enumerate(notices)])
    of = lambda start: F.get(about, start["notice"])

    hits = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda j: F.get(w, j).isin(*postings))
    starts = F.flatten(F.transform(hits, lambda j: F.transform(
        F.element_at(index, F.get(w, j)),
        lambda p: F.struct(p["notice"].alias("notice"), (j - p["place"]).alias("start")))))
    # A start stands in the sorted list once for each rare word that agrees on it.
    agreed = let(F.array_sort(starts), lambda each: F.filter(
        each, lambda s, i: F.get(each, i + of(s)["rare"] - 1) == s))
    exact = F.filter(agreed, lambda s: (s["start"] + of(s)["at"] >= 0) & (
        F.slice(w, F.greatest(s["start"] + of(s)["at"], F.lit(0)) + 1, F.size(of(s)["phrase"]))
        == of(s)["phrase"]))
    in_place = lambda s: F.size(F.filter(
        of(s)["words"], lambda x, i: (s["start"] + i >= 0) & (F.get(w, s["start"] + i) == x)))
    return F.transform(exact, lambda s: F.struct(
        of(s)["label"].alias("label"), of(s)["base"].alias("base"),
        s["start"].cast("long").alias("start"),
        (in_place(s) / F.size(of(s)["words"])).cast("double").alias("share")))


def find_notices(docs: DataFrame, short: Sequence[Notice] = SHORT_NOTICES,
                 long: Sequence[Notice] = LONG_NOTICES) -> DataFrame:
    """Each row of ``docs`` as ``row`` with ``n_words`` and its ``notices``.

    A notice has label, base (it is one of ``short``, which must match in full),
    start (word number from 0) and share (of its words in place).  Null and empty
    texts have no words and no notices.  Repeated rows are treated alike.
    """
    both = [*short, *long]
    counts = document_counts(docs, both)
    split = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        _words(F.col("text")).alias("w"))
    rarest = {n.words.split()[rare_places(n, counts)[0]] for n in both}
    none = F.array().cast("array<struct<label:string,base:boolean,start:bigint,share:double>>")
    return split.select(
        "row", F.size("w").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("w", F.array(*map(F.lit, sorted(rarest)))),
               _located(F.col("w"), both, len(short), counts))
        .otherwise(none).alias("notices"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, and where its short notices stand."""
    base = F.filter("notices", lambda x: x["base"])
    starts = F.transform(base, lambda x: x["start"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(
        F.transform(found, lambda x: x["label"]))), ",")
    return find_notices(documents(spark, tables_dir)).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0))
        .alias("score"))
