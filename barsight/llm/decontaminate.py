"""Find benchmark items inside training documents.

A test item is short and a document is long, so their Jaccard similarity says
little; what counts is how much of the item the document contains.  The smallest
hashes of an item's shingles are a random sample of them.  Items are grouped by
size, and each size class takes as many of these hashes as a document containing
enough of the item cannot miss all at once.  Documents that hold one of them are
then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm.text import documents

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Signature rows (16 bytes each) up to which every executor gets its own copy.
BROADCAST_ROWS = 1_000_000


def shingles(text: Column) -> Column:
    """Distinct runs of five words; words are letters and digits in lower case."""
    w = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(F.array(w), lambda w: F.when(
        F.size(w) >= SHINGLE_WORDS,
        F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1),
                                     lambda i: F.array_join(F.slice(w, i, SHINGLE_WORDS), " "))))
        .otherwise(F.array().cast("array<string>")))[0]


def signatures(items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(item_id, hash): the minimum hashes of each item, their number set by its size class.

    Classes are powers of two.  A document with at least ``min_containment`` of an
    item lacks fewer shingles than the class takes hashes, so it shares one.
    """
    hashes = F.array_sort(F.transform("item_shingles", lambda s: F.xxhash64(s)))
    class_top = F.pow(2, F.floor(F.log2(F.size("item_shingles"))) + 1)
    taken = (F.floor((1 - min_containment) * class_top) + 1).cast("int")
    return (items.filter(F.size("item_shingles") > 0)
            .select("item_id", F.explode(F.slice(hashes, 1, taken)).alias("hash")).distinct())


def find_leaks(docs: DataFrame, items: DataFrame,
               min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Items and texts of fewer than five words, null or empty ones included, match
    nothing.  Repeated rows count once.  Other columns are ignored.  ``text_key``
    tells apart documents that share an id, or have none.
    """
    items = items.select("item_id", shingles(F.col("text")).alias("item_shingles"))
    small = signatures(items, min_containment)
    if small.count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    hits = (keyed.select("doc_id", "text_key", F.explode(F.transform(
                shingles(F.col("text")), lambda s: F.xxhash64(s))).alias("hash"))
            .join(small, "hash").select("doc_id", "text_key", "item_id").distinct())
    texts = (keyed.alias("d").join(
        hits.alias("h"), F.col("d.text_key").eqNullSafe(F.col("h.text_key"))
        & F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")))
        .select("d.doc_id", "d.text_key", "h.item_id", shingles(F.col("d.text")).alias("held")))
    shared = F.size(F.array_intersect("item_shingles", "held"))
    return (texts.join(items, "item_id")
            .select("doc_id", "item_id", F.size("item_shingles").alias("n_item_shingles"),
                    shared.alias("n_shared"), (shared / F.size("item_shingles")).alias("containment"),
                    "text_key")
            .filter(F.col("containment") >= min_containment).distinct())


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, columns unchanged."""
    leaks = find_leaks(docs, items).select(
        F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key")).distinct()
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return row.join(leaks, F.col("row.doc_id").eqNullSafe(F.col("leak_id"))
                    & (F.xxhash64("row.text") == F.col("leak_key")), "left_anti").select("row.*")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share found."""
    return find_leaks(documents(spark, tables_dir), benchmark(spark, tables_dir)).drop("text_key")
