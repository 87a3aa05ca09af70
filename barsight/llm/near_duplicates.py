"""Group documents whose word shingles largely agree.

Texts with equal shingle sets become one.  The rest meet in tiles: sets of similar
size that share a key made of minimum hashes.  The keys are so many that two sets at
the threshold miss each other with a chance of one in a billion.  In each tile every
set is compared with the tile's first; only sets that this leaves in another group
are compared with the remaining ones.  So a tile of thousands of near copies costs
thousands of comparisons, not millions, and no group is missed.

Before texts are read again, hashed bitmaps bound the overlap from above: bits in
which two bitmaps differ stand for shingles that only one set has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm.text import documents
from barsight.operators.components import components
from barsight.sources.staging import stage

KEY_HASHES = 5
MISS_CHANCE = 1e-9
BITMAP_WORDS = 16
WORD_CACHE = 400_000
SIGNED = "doc_id bigint, n_shingles bigint, same string, bits array<bigint>, tiles array<bigint>"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_digest(word)
        return value


WORD_HASHES = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words, A-Z in lower case.

    A shorter text is one run; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, "u8")
    hashes = np.frombuffer(b"".join(map(WORD_HASHES.__getitem__, words)), "<u8")
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, "u8")
    for k in range(width):
        runs = _mixed(runs + hashes[k:len(words) - width + 1 + k])
    return np.unique(runs)


@lru_cache(maxsize=4)
def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, n, dtype="u8") * np.uint64(2) + np.uint64(1)


def _signed(sets: list[np.ndarray], similarity: float) -> tuple[list, list]:
    """Bitmap and tile keys of each set; all sets must have members."""
    keys = math.ceil(math.log(MISS_CHANCE) / math.log(1 - similarity**KEY_HASHES))
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    everything = np.concatenate(sets)
    tiles = np.empty((len(sets), 2 * keys), "u8")
    size_class = np.floor(np.log(sizes) / -math.log(similarity) + 1e-9).astype("u8")
    factors = _factors(keys * KEY_HASHES)
    for k in range(keys):
        key = np.full(len(sets), k, "u8")
        for factor in factors[k * KEY_HASHES:(k + 1) * KEY_HASHES]:
            key = _mixed(key + np.minimum.reduceat(everything * factor, starts))
        # Linked sets are in the same size class or in neighbouring ones.
        tiles[:, 2 * k] = _mixed(key + size_class)
        tiles[:, 2 * k + 1] = _mixed(key + size_class + np.uint64(1))
    width = 64 * BITMAP_WORDS
    owner = np.repeat(np.arange(len(sets)), sizes)
    odd = np.bincount(owner * width + (everything >> np.uint64(7)).astype("i8") % width,
                      minlength=len(sets) * width).astype("u1") & 1
    bits = np.packbits(odd.reshape(len(sets), -1), axis=1).view("i8")
    return bits, tiles.view("i8")


def _signatures(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(t.as_py(), width) for t in part.column(1)]
                full = [k for k, s in enumerate(sets) if len(s)]
                bits, tiles = [None] * len(sets), [None] * len(sets)
                if full:
                    for k, b, t in zip(full, *_signed([sets[k] for k in full], similarity)):
                        bits[k], tiles[k] = b, t
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], "int64"),
                    pa.array([xxhash.xxh3_128_hexdigest(s) if len(s) else None for s in sets],
                             "string"),
                    pa.array(bits, pa.list_(pa.int64())), pa.array(tiles, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "same", "bits", "tiles"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(signed, SIGNED)


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of the sets x and y leave room for the needed overlap."""
    differing = sum((F.bit_count(F.col("x.bits")[k].bitwiseXOR(F.col("y.bits")[k]))
                     for k in range(BITMAP_WORDS)), F.lit(0))
    total = F.col("x.n_shingles") + F.col("y.n_shingles")
    overlap = F.least((total - differing) / 2, F.col("x.n_shingles"), F.col("y.n_shingles"))
    return (100 + percent) * overlap >= percent * total


def _linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sorted shingle arrays overlap enough."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=8)(lambda text: shingle_set(text, width))
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = shingle_set(left.as_py(), width), known(right.as_py())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, "bool"))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    left = pairs.join(texts, F.col("a") == F.col("id")).select("a", "b", F.col("text").alias("left"))
    both = left.join(texts, F.col("b") == F.col("id")).select(
        "a", "b", "left", F.col("text").alias("right"))
    return both.mapInArrow(compared, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two texts are linked when their sets of ``width``-word shingles share at least
    ``percent`` percent of their union; component_id is the smallest doc_id reached
    over links.  Texts without words, null ones included, are linked with nothing,
    nor are rows without doc_id, whose component is null.  Rows that repeat a doc_id
    are listed each; their links count for the id.  Other columns are ignored.
    """
    signed = stage(_signatures(docs, width, percent / 100), "shingle-signatures")
    first = signed.filter("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("first_id"))
    sets = signed.join(first, "same").filter("doc_id = first_id").dropDuplicates(["same"])
    members = sets.select(F.explode("tiles").alias("tile"), F.col("doc_id").alias("id"))
    tiles = members.groupBy("tile").agg(F.min("id").alias("head"), F.max("id").alias("last")
                                        ).filter("head < last").drop("last")
    shared = stage(members.join(tiles, "tile"), "shingle-tiles")

    about = signed.select("doc_id", "n_shingles", "bits")
    x, y = about.alias("x"), about.alias("y")
    near = (shared.filter("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b"))
            .distinct().join(x, F.col("a") == F.col("x.doc_id"))
            .join(y, F.col("b") == F.col("y.doc_id")).filter(_may_link(percent)).select("a", "b"))
    links = stage(_linked(near, docs, width, percent), "text-links")
    groups = stage(components(links), "text-groups")

    # What the tile's first set did not bring together is compared in full.
    heads = groups.select(F.col("id").alias("head"), F.col("component").alias("head_component"))
    grouped = stage(shared.join(groups, "id", "left").join(heads, "head", "left").select(
        "tile", "id", "head", F.coalesce("component", "id").alias("component"),
        F.coalesce("head_component", "head").alias("head_component"))
        .join(about, F.col("id") == F.col("doc_id")).drop("doc_id"), "shingle-tiles")
    rest = (grouped.filter("component <> head_component").alias("x").join(
        grouped.filter("id <> head").alias("y"),
        (F.col("x.tile") == F.col("y.tile")) & (F.col("x.component") != F.col("y.component"))
        & _may_link(percent))
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct())
    more = stage(_linked(rest, docs, width, percent), "text-links")
    if not more.isEmpty():
        groups = components(links.union(more))
    groups = groups.withColumnRenamed("id", "first_id")
    return (signed.select("doc_id", "n_shingles", "same").join(first, "same", "left")
            .join(groups, "first_id", "left")
            .select("doc_id", "n_shingles", F.when(
                F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
                .alias("component_id")))


def keep_first(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, columns unchanged.

    The document with the smallest doc_id stays.  Repeated ids keep one row; rows
    without doc_id all stay.
    """
    first = near_duplicates(docs, width, percent).filter("doc_id = component_id").select(
        "doc_id").distinct()
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .union(docs.filter("doc_id IS NULL")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicates(documents(spark, tables_dir), width=4, percent=85)
