"""Group vectors that point in almost the same direction.

Close vectors lie in the same spherical caps.  The caps' centres are the pairs of two
short random directions, one for each half of a rotated vector.  A vector's products
with the few short directions therefore give all caps that it lies in, out of a number
that grows with the table, so that a cap holds a handful of unrelated vectors at any
size.

Caps first bring together ids and sign bits.  Only vectors that have a partner with
similar bits are compared in full.  A link counts in the first cap that both vectors
share, so that it counts once; groups leave a cap as one edge for each vector, not as
pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm.vectors import embeddings, matrix, usable, usual_length
from barsight.operators.components import components
from barsight.sources.staging import stage

# Independent sets of caps, the caps of each that a vector lies in on average, and the
# unrelated vectors in a cap on average.  Many sets with few caps miss fewer links than
# few sets with many: a vector that lies in no cap of one set lies in some of another.
CODES = 8
LISTED = 8
CROWD = 8
SIGNS = 128
# Vectors of one cap that are compared in one step; a fuller cap is cut into tiles.
TILE = 1024
# Parts of a group of exact copies when its result is handed to its rows.
SALTS = 16


def cap_edge(length: int, share: float) -> float:
    """The cosine that a random direction exceeds with probability ``share``."""
    cosines = np.linspace(0, 1, 200_001)
    density = (1 - cosines**2) ** ((length - 3) / 2)
    above = np.cumsum(density[::-1])[::-1]
    return float(cosines[np.searchsorted(-above / above[0] / 2, -share)])


class Caps:
    """Random caps on the sphere, the same for the same arguments."""

    def __init__(self, length: int, vectors: int):
        self.length = max(length, 8)
        share = min(CROWD / max(vectors, 1), 0.002)
        self.edge = cap_edge(self.length, share) * math.sqrt(2)
        self.size = math.ceil(math.sqrt(LISTED / share))
        rng = np.random.default_rng(11)
        half = self.length // 2
        self.codes = []
        for _ in range(CODES):
            turn = np.linalg.qr(rng.normal(size=(self.length, self.length)))[0]
            books = [rng.normal(size=(n, self.size)) for n in (half, self.length - half)]
            books = [(b / np.linalg.norm(b, axis=0)).astype("f4") for b in books]
            self.codes.append((turn.astype("f4"), *books))
        self.planes = rng.normal(size=(self.length, SIGNS))

    def padded(self, units: np.ndarray) -> np.ndarray:
        return np.pad(units, ((0, 0), (0, self.length - units.shape[1])))

    def signs(self, units: np.ndarray) -> np.ndarray:
        return np.packbits(self.padded(units) @ self.planes > 0, axis=1).view("i8")

    def containing(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cap) of every cap that holds a row, ordered by both."""
        units = self.padded(units).astype("f4")
        half = self.length // 2
        rows, caps = [], []
        for number, (turn, first, second) in enumerate(self.codes):
            turned = units @ turn
            left, right = turned[:, :half] @ first, turned[:, half:] @ second
            row, i = np.nonzero(left >= (self.edge - right.max(axis=1))[:, None])
            other, j = np.nonzero(right >= (self.edge - left.max(axis=1))[:, None])
            # Every candidate on the left meets all of the same row on the right.
            many = np.bincount(other, minlength=len(units))
            starts = np.cumsum(many) - many
            times = many[row]
            step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, i = np.repeat(row, times), np.repeat(i, times)
            j = j[starts[row] + step]
            inside = left[row, i] + right[row, j] >= self.edge
            rows.append(row[inside])
            caps.append((number * self.size + i[inside]) * self.size + j[inside])
        row, cap = np.concatenate(rows), np.concatenate(caps)
        order = np.lexsort((cap, row))
        return row[order], cap[order]


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype("f8")
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _in_caps(vectors: DataFrame, length: int, caps: Caps) -> DataFrame:
    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                units = _units(matrix(part.column(2), length))
                row, cap = caps.containing(units)
                bounds = np.searchsorted(row, np.arange(len(part) + 1)).astype("i4")
                yield pa.RecordBatch.from_arrays([
                    *part.columns, pa.ListArray.from_arrays(bounds, cap),
                    pa.array(list(caps.signs(units)), pa.list_(pa.int64()))],
                    ["id", "copies", "embedding", "caps", "signs"])

    return vectors.mapInArrow(located, "id bigint, copies bigint, embedding array<double>, "
                                       "caps array<bigint>, signs array<bigint>")


def _runs(batches: Iterator[pa.RecordBatch], keys: int, limit: int) -> Iterator[tuple]:
    """Rows joined so that runs with equal leading ``keys`` columns stay together.

    Yields (table, starts of the runs).  A run of more than ``limit`` rows may be cut.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = _starts(held, keys)
        whole = starts[-1] if len(held) - starts[-1] <= limit else len(held)
        if whole:
            yield held.slice(0, whole), starts[starts < whole]
            held = held.slice(whole) if whole < len(held) else None
    if held is not None and len(held):
        yield held, _starts(held, keys)


def _starts(table: pa.Table, keys: int) -> np.ndarray:
    columns = [table.column(k).to_numpy() for k in range(keys)]
    new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(np.append(True, new)) if len(table) else np.array([0])


def _crowded(located: DataFrame, differing: int) -> DataFrame:
    """(cap, id) of vectors that may have a partner in the cap, judged by their signs."""
    def partnered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = None
        for table, starts in _runs(batches, 1, TILE):
            sizes = np.diff(np.append(starts, len(table)))
            ends = np.repeat(starts + sizes, sizes)
            signs = [table.column(k).to_numpy().view("u8") for k in (2, 3)]
            # Fuller caps are not looked through: what many vectors share is seldom chance.
            cap = table.column(0).to_numpy()
            close = (np.repeat(sizes, sizes) > TILE) | (cap == cut)
            cut = cap[-1]
            row = np.flatnonzero(~close)
            for step in range(1, TILE):
                row = row[row + step < ends[row]]
                if not len(row):
                    break
                apart = sum(np.bitwise_count(s[row] ^ s[row + step]).astype(int) for s in signs)
                near = row[apart <= differing]
                close[near] = close[near + step] = True
            kept = table.select(["cap", "id"]).filter(pa.array(close))
            yield from kept.combine_chunks().to_batches()

    members = located.select(F.explode("caps").alias("cap"), "id", F.col("signs")[0].alias("s0"),
                             F.col("signs")[1].alias("s1"))
    return members.repartition("cap").sortWithinPartitions("cap").mapInArrow(
        partnered, "cap bigint, id bigint")


def linked_in_tile(units: np.ndarray, caps: list[np.ndarray], cap: int, cosine: float,
                   side: np.ndarray | None = None) -> np.ndarray:
    """Whether each row is linked with each other row and ``cap`` is the first both are in.

    With ``side``, only rows of side 0 are compared with rows of side 1.
    """
    left = np.arange(len(units)) if side is None else np.flatnonzero(side == 0)
    right = left if side is None else np.flatnonzero(side == 1)
    linked = np.zeros((len(units), len(units)), bool)
    linked[np.ix_(left, right)] = units[left] @ units[right].T >= cosine
    linked |= linked.T
    np.fill_diagonal(linked, False)
    some = np.flatnonzero(linked.any(axis=1))
    if len(some):
        earlier = [caps[k][:np.searchsorted(caps[k], cap)] for k in some]
        _, column = np.unique(np.concatenate(earlier), return_inverse=True)
        holds = np.zeros((len(some), column.max(initial=-1) + 1), "f4")
        holds[np.repeat(np.arange(len(some)), [len(e) for e in earlier]), column] = 1
        linked[np.ix_(some, some)] &= holds @ holds.T == 0
    return linked


def _links(located: DataFrame, crowded: DataFrame, length: int, cosine: float) -> DataFrame:
    """(id, links, low): vectors linked with id, and the smallest id that it reaches in a cap."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _runs(batches, 3, 64 * TILE):
            cap, low_part, high_part, side, ids, copies = (
                table.column(k).to_numpy() for k in range(6))
            units = _units(matrix(table.column(6).combine_chunks(), length))
            lists = table.column(7).combine_chunks()
            bounds, flat = np.append(0, np.cumsum(lists.value_lengths())), lists.flatten().to_numpy()
            found = []
            for begin, end in zip(starts, np.append(starts[1:], len(table))):
                linked = linked_in_tile(
                    units[begin:end], [flat[bounds[k]:bounds[k + 1]] for k in range(begin, end)],
                    cap[begin], cosine,
                    None if low_part[begin] == high_part[begin] else side[begin:end])
                some = np.flatnonzero(linked.any(axis=1))
                if not len(some):
                    continue
                linked, mine = linked[np.ix_(some, some)], ids[begin:end][some]
                low = mine
                while True:
                    lower = np.minimum(low, np.where(linked, low, low.max()).min(axis=1))
                    if (lower == low).all():
                        break
                    low = lower
                found.append((mine, linked @ copies[begin:end][some], low))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "links", "low"])

    full = crowded.groupBy("cap").count().filter(F.col("count") > TILE).select(
        "cap", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    # Each part of a full cap meets every other part, and itself, in a tile of its own.
    roles = F.explode(F.transform(F.sequence(F.lit(0), parts - 1), lambda k: F.struct(
        F.least("part", k).alias("low"), F.greatest("part", k).alias("high"),
        (F.col("part") > k).cast("int").alias("side"))))
    tiles = (crowded.join(full, "cap", "left").withColumn("part", part)
             .select("cap", "id", roles.alias("role")).join(located, "id")
             .select("cap", "role.low", "role.high", "role.side", "id", "copies", "embedding", "caps"))
    return (tiles.repartition("cap", "low", "high").sortWithinPartitions("cap", "low", "high")
            .mapInArrow(compared, "id bigint, links bigint, low bigint"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row that has a vec_id.

    Two vectors are linked when their cosine is at least ``cosine``; component_id is the
    smallest vec_id reached over links, and the row with that id is kept.  Exact copies
    are linked, and count, one by one.  A vector that is null, zero, of another length
    than most or holds null or non-finite components is linked with nothing.  A row that
    repeats a vec_id counts as a vector of its own.  Links are found with random caps,
    which miss about one in ten thousand at the threshold and fewer above it.
    """
    length = usual_length(vectors)
    rows = vectors.filter("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        # Adding zero turns -0.0 into 0.0, so that equal vectors have equal hashes.
        F.transform("embedding", lambda c: c.cast("double") + F.lit(0.0)).alias("embedding"))
    fit = usable("embedding", length) & F.exists("embedding", lambda c: c != 0)
    groups = stage(rows.filter(fit).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .select("id", "copies", "embedding"), "distinct-vectors")
    turned = math.acos(cosine) / math.pi
    differing = math.ceil(SIGNS * turned + 6 * math.sqrt(SIGNS * turned * (1 - turned)))
    located = stage(_in_caps(groups, length, Caps(length, groups.count())), "vectors-in-caps")
    crowded = stage(_crowded(located, differing), "crowded-caps")
    links = stage(_links(located, crowded, length, cosine), "vector-links")
    reached = components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    known = stage(
        groups.select("id", "copies", *[F.xxhash64("embedding", F.lit(k)).alias(f"h{k}") for k in (0, 1)])
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(reached, "id", "left").select(
            "id", "copies", "h0", "h1",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id")), "vector-groups")

    single = known.filter("copies = 1").select(F.col("id").alias("vec_id"), "n_links", "component_id")
    salted = known.filter("copies > 1").select(
        "h0", "h1", "n_links", "component_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    copied = rows.filter(fit).select(
        "vec_id", *[F.xxhash64("embedding", F.lit(k)).alias(f"h{k}") for k in (0, 1)],
        F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int").alias("salt")).join(
        salted, ["h0", "h1", "salt"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~F.coalesce(fit, F.lit(False))).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return single.union(copied).union(alone).withColumn("kept", F.expr("vec_id = component_id"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_duplicate_vectors(embeddings(spark, tables_dir))
