"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Anchors meet all rows in tiles, a part of the anchors with a part of the rows.  A tile's
anchors are held, its rows stream past in order of their ids, and each question keeps
only its best rows so far.

Before a score is computed, bounds show whether it can matter.  Cut two vectors into the
same segments: with a segment's mean m and deviation s over n components, its part of
the product lies within n m m' - n s s' and n m m' + n s s'.  A few long segments are
tried first, shorter ones only on what they leave, and exact scores come last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.llm.vectors import embeddings, matrix, usable, usual_length
from barsight.sources.staging import stage

# Anchors and rows of one tile; more of either make more tiles.
TILE_ANCHORS = 65_536
TILE_ROWS = 250_000
# Anchors and rows in one matrix of scores.
BLOCK = 256
STEP = 4096
SEGMENTS = (4, 16)
# Components beyond this count as this, so that scores are exact.
LARGEST = 2**20
UNBOUNDED = 2**62


def summaries(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each row's segments, times the root of their length.

    Products of these bound the product of two rows: means' product plus or minus
    deviations' product.
    """
    starts = np.unique(np.linspace(0, x.shape[1], segments + 1).astype(int)[:-1])
    lengths = np.diff(np.append(starts, x.shape[1]))
    means = np.add.reduceat(x, starts, axis=1) / lengths
    apart = x - np.repeat(means, lengths, axis=1)
    return means * np.sqrt(lengths), np.sqrt(np.add.reduceat(apart * apart, starts, axis=1))


class Questions:
    """What some anchors ask for, and the best rows found so far.

    Question q of anchor ``owner[q]`` wants the ``wanted`` highest scores from ``low[q]``
    to ``high[q]``, among rows of the same label or of others.  Questions are in order
    of their owners, and each anchor has one.
    """

    def __init__(self, ids, labels, x, owner, low, high, same: bool, wanted: int):
        self.ids, self.labels, self.x, self.owner = ids, labels, x, owner
        self.low, self.high, self.same, self.wanted = low, high, same, wanted
        self.levels = [summaries(x, s) for s in SEGMENTS]
        self.first = np.searchsorted(owner, np.arange(len(ids)))
        self.most = np.maximum.reduceat(high, self.first)
        self.least = low.copy()
        self.found = [np.empty(0, "i8")] * 3
        self.seen = 0

    def offer(self, ids, labels, x, levels) -> None:
        """Look through rows, whose ids are not below those seen before."""
        at = 0
        while at < len(ids):
            # Short steps first, so that good rows are known before many are compared.
            step = slice(at, at + min(max(self.seen, BLOCK), STEP))
            self._compare(ids[step], labels[step], x[step], [(m[step], s[step]) for m, s in levels])
            self.seen += len(ids[step])
            at = step.stop

    def _compare(self, ids, labels, x, levels) -> None:
        alive = ((self.labels[:, None] == labels) == self.same) & (self.ids[:, None] != ids)
        least = np.minimum.reduceat(self.least, self.first)
        margin = 1 + 1e-12 * x.shape[1] * float(np.abs(x).max(initial=0)) * float(
            np.abs(self.x).max(initial=0))
        anchors, rows = np.arange(len(self.ids)), np.arange(len(ids))
        for level in range(len(SEGMENTS) + 1):
            some = alive.any(axis=1), alive.any(axis=0)
            alive, anchors, rows = alive[np.ix_(*some)], anchors[some[0]], rows[some[1]]
            if not alive.size:
                return
            if level < len(SEGMENTS):
                (mean, spread), (means, spreads) = self.levels[level], levels[level]
                middle, aside = mean[anchors] @ means[rows].T, spread[anchors] @ spreads[rows].T
                alive &= middle + aside >= least[anchors, None] - margin
                alive &= middle - aside <= self.most[anchors, None] + margin
        scores = (self.x[anchors] @ x[rows].T).astype("i8")
        place = np.full(len(self.ids), -1)
        place[anchors] = np.arange(len(anchors))
        asked = np.flatnonzero(place[self.owner] >= 0)
        mine = place[self.owner[asked]]
        hit, row = np.nonzero(alive[mine] & (scores[mine] >= self.least[asked, None])
                              & (scores[mine] <= self.high[asked, None]))
        if len(hit):
            self._keep(asked[hit], scores[mine[hit], row], ids[rows[row]])

    def _keep(self, question, score, row_id) -> None:
        question, score, row_id = (np.concatenate(c) for c in zip(
            self.found, (question, score, row_id)))
        order = np.lexsort((row_id, -score, question))
        question = question[order]
        starts = np.searchsorted(question, question)
        rank = np.arange(len(question)) - starts
        kept = order[rank < self.wanted]
        self.found = [question[rank < self.wanted], score[kept], row_id[kept]]
        # Ids only grow, so a row that ties with the last one kept comes too late.
        full = rank == self.wanted - 1
        self.least[question[full]] = np.maximum(
            self.least[question[full]], score[order[full]] + 1)


def _tiled(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Both tables' rows in every tile that they belong to, numbered."""
    n_anchors, n_rows = anchors.count(), rows.count()
    across = max(1, math.ceil(n_anchors / TILE_ANCHORS))
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    down = max(math.ceil(n_rows / TILE_ROWS), min(math.ceil(tasks / across),
                                                  math.ceil(n_rows / STEP)), 1)
    columns = ["vec_id", "label", "x", "asked", "low", "high"]
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    held = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("k"), *columns
                          ).select((part(across) * down + F.col("k")).alias("tile"),
                                   F.lit(0).alias("side"), *columns)
    empty = [F.array().cast("array<bigint>").alias(c) for c in columns[3:]]
    passing = rows.select(F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("k"),
                          *columns[:3], *empty).select(
        (F.col("k") * down + part(down)).alias("tile"), F.lit(1).alias("side"), *columns)
    return held.union(passing).repartition(across * down, "tile").sortWithinPartitions(
        "tile", "side", "vec_id")


def best_rows(anchors: DataFrame, rows: DataFrame, length: int, same: bool, wanted: int) -> DataFrame:
    """(anchor_id, asked, vec_id, score, rank) of the best rows for each anchor's questions.

    ``rows`` holds (vec_id, label, x); ``anchors`` also arrays asked, low and high, one
    entry for each question.  Higher scores come first, ties by smaller vec_id.
    """
    def search(held: list[pa.RecordBatch]) -> tuple[list[Questions], list[np.ndarray]]:
        table = pa.Table.from_batches(held).combine_chunks()
        order = np.argsort(table.column("label").to_numpy(), kind="stable")
        found, names = [], []
        for at in range(0, len(table), BLOCK):
            part = table.take(pa.array(order[at:at + BLOCK])).combine_chunks().to_batches()[0]
            asked, low, high = (part.column(k).flatten().to_numpy() for k in (5, 6, 7))
            owner = np.repeat(np.arange(len(part)), part.column(5).value_lengths().to_numpy())
            found.append(Questions(
                part.column(2).to_numpy(), part.column(3).to_numpy(),
                matrix(part.column(4), length).astype("f8"), owner, low.copy(), high, same, wanted))
            names.append(asked)
        return found, names

    def answers(found: list[Questions], names: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for block, asked in zip(found, names):
            question, score, row_id = block.found
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, "int64") for c in (
                    block.ids[block.owner[question]], asked[question], row_id, score)],
                ["anchor_id", "asked", "vec_id", "score"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, found, names = None, [], None, []
        for batch in batches:
            kind = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, kind[1:] != kind[:-1])), len(kind))
            for begin, end in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(begin, end - begin)
                if kind[begin] // 2 != tile:
                    yield from answers(found or [], names)
                    tile, held, found, names = kind[begin] // 2, [], None, []
                if kind[begin] % 2 == 0:
                    held.append(part)
                elif held:
                    if found is None:
                        found, names = search(held)
                    x = matrix(part.column(4), length).astype("f8")
                    levels = [summaries(x, s) for s in SEGMENTS]
                    for block in found:
                        block.offer(part.column(2).to_numpy(), part.column(3).to_numpy(), x, levels)
        yield from answers(found or [], names)

    order = Window.partitionBy("anchor_id", "asked").orderBy(F.desc("score"), "vec_id")
    return (_tiled(anchors, rows).mapInArrow(
        searched, "anchor_id bigint, asked bigint, vec_id bigint, score bigint")
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted))


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` holds (vec_id, label, x) with whole-number vectors ``x``; ``anchors`` is a
    condition on its columns.  An anchor's positives are the ``positives`` other rows of
    its label with the highest inner products.  For each, the best ``negatives`` rows of
    other labels follow whose score is ``low`` to ``high`` percent of the positive's.
    Ties go to the smaller vec_id; with fewer such rows all are returned.

    Rows with a null id or label, or a vector that is null, of another length than most
    or holds nulls, take no part.  Rows that repeat an id are compared each, but make one
    anchor.  Other columns are ignored.
    """
    length = usual_length(vectors, "x")
    fit = F.coalesce((F.size("x") == length) & F.forall("x", lambda c: c.isNotNull()), F.lit(False))
    rows = stage(vectors.filter(fit & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
                 .select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
                         F.col("x").cast("array<int>")), "labelled-vectors")
    chosen = stage(rows.filter(anchors).groupBy("vec_id").agg(
        F.min(F.struct("label", "x")).alias("r")).select("vec_id", "r.label", "r.x"), "anchors")
    whole = [F.array(F.lit(v).cast("bigint")).alias(c) for c, v in
             (("asked", 0), ("low", -UNBOUNDED), ("high", UNBOUNDED))]
    found = best_rows(chosen.select("*", *whole), rows, length, True, positives)
    positive = stage(found.select("anchor_id", F.col("vec_id").alias("positive_id"),
                                  F.col("score").alias("positive_score")).distinct(), "positives")
    score = F.col("q.positive_score")
    asked = positive.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("q")).select(
        "vec_id", F.col("q.positive_id").alias("asked"),
        F.transform(score, lambda s: F.ceil(s * low / F.lit(100))).alias("low"),
        F.transform(score, lambda s: F.floor(s * high / F.lit(100))).alias("high"))
    worse = best_rows(chosen.join(asked, "vec_id"), rows, length, False, negatives)
    return worse.withColumnRenamed("asked", "positive_id").join(
        positive, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vectors`` with x = floor(scale * component), null where a vector isn't usable."""
    whole = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(
        c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return vectors.select("vec_id", "label", F.when(
        usable("embedding", usual_length(vectors)), whole).alias("x"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for one embedding in a hundred, against all of them.

    One label in seven is moved to the next first, so that negatives lie near anchors.
    """
    vectors = embeddings(spark, tables_dir)
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(whole_vectors(vectors.withColumn("label", moved)), "vec_id % 100 = 0")
