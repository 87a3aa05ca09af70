"""Whitening of whole-number vectors with covariances from exact sums of squares.

The covariance of two dimensions follows from three variances by polarisation:
var(a + b) = var(a) + var(b) + 2 cov(a, b).  So the cluster only adds up squares, of
every dimension and of the sum of every two.  Values are centred on the whole number
below their mean before they are squared, and the sums are exact integers.  Only those
sums, one for each pair of dimensions, reach the driver, which solves for the
eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.llm.vectors import embeddings, matrix, usable, usual_length
from barsight.sources.staging import stage

WHITENED = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
            "explained double, identity_error double")
# An eigenvalue below this share of the largest is rounding of a direction without variance.
FLAT = 1e-12
LONG = 2**63


def squared_sums(values: np.ndarray) -> np.ndarray:
    """Exact sum of squares of each row, as Python integers."""
    largest = int(np.abs(values).max(initial=0))
    if largest**2 * values.shape[-1] >= LONG:
        values = values.astype(object)
        return (values * values).sum(axis=-1)
    return np.einsum("...k,...k->...", values, values).astype(object)


def polarised_squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of each row, then of the sum of each two rows, the first row's first."""
    pairs = [squared_sums(centred[i] + centred[i + 1:]) for i in range(len(centred) - 1)]
    return np.concatenate([squared_sums(centred), *pairs])


def covariance(squares: list[int], rests: list[int], n: int) -> np.ndarray:
    """Covariance matrix from polarised squares of ``n`` points.

    ``rests`` holds what each dimension's centred values still add up to.
    """
    dims = len(rests)
    scaled = np.zeros((dims, dims), object)
    for i in range(dims):
        scaled[i, i] = n * squares[i] - rests[i]**2
    pair = dims
    for i in range(dims):
        for j in range(i + 1, dims):
            both = n * squares[pair] - (rests[i] + rests[j])**2
            scaled[i, j] = scaled[j, i] = (both - scaled[i, i] - scaled[j, j]) // 2
            pair += 1
    return np.array([[value / n**2 for value in row] for row in scaled], "f8")


def _totals(points: DataFrame, length: int, measure: Callable, kind: str) -> list:
    """``measure`` of the points' matrix, added up over the whole table."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = measure(matrix(batch.column(0), length))
            total = part if total is None else total + part
        if total is not None:
            values = [Decimal(v) for v in total] if kind == "decimal(38,0)" else total
            yield pa.RecordBatch.from_arrays([
                pa.array(range(len(total)), "int32"),
                pa.array(values, pa.decimal128(38, 0) if kind == "decimal(38,0)" else "float64")],
                ["place", "value"])

    sums = points.mapInArrow(measured, f"place int, value {kind}").groupBy("place").agg(
        F.sum("value").alias("value"))
    return [row["value"] for row in sorted(sums.collect())]


def whiten(points: DataFrame, components: int = 16) -> DataFrame:
    """Projection of every point (vec_id, x) on the leading components, at unit variance.

    ``x`` is an array of whole numbers, of one length in all rows.  The components are
    the eigenvectors of the covariance of the distinct ``x``, so copies, however many,
    count once; ``n`` is the number of distinct points.  Each row of ``points`` gives a
    row for each component, repeated rows included:

    - deviation: sum of (n x - sum of x)^2 over the dimensions; null beyond a bigint
    - whitened: null for a component without variance
    - explained: the component's share of all variance; null where there is none
    - identity_error: how far the covariance of ``whitened`` is from the identity

    An empty table gives an empty result.
    """
    spark = points.sparkSession
    fit = stage(points.select("x").distinct(), "distinct-points")
    n = fit.count()
    if n == 0:
        return spark.createDataFrame([], WHITENED)
    sums = [row["total"] for row in fit.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum("col").alias("total")).orderBy("pos").collect()]
    dims = len(sums)
    if dims == 0:
        return spark.createDataFrame([], WHITENED)
    centre = np.array([s // n for s in sums], "i8")
    rests = [s % n for s in sums]

    squares = _totals(fit, dims, lambda x: polarised_squares(np.ascontiguousarray((x - centre).T)),
                      "decimal(38,0)")
    spread = covariance([int(s) for s in squares], rests, n)
    values, directions = np.linalg.eigh(spread)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    alive = values > FLAT * max(values[0], 0)
    basis = directions / np.sqrt(np.where(alive, values, np.inf))
    explained = np.where(alive, values, 0) / np.trace(spread) if alive.any() else np.full(
        len(values), np.nan)
    shift = np.array([r / n for r in rests])

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - shift) @ basis

    def moments(x: np.ndarray) -> np.ndarray:
        white = project(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    totals = np.array(_totals(fit, dims, moments, "double")) / n
    k = len(values)
    found = totals[k:].reshape(k, k) - np.outer(totals[:k], totals[:k])
    error = float(np.abs(found - np.eye(k))[np.ix_(alive, alive)].max()) if alive.any() else None

    def deviations(x: np.ndarray) -> list[int | None]:
        centred = x - centre
        if (int(np.abs(centred).max(initial=0)) + 1) * n >= LONG:
            centred = centred.astype(object)
        exact = squared_sums(centred * n - np.array(rests, centred.dtype))
        return [value if value < LONG else None for value in exact]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), dims)
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), len(x))),
                pa.array(deviations(x), "int64").take(pa.array(rows)),
                pa.array(project(x).ravel(), mask=np.tile(~alive, len(x))),
                pa.array(np.tile(explained, len(x)), from_pandas=True)],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    schema = "vec_id bigint, component int, deviation bigint, whitened double, explained double"
    return points.select(F.col("vec_id").cast("bigint"), "x").mapInArrow(projected, schema).select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        "explained", F.lit(error).cast("double").alias("identity_error"))


def whole_numbers(vectors: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(vec_id, x) with x = floor(scale * component) + offset.

    Rows are left out whose vector is null, of another length than most, or holds null
    or non-finite components.  Components beyond 2^40 / scale count as that.
    """
    bound = float(2**40)
    whole = F.transform("embedding", lambda c: F.floor(F.greatest(
        F.least(c.cast("double") * scale, F.lit(bound)), F.lit(-bound))) + F.lit(offset))
    return vectors.filter(usable("embedding", usual_length(vectors))).select(
        "vec_id", whole.alias("x"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding projected on the 16 directions of largest variance, whitened."""
    return whiten(whole_numbers(embeddings(spark, tables_dir)))
