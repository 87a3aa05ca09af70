"""What the operators on embeddings share: which vectors count, and their numpy form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def usual_length(vectors: DataFrame, column: str = "embedding") -> int:
    """The length that most vectors have, the longer one at a tie; 0 without vectors."""
    counts = vectors.filter(F.col(column).isNotNull()).groupBy(F.size(column).alias("n")).count()
    most = counts.orderBy(F.desc("count"), F.desc("n")).first()
    return most["n"] if most else 0


def usable(vector: Column | str, length: int) -> Column:
    """Whether a vector has ``length`` components, all of them finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) == length), F.lit(False))


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of an Arrow column as rows; each must have ``length`` components."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)
