"""Ordering helpers: distributed gap-free positions and bounded top-k.

``numbered`` gives every row its 1-based position in a total order without
moving all rows into one task: the rows are range-partitioned and sorted,
each partition numbers its own rows in place, and a per-partition offset (one row per
partition, so its size is bounded by the partition count) is added.
``top_n`` keeps the first ``n`` rows through Spark's distributed top-k
(TakeOrderedAndProject) and numbers only those ``n`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsight.sources.staging import stage


def desc_nulls_last(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def numbered(df: DataFrame, order: list[Column], name: str = "Position",
             partition_by: list[str] | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... following ``order``, which must be a total order.

    With ``partition_by`` the numbering restarts per group; groups are then
    expected to be small (a handful of filter kinds), as each is one task.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w))
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    # After the range sort, monotonically_increasing_id holds the partition
    # index in its upper bits and the row's place in the partition below.
    ided = (df.repartitionByRange(parts, *order)
            .sortWithinPartitions(*order)
            .withColumn("_id", F.monotonically_increasing_id()))
    ided = stage(ided.withColumn("_part", F.shiftright("_id", 33))
                 .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1),
                 "numbered")
    sizes = ided.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (ided.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_id", "_part", "_local", "_offset"))


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "Position") -> DataFrame:
    """The first ``n`` rows in ``order`` (all when fewer), numbered from 1."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def preview(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a fixed order, for a quick look at a table."""
    return df.orderBy(*order).limit(n)
