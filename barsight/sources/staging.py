"""Staged tables: intermediate results written once to shared storage and read back.

Staging cuts the lineage: later steps read stored files, so a lost executor
re-reads them instead of recomputing (possibly differently ordered) upstream
work, and several consumers see exactly the same rows.
"""

from __future__ import annotations

import datetime as dt
import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from barsight.session import work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and return it read back."""
    spark = df.sparkSession
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    path = work_dir(spark, "barsight", "staging", f"{name}-{stamp}-{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that nothing refers to any more.

    It does so when the driver's garbage collector finds those plans, which may be long
    after a staged table has replaced them.  Worth calling between large steps of one job.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
