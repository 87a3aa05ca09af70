"""Publishing several outputs together: all of a run, or none of it.

Each run writes its outputs under ``<root>/runs/<run_id>/`` and, only once
every output is written, a small ``_PUBLISHED`` marker table.  Readers take
the newest run carrying the marker, so a failed or stopped run is never seen
and the previous set stays current.  Run ids sort by start time.  Nothing is
deleted: old runs remain for audit and rollback.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

MARKER = "_PUBLISHED"
# Published tables are kept, and a matrix has a row for every two tickers: size counts most.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def new_run_dir(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/runs/{stamp}-{uuid.uuid4().hex[:8]}"


def mark_published(spark: SparkSession, run_dir: str, outputs: dict[str, int]) -> None:
    """Write the marker last: one row per output with its row count."""
    rows = [(name, int(n)) for name, n in sorted(outputs.items())]
    (spark.createDataFrame(rows, "output string, rows long").coalesce(1)
     .write.mode("errorifexists").parquet(f"{run_dir}/{MARKER}"))


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """Published run folders under ``root``, oldest first."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/runs")
    if not fs.exists(p):
        return []
    runs = sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())
    return [r for r in runs if fs.exists(_fs(spark, f"{r}/{MARKER}/_SUCCESS")[1])]


def current_run(spark: SparkSession, root: str) -> str | None:
    runs = published_runs(spark, root)
    return runs[-1] if runs else None
