"""Shared plumbing of the jobs: table loading and fresh output folders."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from barsight.operators.series import price_series, with_returns
from barsight.session import work_dir
from barsight.sources import publish, tables


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.daily_bars(spark, data_dir)


def series(spark: SparkSession, data_dir: str, with_sectors: bool = False) -> DataFrame:
    return price_series(bars(spark, data_dir), with_sectors=with_sectors)


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_returns(series(spark, data_dir), fill_value=0.0)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared work folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return work_dir(spark, "barsight", job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def written(df: DataFrame, spark: SparkSession, job: str, name: str) -> DataFrame:
    """Write ``df`` as a parquet table in a fresh folder and return it read back."""
    path = f"{fresh_dir(spark, job)}/{name}"
    df.write.mode("errorifexists").parquet(path, compression=publish.COMPRESSION)
    return spark.read.parquet(path)
