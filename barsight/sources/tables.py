"""Read the landed tables with declared schemas.

Every reader takes the folder holding ``<name>.parquet``; nothing here infers
types.  A missing input raises Spark's path-not-found error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsight.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_updates")


def basket(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket")


def sector_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sector_baselines")


def screens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screens")
