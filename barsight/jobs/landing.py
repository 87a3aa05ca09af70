"""Landing jobs: basket expansion, trailing-history fetch, update validation and upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsight.jobs import common
from barsight.functions.landing import LANDED_DATE_PATTERN, SURROUNDING_SPACE
from barsight.operators import ingest
from barsight.session import work_dir
from barsight.sources import csv_files, publish, tables

EXPAND_BASKET_SQL = """
SELECT DISTINCT sector AS Sector, ticker AS Ticker FROM basket"""

FETCH_PRICES_SQL = """
SELECT b.* FROM daily_bars b
WHERE b.trade_date BETWEEN DATE '2024-12-31' - INTERVAL 60 MONTH AND DATE '2024-12-31'
  AND EXISTS (SELECT 1 FROM basket k WHERE k.sector = b.sector AND k.ticker = b.ticker)"""


# Update-row validity: trimmed ticker non-empty, trimmed date text a real
# YYYY-MM-DD date alone or followed by a time and optional offset.
VALID_UPDATES_SQL = """
stripped AS (
  SELECT *, regexp_replace(ticker, '""" + SURROUNDING_SPACE + """', '', 'g') AS t,
         regexp_replace(trade_date, '""" + SURROUNDING_SPACE + """', '', 'g') AS d
  FROM bar_updates),
checked AS (
  SELECT * EXCLUDE (t, d), CASE WHEN t <> '' THEN t END AS clean_ticker,
         CASE WHEN regexp_full_match(d, '""" + LANDED_DATE_PATTERN.strip("^$") + """')
              THEN CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE)
         END AS day
  FROM stripped)"""

VALIDATE_BAR_UPDATES_SQL = "WITH " + VALID_UPDATES_SQL + """
SELECT load_id, loaded_at, trade_date, ticker,
       CASE WHEN clean_ticker IS NULL THEN 'missing_ticker' ELSE 'bad_date' END AS reason
FROM checked WHERE clean_ticker IS NULL OR day IS NULL"""

UNION_LANDINGS_SQL = "WITH " + VALID_UPDATES_SQL + """
SELECT trade_date, ticker, sector, close, adj_close, volume, loaded_at FROM daily_bars
UNION ALL
SELECT day, clean_ticker, sector, close, adj_close, volume, loaded_at FROM checked
WHERE clean_ticker IS NOT NULL AND day IS NOT NULL"""

BAR_UPSERT_SQL = "WITH " + VALID_UPDATES_SQL + """,
candidates AS (
  SELECT trade_date, ticker, sector, close, adj_close, volume, loaded_at,
         0 AS is_update, NULL::BIGINT AS load_id FROM daily_bars
  UNION ALL
  SELECT day, clean_ticker, sector, close, adj_close, volume, loaded_at, 1, load_id
  FROM checked WHERE clean_ticker IS NOT NULL AND day IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY ticker, sector, trade_date
           ORDER BY loaded_at DESC, is_update DESC, load_id DESC NULLS LAST,
                    CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
                    adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM candidates)
SELECT trade_date, ticker, sector, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       adj_close, volume, loaded_at
FROM ranked WHERE rn = 1"""


PRICE_VERSIONS_SQL = "WITH " + VALID_UPDATES_SQL + """,
landings AS (
  SELECT trade_date, ticker, sector, close, adj_close, volume, loaded_at,
         0 AS is_update, NULL::BIGINT AS load_id FROM daily_bars
  UNION ALL
  SELECT day, clean_ticker, sector, close, adj_close, volume, loaded_at, 1, load_id
  FROM checked WHERE clean_ticker IS NOT NULL AND day IS NOT NULL),
clean AS (
  SELECT * REPLACE (CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
                    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close)
  FROM landings),
single AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (
    PARTITION BY ticker, sector, trade_date, loaded_at
    ORDER BY is_update DESC, load_id DESC NULLS LAST, close DESC NULLS LAST,
             adj_close DESC NULLS LAST, volume DESC NULLS LAST) = 1),
opened AS (
  SELECT * FROM single
  WINDOW w AS (PARTITION BY ticker, sector, trade_date ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1 OR close IS DISTINCT FROM lag(close) OVER w
       OR adj_close IS DISTINCT FROM lag(adj_close) OVER w
       OR volume IS DISTINCT FROM lag(volume) OVER w)
SELECT ticker, sector, trade_date, CAST(row_number() OVER w AS INTEGER) AS Version,
       close, adj_close, volume, loaded_at AS Valid_From, lead(loaded_at) OVER w AS Valid_To
FROM opened WINDOW w AS (PARTITION BY ticker, sector, trade_date ORDER BY loaded_at)"""


def expand_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instruments to load: one row per distinct (sector, ticker) of the basket."""
    return ingest.expand_basket(tables.basket(spark, data_dir))


def land_prices(spark: SparkSession, bars: DataFrame, basket: DataFrame,
                as_of: dt.date | str, prices_root: str) -> DataFrame:
    """Land the trailing five years of basket bars as a new version of the prices table.

    The kept rows and their per-ticker and total counts are written to a new
    run folder, which is published only when it holds rows: an empty fetch
    leaves the current prices table as it was and returns no rows.
    """
    return _land(ingest.fetch_prices(bars, basket, as_of), prices_root)


def load_downloads(spark: SparkSession, files: str, basket: DataFrame, prices_root: str) -> DataFrame:
    """Land the bars of downloaded files under each sector that the basket lists for their ticker.

    ``files`` is a folder as ``csv_files.read_downloads`` takes it.  Tickers without bars
    give no rows; when no file has bars the current prices table stays as it was.
    """
    listed = basket.select("ticker", "sector").distinct()
    return _land(csv_files.read_downloads(spark, files).join(listed, "ticker"), prices_root)


def _land(kept: DataFrame, prices_root: str) -> DataFrame:
    """Publish rows and their counts as the newest prices table, unless there are none."""
    spark = kept.sparkSession
    run_dir = publish.new_run_dir(prices_root)
    kept.write.mode("errorifexists").parquet(f"{run_dir}/prices")
    landed = spark.read.parquet(f"{run_dir}/prices")
    ingest.landed_row_counts(landed).write.mode("errorifexists").parquet(f"{run_dir}/counts")
    total = landed.count()
    if total == 0:
        return landed.limit(0)
    publish.mark_published(spark, run_dir, {"prices": total})
    return landed


def fetch_prices(spark: SparkSession, data_dir: str,
                 as_of: dt.date | str = "2024-12-31") -> DataFrame:
    """Land five years of bars up to ``as_of`` for every basket membership."""
    return land_prices(spark, common.bars(spark, data_dir), tables.basket(spark, data_dir),
                       as_of, work_dir(spark, "barsight", "prices"))


def union_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and valid update rows appended by column name, repeats kept."""
    return ingest.union_landings(common.bars(spark, data_dir), tables.bar_updates(spark, data_dir))


def validate_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rows that cannot be merged, with the reason; writes the quarantine table."""
    rows = ingest.quarantined(tables.bar_updates(spark, data_dir))
    return common.written(rows, spark, "validate_bar_updates", "quarantine")


def bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """History merged with valid update rows, one row per ticker, sector and date.

    Writes the quarantine and the merged prices into one run folder and
    publishes them together.
    """
    updates = tables.bar_updates(spark, data_dir)
    run_dir = publish.new_run_dir(work_dir(spark, "barsight", "upsert"))
    ingest.quarantined(updates).write.mode("errorifexists").parquet(f"{run_dir}/quarantine")
    merged = ingest.bar_upsert(common.bars(spark, data_dir), updates)
    merged.write.mode("errorifexists").parquet(f"{run_dir}/prices")
    prices = spark.read.parquet(f"{run_dir}/prices")
    publish.mark_published(spark, run_dir, {
        "prices": prices.count(), "quarantine": spark.read.parquet(f"{run_dir}/quarantine").count()})
    return prices


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which values every bar held from when until when, to reproduce any past report."""
    return ingest.price_versions(common.bars(spark, data_dir), tables.bar_updates(spark, data_dir))
