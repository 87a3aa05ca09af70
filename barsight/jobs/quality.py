"""Data-quality jobs over the landed bars, basket and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsight.jobs import common
from barsight.operators import quality
from barsight.sources import tables

PRICE_QUALITY_SQL = """
SELECT ticker AS Ticker, count(*) AS "Rows", count_if(close IS NULL) AS Null_Close,
       count_if(isnan(close)) AS NaN_Close, count_if(close = 0) AS Zero_Close,
       count_if(adj_close IS NULL) AS Null_Adj_Close,
       min(trade_date) AS First_Date, max(trade_date) AS Last_Date
FROM daily_bars GROUP BY ticker"""

DUPLICATE_BARS_SQL = """
SELECT ticker AS Ticker, trade_date AS "Date", count(*) AS "Rows",
       count(DISTINCT sector) AS Sectors,
       count(DISTINCT CASE WHEN isnan(close) THEN NULL ELSE close END)
         + max(CASE WHEN close IS NULL OR isnan(close) THEN 1 ELSE 0 END) AS Closes,
       count(DISTINCT CASE WHEN isnan(close) THEN NULL ELSE close END)
         + max(CASE WHEN close IS NULL OR isnan(close) THEN 1 ELSE 0 END) > 1 AS Conflict
FROM daily_bars GROUP BY ticker, trade_date HAVING count(*) > 1"""

STALE_TICKERS_SQL = """
WITH last AS (SELECT ticker AS Ticker, max(trade_date) AS Last_Date FROM daily_bars GROUP BY 1),
cal AS (SELECT DISTINCT trade_date AS d FROM daily_bars)
SELECT Ticker, Last_Date, (SELECT count(*) FROM cal WHERE d > Last_Date) AS Days_Behind
FROM last WHERE Last_Date < (SELECT max(trade_date) FROM daily_bars)"""

PRICE_GAPS_SQL = """
WITH cal AS (SELECT DISTINCT trade_date AS d FROM daily_bars),
span AS (SELECT ticker, min(trade_date) AS f, max(trade_date) AS l FROM daily_bars GROUP BY 1),
missing AS (
  SELECT s.ticker, c.d FROM span s JOIN cal c ON c.d > s.f AND c.d < s.l
  WHERE NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = s.ticker AND b.trade_date = c.d)),
numbered AS (
  SELECT m.ticker, m.d,
         (SELECT count(*) FROM cal WHERE cal.d <= m.d)
           - row_number() OVER (PARTITION BY m.ticker ORDER BY m.d) AS run
  FROM missing m)
SELECT ticker AS Ticker, d AS "Date", count(*) OVER (PARTITION BY ticker, run) AS Gap_Days
FROM numbered"""

INGEST_ROW_COUNTS_SQL = """
WITH landed AS (SELECT ticker, count(*) AS n FROM daily_bars GROUP BY 1),
members AS (SELECT DISTINCT ticker FROM basket)
SELECT coalesce(l.ticker, m.ticker) AS Ticker, coalesce(l.n, 0) AS "Rows",
       m.ticker IS NOT NULL AS In_Basket
FROM landed l FULL OUTER JOIN members m ON l.ticker = m.ticker"""

SECTOR_BASELINE_GAPS_SQL = """
WITH used AS (
  SELECT sector AS Sector, count(DISTINCT ticker) AS Tickers
  FROM (SELECT sector, ticker FROM basket UNION ALL SELECT sector, ticker FROM daily_bars)
  GROUP BY 1)
SELECT 'no_baseline' AS Kind, Sector, Tickers FROM used
WHERE Sector NOT IN (SELECT sector FROM sector_baselines)
UNION ALL
SELECT 'unused_baseline', sector, 0 FROM sector_baselines
WHERE sector NOT IN (SELECT Sector FROM used)"""


def duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days landed more than once, flagging copies whose closes disagree."""
    return quality.duplicate_bars(common.bars(spark, data_dir))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days missing inside each ticker's history, with the length of each run."""
    return quality.price_gaps(common.bars(spark, data_dir))


def price_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker counts of missing, NaN and zero closes and missing adjusted closes."""
    return quality.price_quality(common.bars(spark, data_dir))


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers absent on the latest date and how many trading days they trail."""
    return quality.stale_tickers(common.bars(spark, data_dir))


def sector_baseline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors in use with no standard volatility, and baselines no ticker uses."""
    return quality.sector_baseline_gaps(tables.basket(spark, data_dir),
                                        common.bars(spark, data_dir),
                                        tables.sector_baselines(spark, data_dir))


def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed per ticker of the basket or the bars, and basket membership."""
    return quality.ingest_row_counts(tables.basket(spark, data_dir), common.bars(spark, data_dir))
