"""Trend-signal jobs: latest signals, history, crossings, breadth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.functions.labels import (NEUTRAL, STRONG_BEARISH, STRONG_BULLISH, WEAK_BEARISH,
                                      WEAK_BULLISH, is_bearish, is_bullish)
from barsight.jobs import common
from barsight.jobs.landing import BAR_UPSERT_SQL
from barsight.jobs.prices import SERIES_SQL, returns_sql, series_sql
from barsight.operators import restatements
from barsight.operators import signals as sig
from barsight.operators.ingest import union_landings
from barsight.operators.series import on_latest_date, price_series, raw_and_adjusted
from barsight.sources import tables

def trend_case_sql(diff: str, neutral: bool = True) -> str:
    """SQL for the trend label of a rounded distance column."""
    rest = (f"WHEN {diff} < 0 THEN '{WEAK_BEARISH}' ELSE '{NEUTRAL}'" if neutral
            else f"ELSE '{WEAK_BEARISH}'")
    return (f"CASE WHEN {diff} > 2 THEN '{STRONG_BULLISH}' "
            f"WHEN {diff} > 0 THEN '{WEAK_BULLISH}' "
            f"WHEN {diff} < -2 THEN '{STRONG_BEARISH}' {rest} END")


# Distance from the full 50-row average on every series row of ``bars``,
# rounded half to even, with its label.
def trend_history_sql(bars: str = "daily_bars") -> str:
    return "WITH " + series_sql(bars) + """,
ma AS (
  SELECT "Date", Ticker, Price,
         CASE WHEN count(Price) OVER w = 50 THEN avg(Price) OVER w END AS MA50
  FROM series
  WINDOW w AS (PARTITION BY Ticker ORDER BY "Date" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
dist AS (
  SELECT *, round_even((Price - MA50) / NULLIF(MA50, 0) * 100.0 * 100, 0) / 100 + 0.0
              AS MA_Diff_Pct
  FROM ma)
SELECT "Date", Ticker, Price, MA50, MA_Diff_Pct, """ + trend_case_sql("MA_Diff_Pct") + """ AS Trend
FROM dist"""


TREND_HISTORY_SQL = trend_history_sql()

TREND_SIGNALS_SQL = """
SELECT Ticker, Price, MA50, MA_Diff_Pct, Trend FROM (""" + TREND_HISTORY_SQL + """)
WHERE "Date" = (SELECT max(trade_date) FROM daily_bars)"""

BREADTH_HISTORY_SQL = """
SELECT "Date", count_if(contains(Trend, 'Bullish')) AS Bullish,
       count_if(contains(Trend, 'Bearish')) AS Bearish,
       count(*) - count_if(contains(Trend, 'Bullish')) - count_if(contains(Trend, 'Bearish'))
         AS Neutral,
       count(*) AS Tickers
FROM (""" + TREND_HISTORY_SQL + """) GROUP BY 1"""

# Notebook signals: mean of up to 50 rows, half-up rounding, no neutral label.
TREND_SIGNALS_NOTEBOOK_SQL = "WITH " + SERIES_SQL + """,
ma AS (
  SELECT "Date", Ticker, Price, avg(Price) OVER (
           PARTITION BY Ticker ORDER BY "Date" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS MA50
  FROM series),
dist AS (
  SELECT *, round((Price - MA50) / NULLIF(MA50, 0) * 100.0, 2) + 0.0 AS MA_Diff_Pct FROM ma
  WHERE "Date" = (SELECT max(trade_date) FROM daily_bars))
SELECT Ticker, Price, MA50, MA_Diff_Pct, """ + trend_case_sql("MA_Diff_Pct", neutral=False) + """
  AS Trend
FROM dist"""

TREND_CROSSOVERS_SQL = """
WITH h AS (""" + TREND_HISTORY_SQL + """),
p AS (SELECT *, lag(MA_Diff_Pct) OVER (PARTITION BY Ticker ORDER BY "Date") AS prev FROM h)
SELECT "Date", Ticker,
       CASE WHEN prev <= 0 AND MA_Diff_Pct > 0 THEN 'up' ELSE 'down' END AS Direction,
       Price, MA50, MA_Diff_Pct
FROM p
WHERE prev IS NOT NULL AND MA_Diff_Pct IS NOT NULL
  AND ((prev <= 0 AND MA_Diff_Pct > 0) OR (prev >= 0 AND MA_Diff_Pct < 0))"""

SECTOR_TREND_BREADTH_SQL = """
WITH s AS (""" + TREND_SIGNALS_SQL + """),
sec AS (SELECT DISTINCT ticker AS Ticker, sector AS Sector FROM daily_bars
        WHERE trade_date = (SELECT max(trade_date) FROM daily_bars))
SELECT sec.Sector, count_if(contains(Trend, 'Bullish')) AS Bullish,
       count_if(contains(Trend, 'Bearish')) AS Bearish,
       count(*) - count_if(contains(Trend, 'Bullish')) - count_if(contains(Trend, 'Bearish'))
         AS Neutral,
       count(*) AS Tickers
FROM s JOIN sec ON s.Ticker = sec.Ticker GROUP BY sec.Sector"""

TREND_SIGNALS_ASOF_SQL = """
WITH h AS (""" + trend_history_sql(
    "(SELECT * FROM daily_bars WHERE trade_date <= DATE '2024-06-28')") + """)
SELECT DATE '2024-06-28' AS As_Of, Ticker, Price, MA50, MA_Diff_Pct, Trend FROM h
WHERE "Date" = (SELECT max(trade_date) FROM daily_bars WHERE trade_date <= DATE '2024-06-28')"""


def latest_signal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of every ticker on the latest date (batch rules), not written."""
    return sig.latest_signals(common.series(spark, data_dir), common.bars(spark, data_dir))


def trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price, 50-day average, distance and trend label; writes the signals table."""
    return common.written(latest_signal_rows(spark, data_dir), spark, "trend_signals", "signals")


def trend_signals_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook signals: partial average, half-up rounding, no Neutral label."""
    return sig.latest_signals(common.series(spark, data_dir), common.bars(spark, data_dir),
                              partial=True, rounding="half_up", neutral=False)


def trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and trend label of every ticker on every trading day."""
    return sig.trend_history(common.series(spark, data_dir))


def trend_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a ticker's price crosses its 50-day average."""
    return sig.crossovers(sig.trend_history(common.series(spark, data_dir)))


def trend_signals_asof(spark: SparkSession, data_dir: str,
                       as_of: dt.date | str = "2024-06-28") -> DataFrame:
    """Signals as they stood on ``as_of``, computed only from bars up to that date.

    The date filter sits below the series windows, so it reaches the scan.
    """
    bars = common.bars(spark, data_dir).filter(F.col("trade_date") <= F.lit(as_of).cast("date"))
    rows = sig.latest_signals(price_series(bars), bars)
    return rows.select(F.lit(as_of).cast("date").alias("As_Of"), "Ticker", "Price", "MA50",
                       "MA_Diff_Pct", "Trend")


def breadth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullish, bearish and neutral ticker counts on every trading day."""
    hist = sig.trend_history(common.series(spark, data_dir))
    return _breadth(hist.groupBy("Date"))


def _breadth(grouped) -> DataFrame:
    counted = grouped.agg(
        F.count_if(is_bullish("Trend")).alias("Bullish"),
        F.count_if(is_bearish("Trend")).alias("Bearish"),
        F.count(F.lit(1)).alias("Tickers"))
    keys = [c for c in counted.columns if c not in ("Bullish", "Bearish", "Tickers")]
    return counted.select(*keys, "Bullish", "Bearish",
                          (F.col("Tickers") - F.col("Bullish") - F.col("Bearish")).alias("Neutral"),
                          "Tickers")


def sector_trend_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullish, bearish and neutral latest-signal counts per sector.

    A signal counts for every sector text its ticker was landed under on the
    latest date.
    """
    bars = common.bars(spark, data_dir)
    sectors = (on_latest_date(bars.select(F.col("ticker").alias("Ticker"),
                                          F.col("sector").alias("Sector"),
                                          F.col("trade_date").alias("Date")), bars)
               .select("Ticker", "Sector").distinct())
    rows = latest_signal_rows(spark, data_dir).join(sectors, "Ticker")
    return _breadth(rows.groupBy("Sector"))


def _signals_sql(bars: str) -> str:
    return TREND_SIGNALS_SQL.replace("FROM daily_bars", f"FROM {bars}")


SIGNAL_CHANGES_SQL = """
WITH merged AS (""" + BAR_UPSERT_SQL + """),
before AS (""" + TREND_SIGNALS_SQL + """),
after AS (""" + _signals_sql("merged") + """)
SELECT coalesce(b.Ticker, a.Ticker) AS Ticker,
       CASE WHEN b.Ticker IS NULL THEN 'new' WHEN a.Ticker IS NULL THEN 'gone' ELSE 'changed' END
         AS Change,
       b.Trend AS Old_Trend, a.Trend AS New_Trend, b.MA_Diff_Pct AS Old_Diff_Pct,
       a.MA_Diff_Pct AS New_Diff_Pct
FROM before b FULL JOIN after a ON a.Ticker = b.Ticker
WHERE a.Trend IS DISTINCT FROM b.Trend"""


def signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose trend label changed, appeared or vanished with the arrived loads."""
    return sig.changed_signals(common.bars(spark, data_dir), tables.bar_updates(spark, data_dir))


TREND_BACKTEST_SQL = """
WITH trends AS (""" + TREND_HISTORY_SQL + """),
growth AS (WITH """ + returns_sql(price="adj_close") + """ SELECT * FROM returns),
held AS (
  SELECT Ticker, "Date", Daily_Return_Filled AS r,
         coalesce(contains(lag(Trend) OVER w, 'Bullish'), false) AS held
  FROM trends JOIN growth USING (Ticker, "Date")
  WINDOW w AS (PARTITION BY Ticker ORDER BY "Date")),
entered AS (
  SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY Ticker ORDER BY "Date"), false)
              AS entry FROM held)
SELECT Ticker, round_even(100000 * coalesce(product(1 + r) FILTER (held), 1), 0) AS Signal_Value,
       round_even(100000 * product(1 + r), 0) AS Hold_Value, count(*) AS Days,
       count(*) FILTER (held) AS Days_Held, count(*) FILTER (entry) AS Entries
FROM entered GROUP BY Ticker"""


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of a stake that holds a ticker only while it is bullish, against holding it."""
    return sig.backtest(raw_and_adjusted(common.bars(spark, data_dir)))


def signal_restatements(spark: SparkSession, data_dir: str, delay_days: int = 2) -> DataFrame:
    """Published trend labels that late or corrected bars have changed since."""
    landings = union_landings(common.bars(spark, data_dir), tables.bar_updates(spark, data_dir))
    return restatements.signal_restatements(landings, delay_days)
