"""Growth jobs: value of a 100000 stake over time, leaderboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.jobs import common
from barsight.jobs.prices import RETURNS_SQL, returns_sql
from barsight.jobs.signals import TREND_SIGNALS_SQL, latest_signal_rows
from barsight.operators import dashboard
from barsight.operators import growth as growth_ops
from barsight.operators.ranking import numbered
from barsight.operators.series import on_latest_date, price_series, with_returns

# Running product of (1 + zero-filled return) times 100000, ties to even.
WEALTH_GROWTH_SQL = "WITH " + RETURNS_SQL + """
SELECT "Date", Ticker,
       round_even(product(1.0 + Daily_Return_Filled) OVER (
         PARTITION BY Ticker ORDER BY "Date"
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100000.0, 0) + 0.0
         AS Investment_Value_Numeric
FROM returns"""


# Notebook growth: log of (1 + return) where positive, running sum, exponent,
# value rounded half away from zero.
WEALTH_GROWTH_LOG_SQL = "WITH " + RETURNS_SQL + """,
logs AS (
  SELECT "Date", Ticker, Daily_Return,
         CASE WHEN Daily_Return IS NOT NULL AND 1.0 + Daily_Return > 0
              THEN ln(1.0 + Daily_Return) END AS Log_Return
  FROM returns),
sums AS (
  SELECT *, sum(Log_Return) OVER (PARTITION BY Ticker ORDER BY "Date"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Sum_Log_Return
  FROM logs)
SELECT "Date", Ticker, Daily_Return, Log_Return, Sum_Log_Return,
       exp(Sum_Log_Return) AS Cumulative_Growth,
       round(exp(Sum_Log_Return) * 100000.0, 0) + 0.0 AS Investment_Value_Numeric
FROM sums"""

# Growth over the trailing 60 months ending at the table's latest date.
WEALTH_GROWTH_ASOF_SQL = "WITH " + returns_sql(
    "(SELECT * FROM daily_bars WHERE trade_date BETWEEN "
    "(SELECT max(trade_date) FROM daily_bars) - INTERVAL 60 MONTH "
    "AND (SELECT max(trade_date) FROM daily_bars))") + """
SELECT "Date", Ticker,
       round_even(product(1.0 + Daily_Return_Filled) OVER (
         PARTITION BY Ticker ORDER BY "Date"
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100000.0, 0) + 0.0
         AS Investment_Value_Numeric
FROM returns"""


# Leaderboard of the latest log-growth values with lakh-style digit groups:
# the last three digits, then pairs leftwards.
GROWTH_LEADERBOARD_SQL = """
WITH g AS (""" + WEALTH_GROWTH_LOG_SQL + """),
latest AS (SELECT Ticker, Investment_Value_Numeric AS v FROM g
           WHERE "Date" = (SELECT max(trade_date) FROM daily_bars)),
digits AS (SELECT *, CAST(abs(CAST(trunc(v) AS BIGINT)) AS VARCHAR) AS d FROM latest)
SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, Ticker) AS INTEGER) AS Rank, Ticker,
       CASE WHEN v IS NULL THEN '0' ELSE
         (CASE WHEN trunc(v) < 0 THEN '-' ELSE '' END) ||
         CASE WHEN length(d) <= 3 THEN d ELSE
           ltrim(reverse(regexp_replace(reverse(left(d, length(d) - 3)), '(\\d\\d)', '\\1,', 'g')),
                 ',') || ',' || right(d, 3) END
       END AS Current_Value_INR
FROM digits"""


TOP_MOMENTUM_GROWTH_SQL = """
WITH top AS (SELECT Ticker FROM (""" + TREND_SIGNALS_SQL + """)
             ORDER BY MA_Diff_Pct DESC NULLS LAST, Ticker LIMIT 5)
SELECT g.* FROM (""" + WEALTH_GROWTH_SQL + """) g WHERE g.Ticker IN (SELECT Ticker FROM top)"""


def growth_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_ops.wealth_growth(common.returns(spark, data_dir))


def wealth_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value of a 100000 stake compounding filled returns; writes the growth table."""
    return common.written(growth_rows(spark, data_dir), spark, "wealth_growth", "growth")


def wealth_growth_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook growth from the running sum of log returns, with its intermediate columns."""
    returns = with_returns(common.series(spark, data_dir), fill_value=None, filled_col=None)
    return growth_ops.wealth_growth_log(returns)


def wealth_growth_asof(spark: SparkSession, data_dir: str,
                       as_of: dt.date | str | None = None, months: int = 60) -> DataFrame:
    """Growth over the trailing ``months`` ending at ``as_of`` (default: the latest date)."""
    bars = common.bars(spark, data_dir)
    end = (F.lit(as_of).cast("date") if as_of is not None
           else bars.select(F.max("trade_date")).scalar())
    window = bars.filter((F.col("trade_date") >= F.add_months(end, -months))
                         & (F.col("trade_date") <= end))
    return growth_ops.wealth_growth(with_returns(price_series(window), fill_value=0.0))


def growth_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers ranked by the latest log-growth value, shown lakh-style."""
    bars = common.bars(spark, data_dir)
    values = on_latest_date(wealth_growth_log(spark, data_dir), bars)
    ranked = numbered(values, [F.col("Investment_Value_Numeric").desc_nulls_last(),
                               F.col("Ticker")], "Rank")
    return ranked.select(F.col("Rank").cast("int").alias("Rank"), "Ticker",
                         growth_ops.formatted_amount().alias("Current_Value_INR"))


def top_momentum_growth(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Full growth history of the n tickers furthest above their 50-day average."""
    return dashboard.top_momentum_growth(growth_rows(spark, data_dir),
                                         latest_signal_rows(spark, data_dir), n)


# Deepest fall from the running peak; the peak dated at its first occurrence,
# the earliest trough among equal falls.
DRAWDOWN_REPORT_SQL = """
WITH g AS (""" + WEALTH_GROWTH_SQL + """),
p AS (
  SELECT *, max(Investment_Value_Numeric) OVER (PARTITION BY Ticker ORDER BY "Date"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM g),
d AS (
  SELECT *, coalesce(Investment_Value_Numeric / NULLIF(peak, 0) - 1, 0.0) AS dd,
         (SELECT min(g2."Date") FROM g g2 WHERE g2.Ticker = p.Ticker
            AND g2.Investment_Value_Numeric = p.peak AND g2."Date" <= p."Date") AS peak_date
  FROM p),
w AS (
  SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY dd, "Date") AS rn FROM d)
SELECT Ticker, dd * 100.0 + 0.0 AS Max_Drawdown_Pct, peak_date AS Peak_Date,
       "Date" AS Trough_Date, peak AS Peak_Value, Investment_Value_Numeric AS Trough_Value
FROM w WHERE rn = 1"""


def drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall of each ticker's 100000 stake from its running peak, with the dates."""
    return growth_ops.drawdowns(growth_rows(spark, data_dir))
